-- inventory_history: versions as runs of consecutive scans with equal values
, turns AS (SELECT host, scan_date, row_number() OVER (PARTITION BY host ORDER BY scan_date) AS turn,
                   lead(scan_date) OVER (PARTITION BY host ORDER BY scan_date) AS next_date FROM eff_runs),
rows_ AS (SELECT e.host, e.path, t.turn, t.scan_date, t.next_date, e.kind, e.size_bytes, e.mtime, e.uid, e.gid, e.st_mode,
                 row_number() OVER (PARTITION BY e.host, e.path, e.kind, e.size_bytes, e.mtime, e.uid, e.gid, e.st_mode ORDER BY t.turn) AS nth
          FROM entries e JOIN turns t USING (host, scan_date))
SELECT host, path, kind, size_bytes, mtime, uid, gid, st_mode, min(scan_date) AS valid_from, arg_max(struct_pack(d := next_date), turn).d AS valid_to
FROM rows_ GROUP BY host, path, kind, size_bytes, mtime, uid, gid, st_mode, turn - nth
