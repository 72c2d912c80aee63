-- duplicate_bytes_by_owner: reference statement over the snapshot CTE chain
, groups AS (SELECT host, scan_date, size_bytes, full_hash, min(path) AS first_path FROM hashed_files
  WHERE full_hash IS NOT NULL GROUP BY host, scan_date, size_bytes, full_hash HAVING count(*) > 1),
redundant AS (SELECT h.host, h.scan_date, h.path, h.size_bytes FROM hashed_files h JOIN groups g USING (host, scan_date, size_bytes, full_hash)
  WHERE h.path <> g.first_path)
SELECT r.host, r.scan_date, s.owner, count(*) AS redundant_files, CAST(sum(r.size_bytes) AS BIGINT) AS reclaim_bytes
FROM redundant r JOIN snapshot s USING (host, scan_date, path) GROUP BY r.host, r.scan_date, s.owner
