-- migration_diff: reference statement over the snapshot CTE chain
, hosts AS (SELECT host, row_number() OVER (ORDER BY host) AS k FROM (SELECT DISTINCT host FROM eff_runs)),
latest AS (SELECT host, max(scan_date) AS scan_date FROM eff_runs GROUP BY host),
src AS (SELECT e.path, e.size_bytes FROM entries e JOIN latest l USING (host, scan_date)
        WHERE e.kind = 'file' AND e.host = (SELECT host FROM hosts WHERE k = 1)),
tgt AS (SELECT e.path, e.size_bytes FROM entries e JOIN latest l USING (host, scan_date)
        WHERE e.kind = 'file' AND e.host = (SELECT max(host) FROM hosts WHERE k <= 2))
SELECT coalesce(s.path, t.path) AS path,
  CASE WHEN t.path IS NULL THEN 'missing' WHEN s.path IS NULL THEN 'extra' ELSE 'size_differs' END AS status,
  s.size_bytes AS source_size, t.size_bytes AS target_size
FROM src s FULL JOIN tgt t ON s.path = t.path
WHERE s.path IS NULL OR t.path IS NULL OR s.size_bytes <> t.size_bytes
