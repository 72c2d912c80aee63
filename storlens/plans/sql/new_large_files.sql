-- new_large_files: reference statement over the snapshot CTE chain
, seq AS (SELECT host, scan_date, lag(scan_date) OVER (PARTITION BY host ORDER BY scan_date) AS prev_date FROM eff_runs)
SELECT n.host, n.scan_date, n.path, CASE WHEN o.path IS NULL THEN 'new' ELSE 'grown' END AS reason,
  o.size_bytes AS old_size, n.size_bytes
FROM seq s JOIN entries n ON n.host = s.host AND n.scan_date = s.scan_date AND n.kind = 'file'
LEFT JOIN entries o ON o.host = s.host AND o.scan_date = s.prev_date AND o.path = n.path AND o.kind = 'file'
WHERE s.prev_date IS NOT NULL AND n.size_bytes >= 1073741824 AND (o.path IS NULL OR o.size_bytes < 1073741824)
