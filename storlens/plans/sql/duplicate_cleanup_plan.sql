-- duplicate_cleanup_plan: reference statement over the snapshot CTE chain
, groups AS (SELECT host, scan_date, size_bytes, full_hash, min(path) AS first_path FROM hashed_files
  WHERE full_hash IS NOT NULL GROUP BY host, scan_date, size_bytes, full_hash HAVING count(*) > 1)
SELECT h.host, h.scan_date, h.path, h.size_bytes, h.full_hash,
  CASE WHEN h.path = g.first_path THEN 'keep' ELSE 'redundant' END AS action,
  CASE WHEN h.path = g.first_path THEN CAST(0 AS BIGINT) ELSE h.size_bytes END AS reclaim_bytes
FROM hashed_files h JOIN groups g USING (host, scan_date, size_bytes, full_hash)
