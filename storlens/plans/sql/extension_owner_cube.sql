-- extension_owner_cube: reference statement over the snapshot CTE chain
SELECT scan_date,
  CASE grouping(owner, extension) WHEN 0 THEN 'owner_extension' WHEN 1 THEN 'owner' WHEN 2 THEN 'extension' ELSE 'all' END AS level,
  owner, extension, count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM snapshot
GROUP BY GROUPING SETS ((scan_date, owner, extension), (scan_date, owner), (scan_date, extension), (scan_date))
