-- growth_by_owner: reference statement over the snapshot CTE chain
SELECT owner, scan_date, file_count, total_bytes,
  total_bytes - lag(total_bytes) OVER (PARTITION BY owner ORDER BY scan_date) AS delta_bytes
FROM (SELECT owner, scan_date, count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes FROM snapshot GROUP BY owner, scan_date)
