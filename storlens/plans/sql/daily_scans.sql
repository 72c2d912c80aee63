-- daily_scans: reference statement over the snapshot CTE chain
SELECT scan_date, count(DISTINCT host) AS host_count, count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes FROM snapshot GROUP BY scan_date
