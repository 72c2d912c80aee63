-- host_usage: reference statement over the snapshot CTE chain
SELECT host, scan_date, count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes, max(size_bytes) AS largest_bytes, count(DISTINCT owner) AS owner_count FROM snapshot GROUP BY host, scan_date
