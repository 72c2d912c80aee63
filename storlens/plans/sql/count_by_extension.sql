-- count_by_extension: reference statement over the snapshot CTE chain
SELECT host, scan_date, extension, count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes FROM snapshot GROUP BY host, scan_date, extension
