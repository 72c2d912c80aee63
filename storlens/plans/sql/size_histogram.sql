-- size_histogram: reference statement over the snapshot CTE chain
SELECT host, scan_date, CAST(CASE WHEN size_bytes = 0 THEN -1 ELSE length(bin(size_bytes)) - 1 END AS INTEGER) AS bucket,
  count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes FROM snapshot GROUP BY ALL
