-- small_file_hotspots: reference statement over the snapshot CTE chain
SELECT host, scan_date, CAST(rank AS INTEGER) AS rank, parent_path, file_count, total_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY host, scan_date ORDER BY file_count DESC, parent_path ASC) AS rank FROM (
    SELECT host, scan_date, parent_path, count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
    FROM snapshot GROUP BY host, scan_date, parent_path))
WHERE rank <= 20
