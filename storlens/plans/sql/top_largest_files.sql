-- top_largest_files: reference statement over the snapshot CTE chain
SELECT host, scan_date, CAST(rank AS INTEGER) AS rank, path, owner, size_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY host, scan_date ORDER BY size_bytes DESC, path ASC) AS rank FROM snapshot)
WHERE rank <= 10
