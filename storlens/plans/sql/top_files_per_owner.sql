-- top_files_per_owner: reference statement over the snapshot CTE chain
SELECT host, scan_date, owner, CAST(rank AS INTEGER) AS rank, path, size_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY host, scan_date, owner ORDER BY size_bytes DESC, path ASC) AS rank FROM snapshot)
WHERE rank <= 3
