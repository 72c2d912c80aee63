-- duplicate_candidates: reference statement over the snapshot CTE chain
SELECT host, scan_date, size_bytes, partial_hash, count(*) AS file_count, min(path) AS first_path,
  size_bytes * (count(*) - 1) AS potential_bytes
FROM hashed_files GROUP BY host, scan_date, size_bytes, partial_hash HAVING count(*) > 1
