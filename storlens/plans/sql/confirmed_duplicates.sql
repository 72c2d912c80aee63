-- confirmed_duplicates: reference statement over the snapshot CTE chain
SELECT host, scan_date, size_bytes, full_hash, count(*) AS file_count, min(path) AS first_path,
  size_bytes * (count(*) - 1) AS redundant_bytes
FROM hashed_files WHERE full_hash IS NOT NULL GROUP BY host, scan_date, size_bytes, full_hash HAVING count(*) > 1
