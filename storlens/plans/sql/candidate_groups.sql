-- candidate_groups: reference statement over the snapshot CTE chain
SELECT host, scan_date, size_bytes, partial_hash, count(*) AS file_count FROM hashed_files GROUP BY host, scan_date, size_bytes, partial_hash HAVING count(*) > 1
