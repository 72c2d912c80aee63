-- attach_full_hashes: reference statement over the snapshot CTE chain
SELECT host, scan_date, path, size_bytes, partial_hash, full_hash FROM hashed_files
