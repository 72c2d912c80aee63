-- large_files: reference statement over the snapshot CTE chain
SELECT host, scan_date, path, owner, size_bytes FROM snapshot WHERE size_bytes >= 1073741824
