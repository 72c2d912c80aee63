-- compact_metadata: reference statement over the landed tables
SELECT regexp_extract(e.path, '[^/]*$') AS file_name, e.path AS file_path, a.user_name AS owner,
  e.size_bytes, e.mtime AS modification_time
FROM fs_entries e LEFT JOIN accounts a ON a.uid = e.uid WHERE e.error IS NULL AND e.kind = 'file'
