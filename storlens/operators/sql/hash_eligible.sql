-- hash_eligible: reference statement over the landed tables
SELECT e.scan_id, e.scan_root, e.path, e.size_bytes, coalesce(e.size_bytes >= r.min_hash_bytes, false) AS eligible
FROM fs_entries e JOIN scan_runs r USING (scan_id) WHERE e.error IS NULL AND e.kind = 'file'
