-- resolve_owners_strict: reference statement over the landed tables
SELECT e.scan_id, e.path, e.uid, a.user_name AS owner FROM fs_entries e JOIN accounts a ON a.uid = e.uid
