-- resolve_owners: reference statement over the landed tables
SELECT e.scan_id, e.path, e.uid, e.gid,
  CASE WHEN a.user_name IS NOT NULL AND g.group_name IS NOT NULL THEN a.user_name ELSE CAST(e.uid AS VARCHAR) END AS owner,
  CASE WHEN a.user_name IS NOT NULL AND g.group_name IS NOT NULL THEN g.group_name ELSE CAST(e.gid AS VARCHAR) END AS "group"
FROM fs_entries e LEFT JOIN accounts a ON a.uid = e.uid LEFT JOIN account_groups g ON g.gid = e.gid
WHERE e.uid IS NOT NULL AND e.gid IS NOT NULL
