-- permission_changes: reference statement over the snapshot CTE chain
, seq AS (SELECT host, scan_date, lag(scan_date) OVER (PARTITION BY host ORDER BY scan_date) AS prev_date FROM eff_runs)
SELECT n.host, n.scan_date AS new_date, n.path,
  '0o' || format('{:o}', o.st_mode & 4095) AS old_mode, '0o' || format('{:o}', n.st_mode & 4095) AS new_mode,
  o.uid AS old_uid, n.uid AS new_uid, o.gid AS old_gid, n.gid AS new_gid,
  (n.st_mode & 2) <> 0 AND (o.st_mode & 2) = 0 AS became_world_writable
FROM seq s JOIN entries n ON n.host = s.host AND n.scan_date = s.scan_date
JOIN entries o ON o.host = s.host AND o.scan_date = s.prev_date AND o.path = n.path
WHERE (n.st_mode & 4095) IS DISTINCT FROM (o.st_mode & 4095) OR n.uid IS DISTINCT FROM o.uid OR n.gid IS DISTINCT FROM o.gid
