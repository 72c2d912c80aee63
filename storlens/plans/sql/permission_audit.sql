-- permission_audit: reference statement over the snapshot CTE chain
SELECT host, scan_date, path, uid, '0o' || format('{:o}', st_mode & 4095) AS mode,
  (st_mode & 2) <> 0 AS world_writable, (st_mode & 2048) <> 0 AS setuid, (st_mode & 1024) <> 0 AS setgid, (st_mode & 511) = 0 AS no_access
FROM entries WHERE kind = 'file' AND ((st_mode & 2) <> 0 OR (st_mode & 2048) <> 0 OR (st_mode & 1024) <> 0 OR (st_mode & 511) = 0)
