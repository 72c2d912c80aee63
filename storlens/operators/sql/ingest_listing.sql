-- ingest_listing: reference statement over the landed tables
WITH d AS (SELECT DISTINCT * FROM fs_entries)
SELECT d.scan_id, r.host, r.scan_date, d.scan_root, d.path, d.kind, d.size_bytes, d.mtime, d.uid, d.gid, d.st_mode, d.link_target, d.listed_at
FROM d JOIN scan_runs r USING (scan_id)
WHERE d.error IS NULL AND d.kind IN ('file', 'dir', 'symlink', 'other')
  AND starts_with(d.scan_root, '/') AND starts_with(d.path, '/')
  AND (d.path = d.scan_root OR starts_with(d.path, d.scan_root || '/'))
  AND d.size_bytes >= 0 AND d.mtime IS NOT NULL AND d.uid IS NOT NULL AND d.gid IS NOT NULL AND d.st_mode IS NOT NULL
  AND ((d.kind = 'symlink') = (d.link_target IS NOT NULL))
