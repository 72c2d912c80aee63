-- backup_coverage: every file of the last effective scans beside the best of all its copies
WITH runs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY host ORDER BY scan_date DESC, started_at DESC, scan_id DESC) AS rn
                             FROM scan_runs WHERE status = 'ok') WHERE rn = 1),
listed AS (SELECT * FROM (SELECT r.host, e.*, row_number() OVER (PARTITION BY e.path, r.host ORDER BY length(scan_root) DESC, listed_at DESC) AS rn
                          FROM fs_entries e JOIN runs r USING (scan_id) WHERE error IS NULL) WHERE rn = 1 AND kind = 'file'),
copies AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY last_modified DESC, bucket) AS rn FROM object_listing) WHERE rn = 1)
SELECT l.host, l.path, l.size_bytes, l.mtime,
       CASE WHEN c.key IS NULL THEN 'missing' WHEN c.last_modified < l.mtime THEN 'outdated'
            WHEN l.size_bytes IS NULL OR c.size_bytes <> l.size_bytes THEN 'size_differs' ELSE 'current' END AS status,
       c.bucket, c.size_bytes AS copy_size, c.last_modified AS copied_at
FROM listed l LEFT JOIN copies c ON c.key = l.host || l.path
