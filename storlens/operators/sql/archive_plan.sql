-- archive_plan: running totals per host, oldest files first, up to a fifth of all bytes
WITH runs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY host ORDER BY scan_date DESC, started_at DESC, scan_id DESC) AS rn
                             FROM scan_runs WHERE status = 'ok') WHERE rn = 1),
listed AS (SELECT * FROM (SELECT r.host, e.*, row_number() OVER (PARTITION BY e.path, r.host ORDER BY length(scan_root) DESC, listed_at DESC) AS rn
                          FROM fs_entries e JOIN runs r USING (scan_id) WHERE error IS NULL) WHERE rn = 1 AND kind = 'file'),
goals AS (SELECT host, sum(coalesce(size_bytes, 0)) AS total FROM listed GROUP BY host),
laid AS (SELECT host, path, size_bytes, mtime, sum(size_bytes) OVER (PARTITION BY host ORDER BY mtime, path ROWS UNBOUNDED PRECEDING) AS freed
         FROM listed WHERE size_bytes > 0 AND epoch_us(mtime) > 0)
SELECT host, path, size_bytes, mtime, CAST(freed AS BIGINT) AS freed_bytes
FROM laid JOIN goals USING (host) WHERE (freed - size_bytes) * 100 < total * 20
