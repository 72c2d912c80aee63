-- exposed_files: each file beside every listed directory above it
, dirs AS (SELECT scan_id, path, st_mode FROM listed WHERE kind = 'dir'),
files AS (SELECT l.*, CASE WHEN regexp_replace(path, '/[^/]*$', '') = '' THEN '/' ELSE regexp_replace(path, '/[^/]*$', '') END AS parent
          FROM listed l WHERE kind = 'file'),
judged AS (SELECT f.host, f.scan_date, f.path, f.uid, coalesce(f.st_mode & 2 = 2, false) AS can_write,
                  EXISTS (SELECT 1 FROM dirs d WHERE d.scan_id = f.scan_id AND d.path = f.parent AND d.st_mode & 2 = 2 AND d.st_mode & 512 = 0) AS can_replace
           FROM files f
           WHERE NOT EXISTS (SELECT 1 FROM dirs d WHERE d.scan_id = f.scan_id AND d.st_mode & 1 = 0
                             AND starts_with(f.path, CASE WHEN d.path = '/' THEN '/' ELSE d.path || '/' END)))
SELECT * FROM judged WHERE can_write OR can_replace
