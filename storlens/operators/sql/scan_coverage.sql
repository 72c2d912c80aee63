-- scan_coverage: reference statement over the landed tables
WITH r AS (
  SELECT DISTINCT scan_id, host, scan_date, CASE WHEN rtrim(root, '/') = '' THEN '/' ELSE rtrim(root, '/') END AS root
  FROM (SELECT scan_id, host, scan_date, unnest(roots) AS root FROM scan_runs WHERE status = 'ok'))
SELECT scan_id, host, scan_date, root FROM r
WHERE NOT EXISTS (SELECT 1 FROM fs_entries e WHERE e.scan_id = r.scan_id
                  AND (e.scan_root = r.root OR e.path = r.root OR starts_with(e.path, CASE WHEN r.root = '/' THEN '/' ELSE r.root || '/' END)))
