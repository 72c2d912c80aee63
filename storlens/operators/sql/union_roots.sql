-- union_roots: reference statement over the landed tables
WITH r AS (
  SELECT DISTINCT host, CASE WHEN rtrim(root, '/') = '' THEN '/' ELSE rtrim(root, '/') END AS root
  FROM (SELECT host, unnest(roots) AS root FROM scan_runs))
SELECT host, root FROM r a
WHERE NOT EXISTS (SELECT 1 FROM r b WHERE b.host = a.host AND b.root <> a.root
                  AND (b.root = '/' OR starts_with(a.root, b.root || '/')))
