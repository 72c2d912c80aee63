-- symlink_resolution: every link of every run resolved through chains
WITH RECURSIVE
listed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT e.*, row_number() OVER (
                   PARTITION BY e.scan_id, e.path
                   ORDER BY length(e.scan_root) DESC, e.listed_at DESC, e.scan_root DESC) AS rn
        FROM fs_entries e WHERE e.error IS NULL)
    WHERE rn = 1
),
links AS (
    SELECT scan_id, path,
           CASE WHEN link_target IS NOT NULL THEN
               '/' || array_to_string(list_reduce(
                   string_split(CASE WHEN starts_with(link_target, '/') THEN link_target
                                     ELSE CASE WHEN regexp_replace(path, '/[^/]*$', '') = '' THEN '/'
                                               ELSE regexp_replace(path, '/[^/]*$', '') END
                                          || '/' || link_target END, '/'),
                   lambda acc, x: CASE WHEN x = '' OR x = '.' THEN acc
                                       WHEN x = '..' THEN acc[:len(acc) - 1]
                                       ELSE list_append(acc, x) END,
                   []::VARCHAR[]), '/')
           END AS target
    FROM listed WHERE kind = 'symlink'
),
link_edges AS (
    SELECT l.scan_id, l.path, l.target, t.kind AS target_kind
    FROM links l LEFT JOIN listed t ON t.scan_id = l.scan_id AND t.path = l.target
),
link_chain(scan_id, start, cur, visited, hops, status) AS (
    SELECT scan_id, path, path, [path], 0, NULL::VARCHAR FROM links
    UNION ALL
    SELECT c.scan_id, c.start, e.target, list_append(c.visited, e.target), c.hops + 1,
           CASE WHEN e.target IS NULL OR e.target_kind IS NULL THEN 'broken'
                WHEN e.target_kind <> 'symlink' THEN e.target_kind
                WHEN list_contains(c.visited, e.target) THEN 'cycle' END
    FROM link_chain c JOIN link_edges e ON e.scan_id = c.scan_id AND e.path = c.cur
    WHERE c.status IS NULL
),
link_status AS (
    SELECT scan_id, start AS path,
           CASE WHEN status <> 'cycle' THEN cur END AS final_path,
           status, CAST(hops AS INTEGER) AS hops
    FROM link_chain WHERE status IS NOT NULL
)
SELECT scan_id, path, final_path, status, hops FROM link_status
