-- Reference statement of the snapshot inventory, written for DuckDB over the
-- landed tables (scan_runs, fs_entries, file_blobs, accounts, account_groups)
-- registered as views. It ends with CTEs that report statements select from:
--   eff_runs       the effective run of each host and day
--   listed         one row per (scan_id, path) of an effective run, no error
--   link_status    every link of those runs resolved through chains of links
--   entries        snapshot entries: no directories, no links to directories
--   hashed_files   regular files with partial_hash, is_candidate, full_hash
--   snapshot       the full inventory rows
WITH RECURSIVE
eff_runs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT r.*, row_number() OVER (
            PARTITION BY host, scan_date ORDER BY started_at DESC, scan_id DESC) AS rn
        FROM scan_runs r WHERE status = 'ok')
    WHERE rn = 1
),
listed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT e.*, r.host, r.scan_date, r.min_hash_bytes, r.sample_bytes,
               row_number() OVER (
                   PARTITION BY e.scan_id, e.path
                   ORDER BY length(e.scan_root) DESC, e.listed_at DESC, e.scan_root DESC) AS rn
        FROM fs_entries e JOIN eff_runs r USING (scan_id)
        WHERE e.error IS NULL)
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
),
entries AS (
    SELECT l.* FROM listed l
    WHERE l.kind IN ('file', 'symlink', 'other')
      AND NOT EXISTS (SELECT 1 FROM link_status s
                      WHERE s.scan_id = l.scan_id AND s.path = l.path AND s.status = 'dir')
),
blob_fp AS (
    SELECT b.scan_id, b.path,
           octet_length(b.content) AS content_bytes,
           md5(CASE WHEN octet_length(b.content) <= 2 * r.sample_bytes THEN b.content
                    ELSE unhex(substring(hex(b.content), 1, 2 * r.sample_bytes)
                               || substring(hex(b.content), 2 * (octet_length(b.content) - r.sample_bytes) + 1))
               END) AS sample_hash,
           sha256(b.content) AS digest
    FROM (SELECT DISTINCT scan_id, path, content FROM file_blobs
          WHERE content IS NOT NULL AND read_error IS NULL) b
    JOIN scan_runs r USING (scan_id)
),
files_fp AS (
    SELECT e.host, e.scan_date, e.scan_id, e.path, e.size_bytes, f.content_bytes, f.digest,
           CASE WHEN e.size_bytes >= e.min_hash_bytes AND f.content_bytes IS NOT NULL
                THEN f.sample_hash END AS partial_hash
    FROM entries e LEFT JOIN blob_fp f ON f.scan_id = e.scan_id AND f.path = e.path
    WHERE e.kind = 'file'
),
hashed_files AS (
    SELECT f.*,
           count(*) OVER (PARTITION BY host, scan_date, size_bytes, partial_hash) > 1 AS is_candidate,
           CASE WHEN count(*) OVER (PARTITION BY host, scan_date, size_bytes, partial_hash) > 1
                THEN digest END AS full_hash
    FROM files_fp f
),
named AS (
    SELECT e.*, a.user_name, g.group_name
    FROM entries e
    LEFT JOIN accounts a ON a.uid = e.uid
    LEFT JOIN account_groups g ON g.gid = e.gid
),
snapshot AS (
    SELECT n.host, n.scan_date, n.path, false AS is_dir, n.size_bytes, n.mtime,
           CASE WHEN n.user_name IS NOT NULL AND n.group_name IS NOT NULL THEN n.user_name
                ELSE CAST(n.uid AS VARCHAR) END AS owner,
           CASE WHEN n.user_name IS NOT NULL AND n.group_name IS NOT NULL THEN n.group_name
                ELSE CAST(n.gid AS VARCHAR) END AS "group",
           '0o' || format('{:o}', n.st_mode & 511) AS mode,
           lower(regexp_extract(regexp_extract(n.path, '[^/]*$'), '(?s)^.+(\.[^.]+)$', 1)) AS extension,
           CAST(len(list_filter(string_split(n.path, '/'), lambda x: x <> ''))
                - len(list_filter(string_split(n.scan_root, '/'), lambda x: x <> '')) AS BIGINT) AS depth,
           CASE WHEN regexp_replace(n.path, '/[^/]*$', '') = '' THEN '/'
                ELSE regexp_replace(n.path, '/[^/]*$', '') END AS parent_path,
           h.partial_hash, h.full_hash
    FROM named n
    LEFT JOIN hashed_files h ON h.scan_id = n.scan_id AND h.path = n.path
)
