-- unknown_ids: reference statement over the snapshot CTE chain
SELECT host, scan_date, 'uid' AS id_kind, uid AS id, count(*) AS entry_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM entries WHERE uid IS NOT NULL AND uid NOT IN (SELECT uid FROM accounts) GROUP BY host, scan_date, uid
UNION ALL
SELECT host, scan_date, 'gid' AS id_kind, gid AS id, count(*) AS entry_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM entries WHERE gid IS NOT NULL AND gid NOT IN (SELECT gid FROM account_groups) GROUP BY host, scan_date, gid
