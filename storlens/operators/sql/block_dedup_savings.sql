-- block_dedup_savings: contents cut by position, blocks compared as hexadecimal text
WITH blobs AS (SELECT DISTINCT scan_id, path, content FROM file_blobs WHERE content IS NOT NULL),
latest AS (SELECT host, arg_max(scan_id, struct_pack(t := started_at, s := scan_id)) AS scan_id
           FROM scan_runs WHERE scan_id IN (SELECT scan_id FROM blobs) GROUP BY host),
files AS (SELECT host, path, hex(content) AS h, octet_length(content) AS n FROM latest JOIN blobs USING (scan_id)),
blocks AS (SELECT host, substring(h, 1 + 8192 * k, 8192) AS block
           FROM (SELECT host, h, unnest(range(0, (n + 4095) // 4096)) AS k FROM files WHERE n > 0)),
levels AS (SELECT 'host' AS level, host, host AS of_host FROM latest UNION ALL SELECT 'fleet', NULL, host FROM latest),
b AS (SELECT level, l.host, count(*) AS block_count, count(DISTINCT block) AS distinct_blocks
      FROM levels l JOIN blocks ON blocks.host = of_host GROUP BY level, l.host),
d AS (SELECT level, host, sum(length(block) // 2) AS stored
      FROM (SELECT DISTINCT level, l.host, block FROM levels l JOIN blocks ON blocks.host = of_host) GROUP BY level, host),
f AS (SELECT level, l.host, count(*) AS file_count, CAST(sum(n) AS BIGINT) AS total_bytes FROM levels l JOIN files ON files.host = of_host GROUP BY level, l.host)
SELECT f.level, f.host, file_count, total_bytes, coalesce(block_count, 0) AS block_count, coalesce(distinct_blocks, 0) AS distinct_blocks,
       CAST(total_bytes - coalesce(stored, 0) AS BIGINT) AS saved_bytes
FROM f LEFT JOIN b ON b.level = f.level AND b.host IS NOT DISTINCT FROM f.host LEFT JOIN d ON d.level = f.level AND d.host IS NOT DISTINCT FROM f.host
