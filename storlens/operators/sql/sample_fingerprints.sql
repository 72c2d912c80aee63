-- sample_fingerprints: reference statement over the landed tables
SELECT DISTINCT scan_id, path, CAST(octet_length(content) AS BIGINT) AS content_bytes,
  md5(CASE WHEN octet_length(content) <= 8192 THEN content
           ELSE unhex(substring(hex(content), 1, 8192) || substring(hex(content), 2 * (octet_length(content) - 4096) + 1)) END) AS partial_hash
FROM file_blobs WHERE content IS NOT NULL
