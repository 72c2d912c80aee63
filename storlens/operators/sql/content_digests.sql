-- content_digests: reference statement over the landed tables
SELECT DISTINCT scan_id, path, CAST(octet_length(content) AS BIGINT) AS content_bytes, sha256(content) AS full_hash FROM file_blobs WHERE content IS NOT NULL
