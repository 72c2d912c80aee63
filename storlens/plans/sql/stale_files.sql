-- stale_files: reference statement over the snapshot CTE chain
SELECT s.host, s.scan_date, s.owner, count(*) AS stale_files, CAST(sum(s.size_bytes) AS BIGINT) AS stale_bytes, min(s.mtime) AS oldest_mtime
FROM snapshot s JOIN eff_runs r ON r.host = s.host AND r.scan_date = s.scan_date
WHERE epoch_us(s.mtime) < epoch_us(r.started_at) - CAST(365 AS BIGINT) * 86400 * 1000000
GROUP BY s.host, s.scan_date, s.owner
