-- owner_write_rate_stream: each event counts once, as its earliest delivery tells it
SELECT host, uid, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, count(*) AS event_count,
  CAST(sum(coalesce(size_bytes, 0)) AS BIGINT) AS bytes_written
FROM (SELECT DISTINCT ON (event_id) * FROM fs_events WHERE op IN ('create', 'modify') AND uid IS NOT NULL ORDER BY event_id, received_at)
GROUP BY host, uid, window_start
