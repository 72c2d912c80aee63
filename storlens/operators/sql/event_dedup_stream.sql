-- event_dedup_stream: reference statement over the landed tables
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM fs_events) WHERE rn = 1
