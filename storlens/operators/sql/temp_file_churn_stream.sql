-- temp_file_churn_stream: reference statement over the landed tables
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM fs_events),
cd AS (SELECT host, path, op, event_time,
              lead(op) OVER (PARTITION BY host, path ORDER BY event_time, event_id) AS next_op,
              lead(event_time) OVER (PARTITION BY host, path ORDER BY event_time, event_id) AS next_time
       FROM ev WHERE op IN ('create', 'delete'))
SELECT host, path, event_time AS created_at, next_time AS deleted_at,
  CAST(floor((epoch_us(next_time) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS lifetime_seconds
FROM cd WHERE op = 'create' AND next_op = 'delete' AND epoch_us(next_time) - epoch_us(event_time) <= 3600000000
