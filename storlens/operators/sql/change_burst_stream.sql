-- change_burst_stream: events in order, a new burst after 60 quiet seconds
WITH ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM fs_events) WHERE rn = 1),
marked AS (SELECT *, CASE WHEN epoch_us(event_time) - lag(epoch_us(event_time)) OVER w < 60000000 THEN 0 ELSE 1 END AS opens
           FROM ev WINDOW w AS (PARTITION BY host ORDER BY event_time, event_id)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY host ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS burst FROM marked)
SELECT host, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS event_count, count(DISTINCT path) AS path_count,
       count(*) FILTER (op = 'delete') AS delete_count, count(*) FILTER (op = 'rename') AS rename_count
FROM numbered GROUP BY host, burst
