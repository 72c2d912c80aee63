-- scan_health: reference statement over the landed tables
WITH eff AS (
  SELECT scan_id FROM (SELECT scan_id, row_number() OVER (PARTITION BY host, scan_date ORDER BY started_at DESC, scan_id DESC) AS rn
                       FROM scan_runs WHERE status = 'ok') WHERE rn = 1),
agg AS (
  SELECT e.scan_id, count(*) AS landed_rows, count(DISTINCT e.path) AS distinct_paths, count(e.error) AS error_rows,
         count(*) FILTER (WHERE r.finished_at IS NOT NULL AND e.listed_at > r.finished_at) AS late_rows
  FROM fs_entries e JOIN scan_runs r USING (scan_id) GROUP BY e.scan_id)
SELECT r.scan_id, r.host, r.scan_date, r.status,
  CAST(coalesce(a.landed_rows, 0) AS BIGINT) AS landed_rows, CAST(coalesce(a.distinct_paths, 0) AS BIGINT) AS distinct_paths,
  CAST(coalesce(a.error_rows, 0) AS BIGINT) AS error_rows, CAST(coalesce(a.late_rows, 0) AS BIGINT) AS late_rows,
  CAST(floor((epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1000000.0) AS BIGINT) AS duration_seconds,
  r.scan_id IN (SELECT scan_id FROM eff) AS is_effective
FROM scan_runs r LEFT JOIN agg a USING (scan_id)
