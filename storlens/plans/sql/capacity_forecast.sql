-- capacity_forecast: reference statement over the snapshot CTE chain
SELECT host, count(*) AS points, max(scan_date) AS last_date,
  CASE WHEN count(DISTINCT scan_date) >= 2 THEN regr_slope(CAST(total_bytes AS DOUBLE), CAST(date_diff('day', DATE '1970-01-01', scan_date) AS DOUBLE)) END AS slope_bytes_per_day,
  CASE WHEN count(DISTINCT scan_date) >= 2 THEN regr_intercept(CAST(total_bytes AS DOUBLE), CAST(date_diff('day', DATE '1970-01-01', scan_date) AS DOUBLE))
       + regr_slope(CAST(total_bytes AS DOUBLE), CAST(date_diff('day', DATE '1970-01-01', scan_date) AS DOUBLE))
         * CAST(date_diff('day', DATE '1970-01-01', max(scan_date)) + 30 AS DOUBLE) END AS forecast_bytes
FROM (SELECT host, scan_date, CAST(sum(size_bytes) AS BIGINT) AS total_bytes FROM snapshot GROUP BY host, scan_date)
GROUP BY host
