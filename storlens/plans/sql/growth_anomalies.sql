-- growth_anomalies: reference statement over the snapshot CTE chain
, totals AS (SELECT host, scan_date, CAST(sum(size_bytes) AS BIGINT) AS total_bytes FROM snapshot GROUP BY host, scan_date),
deltas AS (SELECT host, scan_date, total_bytes - lag(total_bytes) OVER (PARTITION BY host ORDER BY scan_date) AS delta_bytes FROM totals),
d AS (SELECT * FROM deltas WHERE delta_bytes IS NOT NULL),
scored AS (
  SELECT a.host, a.scan_date, a.delta_bytes, count(*) AS m,
         sum(CAST(b.delta_bytes AS HUGEINT)) AS s, sum(CAST(b.delta_bytes AS HUGEINT) * b.delta_bytes) AS ss
  FROM d a JOIN d b ON a.host = b.host AND a.scan_date <> b.scan_date
  GROUP BY a.host, a.scan_date, a.delta_bytes)
SELECT host, scan_date, delta_bytes,
       (CAST(delta_bytes AS DOUBLE) - CAST(s AS DOUBLE) / m) / (sqrt(CAST(m * ss - s * s AS DOUBLE)) / m) AS z
FROM scored
WHERE m >= 2 AND m * ss - s * s > 0
  AND abs((CAST(delta_bytes AS DOUBLE) - CAST(s AS DOUBLE) / m) / (sqrt(CAST(m * ss - s * s AS DOUBLE)) / m)) > 3
