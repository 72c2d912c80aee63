-- reject_report: reference statement over the landed tables
SELECT r.host, r.scan_date, e.error, count(DISTINCT e.path) AS reject_paths, count(*) AS reject_rows
FROM fs_entries e JOIN scan_runs r USING (scan_id) WHERE e.error IS NOT NULL GROUP BY r.host, r.scan_date, e.error
