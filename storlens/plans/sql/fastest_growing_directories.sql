-- fastest_growing_directories: reference statement over the snapshot CTE chain
, span AS (SELECT host, min(scan_date) AS first_date, max(scan_date) AS last_date FROM snapshot GROUP BY host HAVING min(scan_date) < max(scan_date)),
sub AS (
  SELECT host, scan_date, dir_path, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
  FROM (SELECT s.host, s.scan_date, s.size_bytes,
               unnest(list_distinct(list_concat(['/'],
                   [array_to_string(string_split(s.path, '/')[1:k], '/') FOR k IN range(2, len(string_split(s.path, '/')))]))) AS dir_path
        FROM snapshot s JOIN span p ON p.host = s.host AND (s.scan_date = p.first_date OR s.scan_date = p.last_date))
  GROUP BY host, scan_date, dir_path),
sides AS (
  SELECT s.host, s.dir_path,
         CAST(sum(CASE WHEN s.scan_date = p.first_date THEN s.total_bytes ELSE 0 END) AS BIGINT) AS first_bytes,
         CAST(sum(CASE WHEN s.scan_date = p.last_date THEN s.total_bytes ELSE 0 END) AS BIGINT) AS last_bytes
  FROM sub s JOIN span p ON p.host = s.host GROUP BY s.host, s.dir_path)
SELECT host, CAST(rank AS INTEGER) AS rank, dir_path, first_bytes, last_bytes, growth_bytes FROM (
  SELECT *, last_bytes - first_bytes AS growth_bytes,
         row_number() OVER (PARTITION BY host ORDER BY last_bytes - first_bytes DESC, dir_path ASC) AS rank FROM sides)
WHERE rank <= 10
