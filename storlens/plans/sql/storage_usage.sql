-- storage_usage: reference statement over the snapshot CTE chain
SELECT host, scan_date, dir_path, count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM (SELECT host, scan_date, size_bytes,
             unnest(list_distinct(list_concat(['/'],
                 [array_to_string(string_split(path, '/')[1:k], '/') FOR k IN range(2, len(string_split(path, '/')))]))) AS dir_path
      FROM snapshot)
GROUP BY host, scan_date, dir_path
