-- large_file_alert_stream: reference statement over the landed tables
SELECT DISTINCT event_id, host, path, size_bytes, uid, event_time FROM fs_events
WHERE op IN ('create', 'modify') AND size_bytes >= 1073741824
