-- skip_unreadable: reference statement over the landed tables
SELECT * FROM fs_entries WHERE error IS NULL
