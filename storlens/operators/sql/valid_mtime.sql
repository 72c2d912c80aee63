-- valid_mtime: reference statement over the landed tables
SELECT * FROM fs_entries WHERE epoch_us(mtime) > 0
