-- read_snapshots: reference statement over the snapshot CTE chain
SELECT * FROM snapshot
