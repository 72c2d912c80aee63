-- filter_inventory without conditions: every snapshot row
SELECT * FROM snapshot
