-- The receipts snapshot with the run time as sync_time.
SELECT *, TIMESTAMP '2026-06-01 00:00:00' AS sync_time FROM receipts
