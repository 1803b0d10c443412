-- Receipts changes with exact replays collapsed.
SELECT DISTINCT * FROM dbo_receipts_ct
