-- Receipts changes with a start position in [7ffd..., 8001...] (unsigned bytes), before-images left out.
SELECT * EXCLUDE (ct_end_lsn)
FROM dbo_receipts_ct
WHERE ct_start_lsn BETWEEN from_hex('7ffd0000000000000000') AND from_hex('80010000000000000000')
  AND ct_operation IS DISTINCT FROM 3
