-- Receipts whose newest change is a delete, with its position and whether the snapshot holds the key.
WITH winners AS (
  SELECT pr_key, ct_start_lsn, ct_operation FROM dbo_receipts_ct WHERE ct_operation IS DISTINCT FROM 3
  QUALIFY row_number() OVER (PARTITION BY pr_key ORDER BY ct_start_lsn DESC, ct_seqval DESC) = 1
)
SELECT pr_key, lower(hex(ct_start_lsn)) AS cdc_start_lsn,
       pr_key IN (SELECT pr_key FROM receipts) AS in_snapshot
FROM winners WHERE ct_operation = 1
