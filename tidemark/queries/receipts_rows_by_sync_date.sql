-- Rows of the synced receipts replica per sync date.
WITH winners AS (
  SELECT pr_key, cdc_operation, sync_time FROM (
    SELECT pr_key, repeat('0', 20) AS cdc_start_lsn, repeat('0', 20) AS cdc_seqval, CAST(2 AS BIGINT) AS cdc_operation,
           TIMESTAMP '2026-03-08 00:00:00' AS sync_time FROM receipts
    UNION ALL
    SELECT pr_key, lower(hex(ct_start_lsn)), lower(hex(ct_seqval)), CAST(ct_operation AS BIGINT),
           TIMESTAMP '2026-06-01 00:00:00' FROM dbo_receipts_ct WHERE ct_operation IS DISTINCT FROM 3
  )
  QUALIFY row_number() OVER (PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC) = 1
)
SELECT CAST(sync_time AS DATE) AS sync_date, count(*) AS rows FROM winners WHERE cdc_operation <> 1 GROUP BY 1
