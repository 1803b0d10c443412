-- Distinct changes (before-images excluded, replays once) per change table, day of modified_at and operation.
WITH d AS (
  SELECT DISTINCT 'dbo.receipts' AS source_table, CAST(modified_at AS DATE) AS change_date, ct_operation,
         ct_start_lsn, ct_seqval
  FROM dbo_receipts_ct WHERE ct_operation IS DISTINCT FROM 3
  UNION ALL
  SELECT DISTINCT 'dbo.receipt_lines', CAST(modified_at AS DATE), ct_operation, ct_start_lsn, ct_seqval
  FROM dbo_receipt_lines_ct WHERE ct_operation IS DISTINCT FROM 3
  UNION ALL
  SELECT DISTINCT 'dbo.dining_tables', CAST(modified_at AS DATE), ct_operation, ct_start_lsn, ct_seqval
  FROM dbo_dining_tables_ct WHERE ct_operation IS DISTINCT FROM 3
)
SELECT source_table, change_date, CAST(ct_operation AS INTEGER) AS operation, count(*) AS rows
FROM d GROUP BY source_table, change_date, ct_operation
