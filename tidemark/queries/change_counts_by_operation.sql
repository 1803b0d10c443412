-- Stored and distinct (whole-row) change rows per change table and operation.
WITH counted AS (
  SELECT 'dbo.receipts' AS source_table, ct_operation AS operation, count(*) AS rows FROM dbo_receipts_ct GROUP BY ALL
  UNION ALL
  SELECT 'dbo.receipt_lines', ct_operation, count(*) FROM dbo_receipt_lines_ct GROUP BY ALL
  UNION ALL
  SELECT 'dbo.dining_tables', ct_operation, count(*) FROM dbo_dining_tables_ct GROUP BY ALL
), uniq AS (
  SELECT 'dbo.receipts' AS source_table, ct_operation AS operation, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM dbo_receipts_ct) GROUP BY ALL
  UNION ALL
  SELECT 'dbo.receipt_lines', ct_operation, count(*) FROM (SELECT DISTINCT * FROM dbo_receipt_lines_ct) GROUP BY ALL
  UNION ALL
  SELECT 'dbo.dining_tables', ct_operation, count(*) FROM (SELECT DISTINCT * FROM dbo_dining_tables_ct) GROUP BY ALL
)
SELECT source_table, CAST(operation AS INTEGER) AS operation, rows, distinct_rows
FROM counted JOIN uniq USING (source_table, operation)
