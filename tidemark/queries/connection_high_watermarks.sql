-- Newest start position per connection over the existing change tables of its active entries.
WITH entries AS (
  SELECT DISTINCT connection_id, source_table FROM sync_manifest WHERE coalesce(active, true)
), marks AS (
  SELECT 'dbo.receipts' AS source_table, max(ct_start_lsn) AS m FROM dbo_receipts_ct
  UNION ALL SELECT 'dbo.receipt_lines', max(ct_start_lsn) FROM dbo_receipt_lines_ct
  UNION ALL SELECT 'dbo.dining_tables', max(ct_start_lsn) FROM dbo_dining_tables_ct
)
SELECT connection_id, coalesce(lower(hex(max(m))), repeat('0', 20)) AS high_lsn
FROM entries LEFT JOIN marks USING (source_table)
GROUP BY connection_id
