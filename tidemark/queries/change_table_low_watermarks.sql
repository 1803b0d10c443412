-- Oldest start position of each change table, as 20 lower-case hex digits.
SELECT 'dbo.receipts' AS source_table, lower(hex(min(ct_start_lsn))) AS low_lsn FROM dbo_receipts_ct
UNION ALL SELECT 'dbo.receipt_lines', lower(hex(min(ct_start_lsn))) FROM dbo_receipt_lines_ct
UNION ALL SELECT 'dbo.dining_tables', lower(hex(min(ct_start_lsn))) FROM dbo_dining_tables_ct
