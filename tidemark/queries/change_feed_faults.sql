-- Envelope and key faults per change table.
SELECT 'dbo.receipts' AS source_table, count(*) AS rows,
       count(*) FILTER (WHERE ct_start_lsn IS NULL OR octet_length(ct_start_lsn) <> 10) AS bad_position,
       count(*) FILTER (WHERE ct_seqval IS NULL OR octet_length(ct_seqval) <> 10) AS bad_seqval,
       count(*) FILTER (WHERE ct_operation IS NULL OR ct_operation NOT BETWEEN 1 AND 4) AS bad_operation,
       count(*) FILTER (WHERE pr_key IS NULL) AS null_key
FROM dbo_receipts_ct
UNION ALL
SELECT 'dbo.receipt_lines', count(*),
       count(*) FILTER (WHERE ct_start_lsn IS NULL OR octet_length(ct_start_lsn) <> 10),
       count(*) FILTER (WHERE ct_seqval IS NULL OR octet_length(ct_seqval) <> 10),
       count(*) FILTER (WHERE ct_operation IS NULL OR ct_operation NOT BETWEEN 1 AND 4),
       count(*) FILTER (WHERE pr_detail_id IS NULL)
FROM dbo_receipt_lines_ct
UNION ALL
SELECT 'dbo.dining_tables', count(*),
       count(*) FILTER (WHERE ct_start_lsn IS NULL OR octet_length(ct_start_lsn) <> 10),
       count(*) FILTER (WHERE ct_seqval IS NULL OR octet_length(ct_seqval) <> 10),
       count(*) FILTER (WHERE ct_operation IS NULL OR ct_operation NOT BETWEEN 1 AND 4),
       count(*) FILTER (WHERE area_id IS NULL OR dinner_table_id IS NULL OR workstation_id IS NULL)
FROM dbo_dining_tables_ct
