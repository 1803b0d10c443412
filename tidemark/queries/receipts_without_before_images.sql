-- Receipts changes without update before-images; a NULL operation stays.
SELECT * FROM dbo_receipts_ct WHERE ct_operation IS DISTINCT FROM 3
