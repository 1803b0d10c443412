-- Live receipt lines (after their whole log) whose receipt is not live after the receipts log.
WITH lines AS (
  SELECT pr_detail_id, pr_key, cdc_operation FROM (
    SELECT pr_detail_id, pr_key, line_no, item_id, quantity, unit_price, amount, extra_note, modified_at,
           repeat('0', 20) AS cdc_start_lsn, repeat('0', 20) AS cdc_seqval, 2 AS cdc_operation FROM receipt_lines
    UNION ALL
    SELECT pr_detail_id, pr_key, line_no, item_id, quantity, unit_price, amount, extra_note, modified_at,
           lower(hex(ct_start_lsn)), lower(hex(ct_seqval)), ct_operation
    FROM dbo_receipt_lines_ct WHERE ct_operation IS DISTINCT FROM 3
  )
  QUALIFY row_number() OVER (PARTITION BY pr_detail_id
                             ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, modified_at DESC, line_no DESC,
                                      amount DESC, pr_key DESC NULLS LAST, item_id DESC NULLS LAST,
                                      quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
                                      extra_note DESC NULLS LAST) = 1
), receipts_live AS (
  SELECT pr_key, cdc_operation FROM (
    SELECT pr_key, repeat('0', 20) AS cdc_start_lsn, repeat('0', 20) AS cdc_seqval, 2 AS cdc_operation FROM receipts
    UNION ALL
    SELECT pr_key, lower(hex(ct_start_lsn)), lower(hex(ct_seqval)), ct_operation
    FROM dbo_receipts_ct WHERE ct_operation IS DISTINCT FROM 3
  )
  QUALIFY row_number() OVER (PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC) = 1
)
SELECT pr_detail_id, pr_key FROM lines l
WHERE cdc_operation <> 1
  AND NOT EXISTS (SELECT 1 FROM receipts_live r WHERE r.cdc_operation <> 1 AND r.pr_key = l.pr_key)
