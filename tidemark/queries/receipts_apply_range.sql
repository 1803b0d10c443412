-- The first-load receipts replica after merging the change range [7ffd..., 8001...].
WITH replica AS (
  SELECT pr_key, workstation_id, area_id, dinner_table_id, tran_no, tran_date, customer_name, guest_count,
         amount, discount_amount, vat_amount, total_amount, status, note, lower(hex(card_token)) AS card_token,
         modified_at, repeat('0', 20) AS cdc_start_lsn, repeat('0', 20) AS cdc_seqval,
         CAST(2 AS BIGINT) AS cdc_operation, '00' AS cdc_update_mask,
         TIMESTAMP '2026-03-08 00:00:00' AS sync_time, DATE '2026-03-08' AS sync_date
  FROM receipts
), winners AS (
  SELECT pr_key, workstation_id, area_id, dinner_table_id, tran_no, tran_date, customer_name, guest_count,
         amount, discount_amount, vat_amount, total_amount, status, note, lower(hex(card_token)) AS card_token,
         modified_at, lower(hex(ct_start_lsn)) AS cdc_start_lsn, lower(hex(ct_seqval)) AS cdc_seqval,
         CAST(ct_operation AS BIGINT) AS cdc_operation, lower(hex(ct_update_mask)) AS cdc_update_mask,
         TIMESTAMP '2026-06-01 00:00:00' AS sync_time, DATE '2026-06-01' AS sync_date
  FROM dbo_receipts_ct
  WHERE ct_operation IS DISTINCT FROM 3 AND ct_start_lsn BETWEEN from_hex('7ffd0000000000000000') AND from_hex('80010000000000000000')
  QUALIFY row_number() OVER (PARTITION BY pr_key ORDER BY ct_start_lsn DESC, ct_seqval DESC) = 1
)
SELECT * FROM replica WHERE pr_key NOT IN (SELECT pr_key FROM winners)
UNION ALL
SELECT * FROM winners WHERE cdc_operation <> 1
