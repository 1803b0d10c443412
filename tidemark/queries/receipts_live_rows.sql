-- Live receipts from the change log alone: newest change per key unless it is a delete.
SELECT pr_key, workstation_id, area_id, dinner_table_id, tran_no, tran_date, customer_name, guest_count,
       amount, discount_amount, vat_amount, total_amount, status, note, lower(hex(card_token)) AS card_token,
       modified_at, lower(hex(ct_start_lsn)) AS cdc_start_lsn, lower(hex(ct_seqval)) AS cdc_seqval,
       CAST(ct_operation AS BIGINT) AS cdc_operation, lower(hex(ct_update_mask)) AS cdc_update_mask
FROM (
  SELECT * FROM dbo_receipts_ct WHERE ct_operation IS DISTINCT FROM 3
  QUALIFY row_number() OVER (PARTITION BY pr_key ORDER BY ct_start_lsn DESC, ct_seqval DESC) = 1
)
WHERE ct_operation <> 1
