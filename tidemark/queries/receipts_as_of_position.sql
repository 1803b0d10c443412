-- Receipts at position 8000...: snapshot rows at position zero plus every change up to it; newest per key wins.
WITH feed AS (
  SELECT pr_key, workstation_id, area_id, dinner_table_id, tran_no, tran_date, customer_name, guest_count,
         amount, discount_amount, vat_amount, total_amount, status, note, lower(hex(card_token)) AS card_token,
         modified_at, repeat('0', 20) AS cdc_start_lsn, repeat('0', 20) AS cdc_seqval,
         CAST(2 AS BIGINT) AS cdc_operation, '00' AS cdc_update_mask
  FROM receipts
  UNION ALL
  SELECT pr_key, workstation_id, area_id, dinner_table_id, tran_no, tran_date, customer_name, guest_count,
         amount, discount_amount, vat_amount, total_amount, status, note, lower(hex(card_token)),
         modified_at, lower(hex(ct_start_lsn)), lower(hex(ct_seqval)),
         CAST(ct_operation AS BIGINT), lower(hex(ct_update_mask))
  FROM dbo_receipts_ct
  WHERE ct_operation IS DISTINCT FROM 3 AND ct_start_lsn <= from_hex('80000000000000000000')
)
SELECT * FROM (
  SELECT * FROM feed
  QUALIFY row_number() OVER (PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC) = 1
) WHERE cdc_operation <> 1
