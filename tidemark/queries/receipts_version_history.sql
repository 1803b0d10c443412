-- Every version of a receipt: the last change of a key in each transaction holds until the key's next one.
WITH feed AS (
  SELECT pr_key, workstation_id, area_id, dinner_table_id, tran_no, tran_date, customer_name, guest_count,
         amount, discount_amount, vat_amount, total_amount, status, note, lower(hex(card_token)) AS card_token, modified_at,
         repeat('0', 20) AS lsn, repeat('0', 20) AS seq, 2 AS op
  FROM receipts
  UNION ALL
  SELECT pr_key, workstation_id, area_id, dinner_table_id, tran_no, tran_date, customer_name, guest_count,
         amount, discount_amount, vat_amount, total_amount, status, note, lower(hex(card_token)), modified_at,
         lower(hex(ct_start_lsn)), lower(hex(ct_seqval)), ct_operation
  FROM dbo_receipts_ct WHERE ct_operation IS DISTINCT FROM 3
), counted AS (
  SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY pr_key, lsn ORDER BY seq DESC) = 1
), linked AS (
  SELECT *, lead(lsn) OVER (PARTITION BY pr_key ORDER BY lsn) AS valid_to FROM counted
)
SELECT pr_key, workstation_id, area_id, dinner_table_id, tran_no, tran_date, customer_name, guest_count,
         amount, discount_amount, vat_amount, total_amount, status, note, card_token, modified_at, lsn AS valid_from, valid_to
FROM linked WHERE op <> 1
