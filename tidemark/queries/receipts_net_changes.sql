-- One net change per receipt over [7ffd..., 8001...]: 1 if the last change deletes, 2 if the first inserts, else 4;
-- keys inserted and deleted inside the range are left out; values are the last change's.
WITH c AS (
  SELECT * FROM dbo_receipts_ct
  WHERE ct_operation IS DISTINCT FROM 3
    AND ct_start_lsn BETWEEN from_hex('7ffd0000000000000000') AND from_hex('80010000000000000000')
), first_change AS (
  SELECT pr_key, ct_operation AS first_op FROM c
  QUALIFY row_number() OVER (PARTITION BY pr_key ORDER BY ct_start_lsn, ct_seqval) = 1
), last_change AS (
  SELECT * FROM c
  QUALIFY row_number() OVER (PARTITION BY pr_key ORDER BY ct_start_lsn DESC, ct_seqval DESC) = 1
)
SELECT l.pr_key, workstation_id, area_id, dinner_table_id, tran_no, tran_date, customer_name, guest_count,
       amount, discount_amount, vat_amount, total_amount, status, note, lower(hex(card_token)) AS card_token,
       modified_at, lower(hex(ct_start_lsn)) AS cdc_start_lsn,
       CAST(CASE WHEN l.ct_operation = 1 THEN 1 WHEN f.first_op = 2 THEN 2 ELSE 4 END AS BIGINT) AS cdc_operation
FROM last_change l JOIN first_change f USING (pr_key)
WHERE NOT (f.first_op = 2 AND l.ct_operation = 1)
