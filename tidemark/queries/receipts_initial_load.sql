-- The first-load replica of receipts: the snapshot with a zero envelope, hex card token, load time and its date.
SELECT pr_key, workstation_id, area_id, dinner_table_id, tran_no, tran_date, customer_name, guest_count,
       amount, discount_amount, vat_amount, total_amount, status, note, lower(hex(card_token)) AS card_token,
       modified_at, repeat('0', 20) AS cdc_start_lsn, repeat('0', 20) AS cdc_seqval,
       CAST(2 AS BIGINT) AS cdc_operation, '00' AS cdc_update_mask,
       TIMESTAMP '2026-03-08 00:00:00' AS sync_time, DATE '2026-03-08' AS sync_date
FROM receipts
