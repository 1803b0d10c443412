-- The receipts change table with every binary column as lower-case hex text.
SELECT pr_key, workstation_id, area_id, dinner_table_id, tran_no, tran_date, customer_name, guest_count,
       amount, discount_amount, vat_amount, total_amount, status, note, lower(hex(card_token)) AS card_token,
       modified_at, lower(hex(ct_start_lsn)) AS ct_start_lsn, lower(hex(ct_end_lsn)) AS ct_end_lsn,
       lower(hex(ct_seqval)) AS ct_seqval, ct_operation, lower(hex(ct_update_mask)) AS ct_update_mask
FROM dbo_receipts_ct
