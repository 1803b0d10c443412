-- The receipts change table with ct_ envelope names changed to cdc_.
SELECT pr_key, workstation_id, area_id, dinner_table_id, tran_no, tran_date, customer_name, guest_count,
       amount, discount_amount, vat_amount, total_amount, status, note, card_token, modified_at,
       ct_start_lsn AS cdc_start_lsn, ct_end_lsn AS cdc_end_lsn, ct_seqval AS cdc_seqval,
       ct_operation AS cdc_operation, ct_update_mask AS cdc_update_mask
FROM dbo_receipts_ct
