-- Values that differ between the two images of an update.
WITH images AS (SELECT DISTINCT * FROM dbo_receipts_ct WHERE ct_operation IN (3, 4)),
pairs AS (
    SELECT b.pr_key, lower(hex(b.ct_start_lsn)) AS cdc_start_lsn, lower(hex(b.ct_seqval)) AS cdc_seqval, a.modified_at AS changed_at,
           unnest([
               {'name': 'workstation_id', 'old': b.workstation_id::VARCHAR, 'new': a.workstation_id::VARCHAR},
               {'name': 'area_id', 'old': b.area_id::VARCHAR, 'new': a.area_id::VARCHAR},
               {'name': 'dinner_table_id', 'old': b.dinner_table_id::VARCHAR, 'new': a.dinner_table_id::VARCHAR},
               {'name': 'tran_no', 'old': b.tran_no::VARCHAR, 'new': a.tran_no::VARCHAR},
               {'name': 'tran_date', 'old': strftime(b.tran_date, '%Y-%m-%d %H:%M:%S.%f'), 'new': strftime(a.tran_date, '%Y-%m-%d %H:%M:%S.%f')},
               {'name': 'customer_name', 'old': b.customer_name::VARCHAR, 'new': a.customer_name::VARCHAR},
               {'name': 'guest_count', 'old': b.guest_count::VARCHAR, 'new': a.guest_count::VARCHAR},
               {'name': 'amount', 'old': b.amount::VARCHAR, 'new': a.amount::VARCHAR},
               {'name': 'discount_amount', 'old': b.discount_amount::VARCHAR, 'new': a.discount_amount::VARCHAR},
               {'name': 'vat_amount', 'old': b.vat_amount::VARCHAR, 'new': a.vat_amount::VARCHAR},
               {'name': 'total_amount', 'old': b.total_amount::VARCHAR, 'new': a.total_amount::VARCHAR},
               {'name': 'status', 'old': b.status::VARCHAR, 'new': a.status::VARCHAR},
               {'name': 'note', 'old': b.note::VARCHAR, 'new': a.note::VARCHAR},
               {'name': 'card_token', 'old': lower(hex(b.card_token)), 'new': lower(hex(a.card_token))},
               {'name': 'modified_at', 'old': strftime(b.modified_at, '%Y-%m-%d %H:%M:%S.%f'), 'new': strftime(a.modified_at, '%Y-%m-%d %H:%M:%S.%f')},
               {'name': 'pr_key', 'old': b.pr_key::VARCHAR, 'new': a.pr_key::VARCHAR}
           ]) AS value
    FROM images b JOIN images a USING (pr_key, ct_start_lsn, ct_seqval)
    WHERE b.ct_operation = 3 AND a.ct_operation = 4
)
SELECT pr_key, cdc_start_lsn, cdc_seqval, value.name AS column_name, value.old AS old_value, value.new AS new_value, changed_at
FROM pairs WHERE value.old IS DISTINCT FROM value.new
