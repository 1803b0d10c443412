-- The newest sound change of each payment, unless it deletes.
SELECT payment_id, pr_key, method, amount, paid_at, modified_at, lower(hex(ct_start_lsn)) AS cdc_start_lsn, lower(hex(ct_seqval)) AS cdc_seqval,
       ct_operation::BIGINT AS cdc_operation, lower(hex(ct_update_mask)) AS cdc_update_mask,
       TIMESTAMP '2026-06-01 00:00:00' AS sync_time, DATE '2026-06-01' AS sync_date
FROM (
    SELECT * FROM dbo_receipt_payments_ct
    WHERE octet_length(ct_start_lsn) = 10 AND octet_length(ct_seqval) = 10 AND ct_operation IN (1, 2, 4) AND payment_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY payment_id
        ORDER BY ct_start_lsn DESC, ct_seqval DESC, ct_operation DESC, modified_at DESC NULLS LAST, amount DESC NULLS LAST, pr_key DESC NULLS LAST,
                 method DESC NULLS LAST, paid_at DESC NULLS LAST, ct_update_mask DESC NULLS LAST
    ) = 1
)
WHERE ct_operation <> 1
