-- The receipts snapshot tagged as inserts at position zero with a one-byte zero mask.
SELECT *,
       from_hex('00000000000000000000') AS ct_start_lsn,
       from_hex('00000000000000000000') AS ct_seqval,
       CAST(2 AS INTEGER) AS ct_operation,
       from_hex('00') AS ct_update_mask
FROM receipts
