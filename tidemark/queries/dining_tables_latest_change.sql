-- Newest change per dining table (area, table, workstation), deletes included.
SELECT area_id, dinner_table_id, workstation_id, table_name, seats, status, is_active, modified_at,
       lower(hex(ct_start_lsn)) AS cdc_start_lsn, lower(hex(ct_seqval)) AS cdc_seqval,
       CAST(ct_operation AS BIGINT) AS cdc_operation, lower(hex(ct_update_mask)) AS cdc_update_mask
FROM dbo_dining_tables_ct
WHERE ct_operation IS DISTINCT FROM 3
QUALIFY row_number() OVER (PARTITION BY area_id, dinner_table_id, workstation_id
                           ORDER BY ct_start_lsn DESC, ct_seqval DESC) = 1
