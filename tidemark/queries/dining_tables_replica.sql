-- Dining tables: snapshot rows at position zero and the whole change log, keyed by the three columns together.
WITH feed AS (
  SELECT area_id, dinner_table_id, workstation_id, table_name, seats, status, is_active, modified_at,
         repeat('0', 20) AS cdc_start_lsn, repeat('0', 20) AS cdc_seqval, CAST(2 AS BIGINT) AS cdc_operation,
         '00' AS cdc_update_mask, TIMESTAMP '2026-03-08 00:00:00' AS sync_time
  FROM (SELECT DISTINCT * FROM dining_tables)
  UNION ALL
  SELECT area_id, dinner_table_id, workstation_id, table_name, seats, status, is_active, modified_at,
         lower(hex(ct_start_lsn)), lower(hex(ct_seqval)), CAST(ct_operation AS BIGINT), lower(hex(ct_update_mask)),
         TIMESTAMP '2026-06-01 00:00:00'
  FROM dbo_dining_tables_ct WHERE ct_operation IS DISTINCT FROM 3
), winners AS (
  SELECT * FROM feed
  QUALIFY row_number() OVER (PARTITION BY area_id, dinner_table_id, workstation_id
                             ORDER BY cdc_start_lsn DESC, cdc_seqval DESC) = 1
)
SELECT *, CAST(sync_time AS DATE) AS sync_date FROM winners WHERE cdc_operation <> 1
