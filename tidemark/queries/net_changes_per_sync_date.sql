-- Per table and sync date, keys by what happened to them overall since the positions of all earlier dates.
WITH changes AS (
  SELECT 'dbo.receipts' AS source_table, concat_ws('/', pr_key) AS k, lower(hex(ct_start_lsn)) AS lsn,
         lower(hex(ct_seqval)) AS seq, ct_operation AS op
  FROM dbo_receipts_ct WHERE ct_operation IS DISTINCT FROM 3
  UNION ALL
  SELECT 'dbo.receipt_lines' AS source_table, concat_ws('/', pr_detail_id) AS k, lower(hex(ct_start_lsn)) AS lsn,
         lower(hex(ct_seqval)) AS seq, ct_operation AS op
  FROM dbo_receipt_lines_ct WHERE ct_operation IS DISTINCT FROM 3
  UNION ALL
  SELECT 'dbo.dining_tables' AS source_table, concat_ws('/', area_id, dinner_table_id, workstation_id) AS k, lower(hex(ct_start_lsn)) AS lsn,
         lower(hex(ct_seqval)) AS seq, ct_operation AS op
  FROM dbo_dining_tables_ct WHERE ct_operation IS DISTINCT FROM 3
), ends AS (
  SELECT replace(table_id, 'pos_main.pos_replica.', 'dbo.') AS source_table, CAST(written_at AS DATE) AS sync_date,
         max(lower(last_lsn)) AS own_end
  FROM sync_checkpoints
  WHERE regexp_full_match(last_lsn, '[0-9a-fA-F]{20}') AND CAST(written_at AS DATE) <> DATE '2026-06-01'
    AND table_id IN ('pos_main.pos_replica.receipts', 'pos_main.pos_replica.receipt_lines',
                     'pos_main.pos_replica.dining_tables')
  GROUP BY ALL
  UNION ALL
  SELECT source_table, DATE '2026-06-01', max(lsn) FROM changes GROUP BY source_table
), spans AS (
  SELECT *, coalesce(max(own_end) OVER (PARTITION BY source_table ORDER BY sync_date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '') AS start
  FROM ends
), per_key AS (
  SELECT s.source_table, s.sync_date, k, arg_min(op, lsn || seq) AS first_op, arg_max(op, lsn || seq) AS last_op
  FROM spans s JOIN changes c ON c.source_table = s.source_table AND c.lsn > s.start AND c.lsn <= s.own_end
  GROUP BY ALL
)
SELECT s.source_table, s.sync_date,
       count(*) FILTER (first_op = 2 AND last_op <> 1) AS inserts,
       count(*) FILTER (first_op <> 2 AND last_op <> 1) AS updates,
       count(*) FILTER (first_op <> 2 AND last_op = 1) AS deletes
FROM spans s LEFT JOIN per_key p ON p.source_table = s.source_table AND p.sync_date = s.sync_date
GROUP BY ALL
