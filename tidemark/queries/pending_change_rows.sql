-- Distinct change rows (before-images excluded) between each planned table's start position and the
-- connection's high watermark, for the tables whose next run applies changes or has nothing to do.
WITH entries AS (
  SELECT DISTINCT connection_id, source_table, target_dataset, target_table
  FROM sync_manifest WHERE coalesce(active, true)
), changes AS (
  SELECT DISTINCT 'dbo.receipts' AS source_table, lower(hex(ct_start_lsn)) AS lsn, ct_seqval, ct_operation
  FROM dbo_receipts_ct WHERE ct_operation IS DISTINCT FROM 3
  UNION ALL
  SELECT DISTINCT 'dbo.receipt_lines', lower(hex(ct_start_lsn)), ct_seqval, ct_operation
  FROM dbo_receipt_lines_ct WHERE ct_operation IS DISTINCT FROM 3
  UNION ALL
  SELECT DISTINCT 'dbo.dining_tables', lower(hex(ct_start_lsn)), ct_seqval, ct_operation
  FROM dbo_dining_tables_ct WHERE ct_operation IS DISTINCT FROM 3
), marks AS (
  SELECT source_table, min(lsn) AS low, max(lsn) AS high FROM changes GROUP BY source_table
), all_marks AS (
  SELECT 'dbo.receipts' AS source_table, lower(hex(min(ct_start_lsn))) AS low, lower(hex(max(ct_start_lsn))) AS high
  FROM dbo_receipts_ct
  UNION ALL SELECT 'dbo.receipt_lines', lower(hex(min(ct_start_lsn))), lower(hex(max(ct_start_lsn)))
  FROM dbo_receipt_lines_ct
  UNION ALL SELECT 'dbo.dining_tables', lower(hex(min(ct_start_lsn))), lower(hex(max(ct_start_lsn)))
  FROM dbo_dining_tables_ct
), highs AS (
  SELECT connection_id, coalesce(max(m.high), repeat('0', 20)) AS high
  FROM (SELECT DISTINCT connection_id, source_table FROM entries) LEFT JOIN all_marks m USING (source_table)
  GROUP BY connection_id
), ck AS (
  SELECT table_id,
         CASE WHEN regexp_full_match(last_lsn, '[0-9a-fA-F]{20}') THEN lower(last_lsn) END AS last_lsn
  FROM sync_checkpoints
  QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY version DESC, written_at DESC) = 1
), planned AS (
  SELECT e.connection_id, e.target_dataset, e.target_table, e.source_table,
         coalesce(ck.last_lsn, m.low) AS from_lsn, h.high AS to_lsn,
         coalesce(ck.last_lsn = h.high, false) AS done
  FROM entries e
  JOIN ck ON ck.table_id = e.connection_id || '.' || e.target_dataset || '.' || e.target_table
  JOIN all_marks m USING (source_table)
  JOIN highs h USING (connection_id)
  WHERE ck.last_lsn IS NULL OR ck.last_lsn <= h.high
)
SELECT p.connection_id, p.target_dataset, p.target_table, count(c.lsn) AS pending_rows
FROM planned p LEFT JOIN changes c
  ON c.source_table = p.source_table AND c.lsn BETWEEN p.from_lsn AND p.to_lsn AND NOT p.done
GROUP BY p.connection_id, p.target_dataset, p.target_table
