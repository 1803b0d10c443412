-- What the next run does per active manifest entry: snapshot without a checkpoint row, failed without a change
-- table or with a checkpoint past the connection's high watermark, none when equal, else changes from the
-- checkpoint (or the change table's oldest position) to the high watermark.
WITH entries AS (
  SELECT DISTINCT connection_id, source_table, target_dataset, target_table
  FROM sync_manifest WHERE coalesce(active, true)
), marks AS (
  SELECT 'dbo.receipts' AS source_table, min(ct_start_lsn) AS lo, max(ct_start_lsn) AS hi FROM dbo_receipts_ct
  UNION ALL SELECT 'dbo.receipt_lines', min(ct_start_lsn), max(ct_start_lsn) FROM dbo_receipt_lines_ct
  UNION ALL SELECT 'dbo.dining_tables', min(ct_start_lsn), max(ct_start_lsn) FROM dbo_dining_tables_ct
), highs AS (
  SELECT connection_id, coalesce(lower(hex(max(hi))), repeat('0', 20)) AS high
  FROM (SELECT DISTINCT connection_id, source_table FROM entries) LEFT JOIN marks USING (source_table)
  GROUP BY connection_id
), ck AS (
  SELECT table_id,
         CASE WHEN regexp_full_match(last_lsn, '[0-9a-fA-F]{20}') THEN lower(last_lsn) END AS last_lsn
  FROM sync_checkpoints
  QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY version DESC, written_at DESC) = 1
), planned AS (
  SELECT e.connection_id, e.target_dataset, e.target_table, h.high, lower(hex(m.lo)) AS low, ck.last_lsn,
         CASE WHEN ck.table_id IS NULL THEN 'snapshot'
              WHEN m.source_table IS NULL THEN 'failed'
              WHEN ck.last_lsn > h.high THEN 'failed'
              WHEN ck.last_lsn = h.high THEN 'none'
              ELSE 'changes' END AS action
  FROM entries e
  LEFT JOIN ck ON ck.table_id = e.connection_id || '.' || e.target_dataset || '.' || e.target_table
  LEFT JOIN highs h USING (connection_id)
  LEFT JOIN marks m USING (source_table)
)
SELECT connection_id, target_dataset, target_table, action,
       CASE WHEN action IN ('changes', 'none') THEN coalesce(last_lsn, low) END AS from_lsn,
       CASE WHEN action <> 'failed' THEN high END AS to_lsn
FROM planned
