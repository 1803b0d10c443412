-- Payload columns added to or missing from each active entry's change table compared with its snapshot.
WITH entries AS (
  SELECT DISTINCT connection_id, target_table, source_table FROM sync_manifest WHERE coalesce(active, true)
), cols AS (
  SELECT table_name, column_name FROM duckdb_columns()
), pairs AS (
  SELECT e.*, split_part(source_table, '.', 2) AS snap, replace(source_table, '.', '_') || '_ct' AS ct
  FROM entries e
  WHERE split_part(source_table, '.', 2) IN (SELECT table_name FROM cols)
    AND replace(source_table, '.', '_') || '_ct' IN (SELECT table_name FROM cols)
)
SELECT p.connection_id, p.target_table,
       coalesce((SELECT list(c.column_name ORDER BY c.column_name) FROM cols c
                 WHERE c.table_name = p.ct AND NOT starts_with(c.column_name, 'ct_')
                   AND c.column_name NOT IN (SELECT column_name FROM cols s WHERE s.table_name = p.snap)),
                []::VARCHAR[]) AS added,
       coalesce((SELECT list(s.column_name ORDER BY s.column_name) FROM cols s
                 WHERE s.table_name = p.snap
                   AND s.column_name NOT IN (SELECT column_name FROM cols c
                                             WHERE c.table_name = p.ct AND NOT starts_with(c.column_name, 'ct_'))),
                []::VARCHAR[]) AS missing
FROM pairs p
