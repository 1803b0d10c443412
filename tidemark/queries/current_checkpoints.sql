-- The newest checkpoint row per table; its position only if it is 20 hex digits, in lower case.
SELECT table_id, version,
       CASE WHEN regexp_full_match(last_lsn, '[0-9a-fA-F]{20}') THEN lower(last_lsn) END AS last_lsn
FROM sync_checkpoints
QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY version DESC, written_at DESC) = 1
