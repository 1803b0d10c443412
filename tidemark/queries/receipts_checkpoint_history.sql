-- The checkpoint history after a receipts sync: every old row plus the high watermark as the next version.
SELECT table_id, version, last_lsn, written_at FROM sync_checkpoints
UNION ALL
SELECT 'pos_main.pos_replica.receipts',
       (SELECT max(version) FROM sync_checkpoints WHERE table_id = 'pos_main.pos_replica.receipts') + 1,
       (SELECT lower(hex(max(ct_start_lsn))) FROM dbo_receipts_ct),
       TIMESTAMP '2026-06-01 00:00:00'
