-- Receipt lines: snapshot rows at position zero (repeated keys resolved by the newest modified_at, then line_no,
-- then amount) and the whole change log; newest per key wins, winning deletes drop the key.
WITH feed AS (
  SELECT pr_detail_id, pr_key, line_no, item_id, quantity, unit_price, amount, extra_note, modified_at,
         repeat('0', 20) AS cdc_start_lsn, repeat('0', 20) AS cdc_seqval, CAST(2 AS BIGINT) AS cdc_operation,
         '00' AS cdc_update_mask, TIMESTAMP '2026-03-08 00:00:00' AS sync_time
  FROM receipt_lines
  UNION ALL
  SELECT pr_detail_id, pr_key, line_no, item_id, quantity, unit_price, amount, extra_note, modified_at,
         lower(hex(ct_start_lsn)), lower(hex(ct_seqval)), CAST(ct_operation AS BIGINT), lower(hex(ct_update_mask)),
         TIMESTAMP '2026-06-01 00:00:00'
  FROM dbo_receipt_lines_ct WHERE ct_operation IS DISTINCT FROM 3
), winners AS (
  SELECT * FROM feed
  QUALIFY row_number() OVER (PARTITION BY pr_detail_id
                             ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, modified_at DESC, line_no DESC,
                                      amount DESC, pr_key DESC NULLS LAST, item_id DESC NULLS LAST,
                                      quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
                                      extra_note DESC NULLS LAST) = 1
)
SELECT *, CAST(sync_time AS DATE) AS sync_date FROM winners WHERE cdc_operation <> 1
