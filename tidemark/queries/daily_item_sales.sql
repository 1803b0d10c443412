-- Sales per day and dish over the final replicas: lines of live receipts that are paid.
WITH receipt_feed AS (
  SELECT pr_key, tran_date, status, ''::BLOB AS lsn, ''::BLOB AS seq, 2 AS op FROM receipts
  UNION ALL
  SELECT pr_key, tran_date, status, ct_start_lsn, ct_seqval, ct_operation
  FROM dbo_receipts_ct WHERE ct_operation IS DISTINCT FROM 3
), live_receipts AS (
  SELECT * FROM (
    SELECT * FROM receipt_feed QUALIFY row_number() OVER (PARTITION BY pr_key ORDER BY lsn DESC, seq DESC) = 1
  ) WHERE op <> 1
), line_feed AS (
  SELECT pr_detail_id, pr_key, line_no, item_id, quantity, unit_price, amount, extra_note, modified_at,
         ''::BLOB AS lsn, ''::BLOB AS seq, 2 AS op
  FROM receipt_lines
  UNION ALL
  SELECT pr_detail_id, pr_key, line_no, item_id, quantity, unit_price, amount, extra_note, modified_at,
         ct_start_lsn, ct_seqval, ct_operation
  FROM dbo_receipt_lines_ct WHERE ct_operation IS DISTINCT FROM 3
), live_lines AS (
  SELECT * FROM (
    SELECT * FROM line_feed
    QUALIFY row_number() OVER (PARTITION BY pr_detail_id
                               ORDER BY lsn DESC, seq DESC, modified_at DESC, line_no DESC, amount DESC,
                                        pr_key DESC NULLS LAST, item_id DESC NULLS LAST, quantity DESC NULLS LAST,
                                        unit_price DESC NULLS LAST, extra_note DESC NULLS LAST) = 1
  ) WHERE op <> 1
), sales AS (
  SELECT CAST(r.tran_date AS DATE) AS sale_date, l.item_id, count(*) AS lines, sum(l.quantity) AS quantity,
         sum(l.amount) AS amount
  FROM live_lines l JOIN live_receipts r ON r.pr_key = l.pr_key
  WHERE r.status = 1
  GROUP BY ALL
)
SELECT sale_date, s.item_id, item_name, lines, quantity, s.amount
FROM sales s LEFT JOIN menu_catalog m ON m.item_id = s.item_id
