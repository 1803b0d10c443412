-- Receipt-line keys held by more than one snapshot row, with their number of different rows.
WITH copies AS (
  SELECT pr_detail_id, count(*) AS copies FROM receipt_lines GROUP BY pr_detail_id HAVING count(*) > 1
), uniq AS (
  SELECT pr_detail_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM receipt_lines) GROUP BY pr_detail_id
)
SELECT pr_detail_id, copies, distinct_rows FROM copies JOIN uniq USING (pr_detail_id)
