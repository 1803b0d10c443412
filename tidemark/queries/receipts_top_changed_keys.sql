-- The ten receipts with the most distinct changes (before-images excluded), ties to the smaller key.
WITH counts AS (
  SELECT pr_key, count(*) AS changes
  FROM (SELECT DISTINCT * FROM dbo_receipts_ct WHERE ct_operation IS DISTINCT FROM 3)
  GROUP BY pr_key
)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, pr_key) AS INTEGER) AS rank, pr_key, changes
FROM counts
ORDER BY changes DESC, pr_key
LIMIT 10
