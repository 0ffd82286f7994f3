-- Revenue and units by category and month with category subtotals and a grand total.
WITH {{ _latest }},
lines AS (
  SELECT p.category_id, CAST(date_trunc('month', s.order_date) AS DATE) AS month, s.quantity, s.amount
  FROM sale_lines s LEFT JOIN products p ON s.product_id = p.product_id
)
SELECT category_id, month, 0 AS level, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(amount) AS DOUBLE) AS revenue
FROM lines GROUP BY category_id, month
UNION ALL
SELECT category_id, NULL, 1, CAST(SUM(quantity) AS BIGINT), CAST(SUM(amount) AS DOUBLE) FROM lines GROUP BY category_id
UNION ALL
SELECT NULL, NULL, 2, CAST(SUM(quantity) AS BIGINT), CAST(SUM(amount) AS DOUBLE) FROM lines
