-- The ten best-selling products by revenue within each category.
WITH {{ _latest }},
per_product AS (
  SELECT s.product_id, SUM(s.amount) AS revenue, SUM(s.quantity) AS units FROM sale_lines s GROUP BY s.product_id
),
ranked AS (
  SELECT p.category_id, pp.product_id, pp.revenue, pp.units,
         row_number() OVER (PARTITION BY p.category_id ORDER BY pp.revenue DESC, pp.product_id) AS rank
  FROM per_product pp LEFT JOIN products p ON pp.product_id = p.product_id
)
SELECT category_id, CAST(rank AS INTEGER) AS rank, product_id, CAST(revenue AS DOUBLE) AS revenue,
       CAST(units AS BIGINT) AS units
FROM ranked WHERE rank <= 10
