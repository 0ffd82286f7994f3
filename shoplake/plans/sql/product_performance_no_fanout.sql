-- Per clean product and current supplier: current sales and reviews, each counted once.
WITH RECURSIVE {{ _silver_product_suppliers }}, {{ _silver_order_items }}, {{ _silver_customer_reviews }}, {{ _snapshots }},
groups AS (
  SELECT DISTINCT p.product_id, p.name AS product_name, p.category_id, c.name AS category_name,
         ps.supplier_id, s.supplier_name
  FROM silver_products p
  LEFT JOIN silver_categories c ON p.category_id = c.category_id
  LEFT JOIN (SELECT * FROM silver_product_suppliers WHERE is_active) ps ON p.product_id = ps.product_id
  LEFT JOIN silver_suppliers s ON ps.supplier_id = s.supplier_id
  WHERE p.is_quarantined = false
),
sales AS (
  SELECT product_id, SUM(quantity) AS units, SUM(price * quantity) AS revenue
  FROM silver_order_items WHERE is_active GROUP BY product_id
),
revs AS (
  SELECT product_id, CAST(SUM(rating) AS DOUBLE) / NULLIF(COUNT(rating), 0) AS avg_rating,
         COUNT(review_text) AS texts
  FROM silver_customer_reviews WHERE is_active GROUP BY product_id
)
SELECT g.*, CAST(sa.units AS BIGINT) AS total_units_sold, CAST(sa.revenue AS DOUBLE) AS total_revenue,
       r.avg_rating, CAST(COALESCE(r.texts, 0) AS BIGINT) AS total_reviews
FROM groups g LEFT JOIN sales sa ON g.product_id = sa.product_id LEFT JOIN revs r ON g.product_id = r.product_id
