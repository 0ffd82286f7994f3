-- Gross margin per product against its cheapest current supplier price.
WITH {{ _latest }},
cost AS (SELECT product_id, MIN(supply_price) AS cost FROM latest_bridge GROUP BY product_id HAVING MIN(supply_price) IS NOT NULL),
sales AS (SELECT product_id, SUM(quantity) AS units, SUM(amount) AS revenue FROM sale_lines GROUP BY product_id)
SELECT s.product_id, CAST(s.units AS BIGINT) AS units, CAST(s.revenue AS DOUBLE) AS revenue,
       CAST(s.units * c.cost AS DOUBLE) AS cost, CAST(s.revenue - s.units * c.cost AS DOUBLE) AS margin,
       CASE WHEN s.revenue <> 0 THEN CAST(s.revenue - s.units * c.cost AS DOUBLE) / CAST(s.revenue AS DOUBLE) END AS margin_share
FROM sales s JOIN cost c ON s.product_id = c.product_id
