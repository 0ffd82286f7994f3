-- Product pairs bought together in at least 20 orders, with support and confidence.
WITH {{ _latest }},
baskets AS (SELECT DISTINCT order_id, product_id FROM sale_lines),
per_product AS (SELECT product_id, COUNT(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS pair_orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING COUNT(*) >= 20
)
SELECT p.product_a, p.product_b, CAST(p.pair_orders AS BIGINT) AS pair_orders,
       CAST(pa.orders AS BIGINT) AS orders_a, CAST(pb.orders AS BIGINT) AS orders_b,
       CAST(p.pair_orders AS DOUBLE) / pa.orders AS confidence_ab,
       CAST(p.pair_orders AS DOUBLE) / pb.orders AS confidence_ba
FROM pairs p JOIN per_product pa ON p.product_a = pa.product_id JOIN per_product pb ON p.product_b = pb.product_id
