-- One row per current customer with order-level measures from current versions.
WITH RECURSIVE {{ _silver_customers }}, {{ _silver_orders }}, {{ _silver_order_items }},
order_sums AS (
  SELECT o.order_id, o.customer_id, o.order_date, SUM(oi.price * oi.quantity) AS order_sum
  FROM silver_orders o LEFT JOIN silver_order_items oi ON o.order_id = oi.order_id AND oi.is_active
  WHERE o.is_active GROUP BY o.order_id, o.customer_id, o.order_date
)
SELECT c.customer_id, c.name AS customer_name,
       CAST(COUNT(DISTINCT s.order_id) AS BIGINT) AS total_orders,
       CAST(SUM(s.order_sum) AS DOUBLE) AS total_spent,
       MAX(s.order_date) AS last_order_date,
       CAST(date_diff('day', CAST(MAX(s.order_date) AS DATE), DATE '2024-07-01') AS INTEGER) AS days_since_last_order,
       CAST(SUM(s.order_sum) AS DOUBLE) / NULLIF(COUNT(s.order_sum), 0) AS avg_order_value
FROM silver_customers c LEFT JOIN order_sums s ON c.customer_id = s.customer_id
WHERE c.is_active
GROUP BY c.customer_id, c.name
