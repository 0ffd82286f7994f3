-- Sales per UTC order day, category and product from current orders and lines.
WITH RECURSIVE {{ _silver_orders }}, {{ _silver_order_items }}, {{ _snapshots }}
SELECT CAST(o.order_date AS DATE) AS order_day, p.category_id, c.name AS category_name, oi.product_id,
       p.name AS product_name,
       CAST(SUM(oi.quantity) AS BIGINT) AS total_units_sold,
       CAST(SUM(oi.price * oi.quantity) AS DOUBLE) AS total_sales,
       CAST(COUNT(DISTINCT o.customer_id) AS BIGINT) AS unique_customers
FROM silver_orders o
JOIN silver_order_items oi ON o.order_id = oi.order_id
JOIN silver_products p ON oi.product_id = p.product_id
JOIN silver_categories c ON p.category_id = c.category_id
WHERE o.is_active AND oi.is_active
GROUP BY 1, 2, 3, 4, 5
