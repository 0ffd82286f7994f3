-- Keys with several current rows and closed rows ending before they start.
WITH RECURSIVE {{ _silver_customers }}, {{ _silver_orders }}, {{ _silver_order_items }},
{{ _silver_product_suppliers }}, {{ _silver_customer_reviews }},
h AS (
  SELECT 'silver_customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_text, is_active, effective_start_date AS s, effective_end_date AS e FROM silver_customers
  UNION ALL SELECT 'silver_orders', CAST(order_id AS VARCHAR), is_active, effective_start_date, effective_end_date FROM silver_orders
  UNION ALL SELECT 'silver_order_items', CAST(order_item_id AS VARCHAR), is_active, effective_start_date, effective_end_date FROM silver_order_items
  UNION ALL SELECT 'silver_product_suppliers', CAST(supplier_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR), is_active, effective_start_date, effective_end_date FROM silver_product_suppliers
  UNION ALL SELECT 'silver_customer_reviews', id, is_active, effective_start_date, effective_end_date FROM silver_customer_reviews
)
SELECT table_name, key_text, 'several current rows' AS problem, CAST(COUNT(*) AS BIGINT) AS rows
FROM h WHERE is_active GROUP BY table_name, key_text HAVING COUNT(*) > 1
UNION ALL
SELECT table_name, key_text, 'end before start', CAST(COUNT(*) AS BIGINT)
FROM h WHERE NOT is_active AND e < s GROUP BY table_name, key_text
