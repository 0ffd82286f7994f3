-- Exact copies and re-sent copies per landing table.
WITH stats AS (
  SELECT 'categories' AS table_name, (SELECT COUNT(*) FROM categories) AS total_rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categories)) AS distinct_rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (landing_file) FROM categories)) AS distinct_content
  UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (landing_file) FROM products))
  UNION ALL SELECT 'customers', (SELECT COUNT(*) FROM customers), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (landing_file) FROM customers))
  UNION ALL SELECT 'shop_orders', (SELECT COUNT(*) FROM shop_orders), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (landing_file) FROM shop_orders))
  UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM order_items), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (landing_file) FROM order_items))
  UNION ALL SELECT 'suppliers', (SELECT COUNT(*) FROM suppliers), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM suppliers)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (landing_file) FROM suppliers))
  UNION ALL SELECT 'product_suppliers', (SELECT COUNT(*) FROM product_suppliers), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_suppliers)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (landing_file) FROM product_suppliers))
  UNION ALL SELECT 'customer_reviews', (SELECT COUNT(*) FROM customer_reviews), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customer_reviews)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM customer_reviews))
)
SELECT table_name, CAST(total_rows AS BIGINT) AS total_rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(distinct_content AS BIGINT) AS distinct_content,
       CAST(total_rows - distinct_rows AS BIGINT) AS exact_copies,
       CAST(distinct_rows - distinct_content AS BIGINT) AS resent_copies
FROM stats
