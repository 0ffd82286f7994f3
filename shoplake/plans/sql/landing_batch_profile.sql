-- Rows, distinct keys and change-time span per source table and landing file.
WITH per_file AS (
  SELECT landing_file, COUNT(*) AS n, COUNT(DISTINCT category_id) AS k, MIN(updated_at) AS lo, MAX(updated_at) AS hi FROM categories GROUP BY 1
  UNION ALL SELECT landing_file, COUNT(*), COUNT(DISTINCT product_id), MIN(updated_at), MAX(updated_at) FROM products GROUP BY 1
  UNION ALL SELECT landing_file, COUNT(*), COUNT(DISTINCT customer_id), MIN(updated_at), MAX(updated_at) FROM customers GROUP BY 1
  UNION ALL SELECT landing_file, COUNT(*), COUNT(DISTINCT order_id), MIN(updated_at), MAX(updated_at) FROM shop_orders GROUP BY 1
  UNION ALL SELECT landing_file, COUNT(*), COUNT(DISTINCT order_item_id), MIN(updated_at), MAX(updated_at) FROM order_items GROUP BY 1
  UNION ALL SELECT landing_file, COUNT(*), COUNT(DISTINCT supplier_id), MIN(created_at), MAX(created_at) FROM suppliers GROUP BY 1
  UNION ALL SELECT landing_file, COUNT(*), COUNT(DISTINCT (supplier_id, product_id)), MIN(last_updated), MAX(last_updated) FROM product_suppliers GROUP BY 1
)
SELECT regexp_extract(landing_file, '^(.*)_([0-9]{8})\.json$', 1) AS table_name, landing_file,
       CAST(strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y') AS DATE) AS batch_date,
       CAST(n AS BIGINT) AS rows, CAST(k AS BIGINT) AS distinct_keys, lo AS min_change, hi AS max_change
FROM per_file
