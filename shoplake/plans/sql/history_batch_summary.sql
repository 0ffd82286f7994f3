-- New, changed and unchanged keys per landed batch of the history tables.
WITH RECURSIVE {{ _silver_customers }}, {{ _silver_orders }}, {{ _silver_order_items }},
steps AS (
  SELECT 'customers' AS table_name, b.r, f.n, len(f.closed) AS closed FROM h_customers_fold f JOIN h_customers_batches b ON f.customer_id = b.customer_id AND f.n = b.n
  UNION ALL SELECT 'orders', b.r, f.n, len(f.closed) FROM h_orders_fold f JOIN h_orders_batches b ON f.order_id = b.order_id AND f.n = b.n
  UNION ALL SELECT 'order_items', b.r, f.n, len(f.closed) FROM h_order_items_fold f JOIN h_order_items_batches b ON f.order_item_id = b.order_item_id AND f.n = b.n
),
keys AS (
  SELECT table_name, CAST(r AS DATE) AS batch_date, COUNT(*) FILTER (WHERE n = 1) AS new_keys,
         COUNT(*) FILTER (WHERE n > 1 AND closed > 0) AS changed_keys, COUNT(*) FILTER (WHERE n > 1 AND closed = 0) AS unchanged_keys
  FROM steps GROUP BY 1, 2
),
landed AS (
  SELECT 'customers' AS table_name, landing_file FROM customers
  UNION ALL SELECT 'orders', landing_file FROM shop_orders
  UNION ALL SELECT 'order_items', landing_file FROM order_items
),
rows_in AS (
  SELECT table_name, CAST(strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y') AS DATE) AS batch_date, COUNT(*) AS rows_in
  FROM landed GROUP BY 1, 2
)
SELECT r.table_name, r.batch_date, CAST(r.rows_in AS BIGINT) AS rows_in, CAST(COALESCE(k.new_keys, 0) AS BIGINT) AS new_keys,
       CAST(COALESCE(k.changed_keys, 0) AS BIGINT) AS changed_keys, CAST(COALESCE(k.unchanged_keys, 0) AS BIGINT) AS unchanged_keys
FROM rows_in r LEFT JOIN keys k ON r.table_name = k.table_name AND r.batch_date = k.batch_date
