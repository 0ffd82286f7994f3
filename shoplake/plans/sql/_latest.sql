-- Latest landed state of each source key, and the sale lines built from it (CTE fragment).
latest_items AS (
  SELECT * EXCLUDE (landing_file) FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC, strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y') DESC) = 1
),
latest_orders AS (
  SELECT * EXCLUDE (landing_file) FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y') DESC) = 1
),
latest_customers AS (
  SELECT * EXCLUDE (landing_file) FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y') DESC) = 1
),
latest_bridge AS (
  SELECT * EXCLUDE (landing_file) FROM product_suppliers
  QUALIFY row_number() OVER (PARTITION BY supplier_id, product_id ORDER BY last_updated DESC, strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y') DESC) = 1
),
sale_lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.price, i.price * i.quantity AS amount,
         o.customer_id, o.order_date
  FROM latest_items i JOIN latest_orders o ON i.order_id = o.order_id
  WHERE i.product_id IS NOT NULL AND i.price IS NOT NULL AND i.quantity > 0
)
