-- References to no row of the referenced table, per relation.
WITH refs AS (
  SELECT 'order_items.order_id' AS relation, order_id AS v, order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) AS ok FROM order_items
  UNION ALL SELECT 'order_items.product_id', product_id, product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) FROM order_items
  UNION ALL SELECT 'product_suppliers.product_id', product_id, product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) FROM product_suppliers
  UNION ALL SELECT 'customer_reviews.product_id', product_id, product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) FROM customer_reviews
  UNION ALL SELECT 'products.category_id', category_id, category_id IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL) FROM products
  UNION ALL SELECT 'shop_orders.customer_id', customer_id, customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) FROM shop_orders
  UNION ALL SELECT 'customer_reviews.customer_id', customer_id, customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) FROM customer_reviews
  UNION ALL SELECT 'product_suppliers.supplier_id', supplier_id, supplier_id IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL) FROM product_suppliers
)
SELECT relation, CAST(COUNT(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE v IS NOT NULL AND NOT ok) AS BIGINT) AS dangling_rows,
       CAST(COUNT(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT ok) AS BIGINT) AS dangling_values
FROM refs GROUP BY relation
