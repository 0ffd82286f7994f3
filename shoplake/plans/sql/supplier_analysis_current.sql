-- Per clean supplier: products supplied now and their current sales.
WITH RECURSIVE {{ _silver_product_suppliers }}, {{ _silver_order_items }}, {{ _snapshots }},
pairs AS (SELECT DISTINCT supplier_id, product_id FROM silver_product_suppliers WHERE is_active)
SELECT s.supplier_id, s.supplier_name,
       CAST(COUNT(DISTINCT ps.product_id) AS BIGINT) AS total_products_supplied,
       CAST(SUM(oi.quantity) AS BIGINT) AS total_units_sold,
       CAST(SUM(oi.price * oi.quantity) AS DOUBLE) AS total_revenue
FROM silver_suppliers s
LEFT JOIN pairs ps ON s.supplier_id = ps.supplier_id
LEFT JOIN (SELECT * FROM silver_order_items WHERE is_active) oi ON ps.product_id = oi.product_id
WHERE s.is_quarantined = false
GROUP BY 1, 2
