-- Rows and quarantined rows of each flagged silver table.
WITH RECURSIVE {{ _silver_customers }}, {{ _snapshots }},
t AS (
  SELECT 'silver_categories' AS table_name, is_quarantined FROM silver_categories
  UNION ALL SELECT 'silver_products', is_quarantined FROM silver_products
  UNION ALL SELECT 'silver_suppliers', is_quarantined FROM silver_suppliers
  UNION ALL SELECT 'silver_customers', (customer_id IS NULL OR name IS NULL OR email IS NULL) FROM silver_customers
)
SELECT table_name, CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE is_quarantined) AS BIGINT) AS quarantined_rows,
       CAST(COUNT(*) FILTER (WHERE is_quarantined) AS DOUBLE) / COUNT(*) AS quarantined_share
FROM t GROUP BY table_name
