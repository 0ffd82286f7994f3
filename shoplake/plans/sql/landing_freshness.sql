-- Newest batch, batch count, last successful audit and batches landed after it, per source table.
WITH files AS (
  SELECT DISTINCT landing_file FROM categories UNION SELECT DISTINCT landing_file FROM products
  UNION SELECT DISTINCT landing_file FROM customers UNION SELECT DISTINCT landing_file FROM shop_orders
  UNION SELECT DISTINCT landing_file FROM order_items UNION SELECT DISTINCT landing_file FROM suppliers
  UNION SELECT DISTINCT landing_file FROM product_suppliers
),
dated AS (
  SELECT regexp_extract(landing_file, '^(.*)_([0-9]{8})\.json$', 1) AS table_name,
         CAST(strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y') AS DATE) AS batch_date
  FROM files
),
audited AS (SELECT tablename, MAX(load_timestamp) AS last_audited FROM audit_log WHERE status = 'SUCCESS' GROUP BY tablename)
SELECT d.table_name, MAX(d.batch_date) AS last_batch_date, CAST(COUNT(*) AS BIGINT) AS batches,
       MAX(a.last_audited) AS last_audited,
       CAST(COUNT(*) FILTER (WHERE a.last_audited IS NULL OR d.batch_date > CAST(a.last_audited AS DATE)) AS BIGINT) AS unaudited_batches
FROM dated d LEFT JOIN audited a ON d.table_name = a.tablename
GROUP BY d.table_name
