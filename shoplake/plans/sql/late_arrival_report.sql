-- Rows landed after the extract that should have seen them, per table and batch.
WITH rows AS (
  SELECT landing_file, updated_at AS chg FROM customers
  UNION ALL SELECT landing_file, updated_at FROM shop_orders
  UNION ALL SELECT landing_file, updated_at FROM order_items
  UNION ALL SELECT landing_file, last_updated FROM product_suppliers
),
dated AS (
  SELECT landing_file, chg, CAST(strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y') AS DATE) AS d
  FROM rows
),
late AS (
  SELECT *, CAST(d - 1 AS TIMESTAMPTZ) + INTERVAL 5 HOUR AS prev_extract FROM dated
  WHERE d > DATE '2024-06-01' AND chg < CAST(d - 1 AS TIMESTAMPTZ) + INTERVAL 5 HOUR
)
SELECT regexp_extract(landing_file, '^(.*)_([0-9]{8})\.json$', 1) AS table_name, d AS batch_date,
       CAST(COUNT(*) AS BIGINT) AS late_rows,
       MAX(epoch_us(prev_extract) - epoch_us(chg)) / 3600000000.0 AS max_delay_hours
FROM late GROUP BY 1, 2
