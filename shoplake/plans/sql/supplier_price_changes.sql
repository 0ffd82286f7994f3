-- Every change of supply price of a supplier-product pair.
WITH RECURSIVE {{ _silver_product_suppliers }},
v AS (SELECT DISTINCT * FROM silver_product_suppliers),
o AS (
  SELECT supplier_id, product_id, effective_start_date, supply_price,
         lag(supply_price) OVER w AS old_price, row_number() OVER w AS n
  FROM v WINDOW w AS (PARTITION BY supplier_id, product_id ORDER BY effective_start_date, last_updated)
)
SELECT supplier_id, product_id, effective_start_date AS changed_at, old_price, supply_price AS new_price,
       CASE WHEN old_price <> 0 THEN CAST(supply_price - old_price AS DOUBLE) / CAST(old_price AS DOUBLE) * 100 END AS pct_change
FROM o WHERE n > 1 AND old_price IS DISTINCT FROM supply_price
