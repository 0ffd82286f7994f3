-- Monthly gross margin per category at the supply prices in force when each order was placed.
WITH {{ _latest }},
lines AS (SELECT order_item_id, order_id, product_id, quantity, price, amount, order_date FROM sale_lines WHERE order_date IS NOT NULL),
prices AS (
  SELECT l.order_item_id, p.supply_price FROM lines l JOIN product_suppliers p ON p.product_id = l.product_id AND p.last_updated <= l.order_date
  QUALIFY row_number() OVER (PARTITION BY l.order_item_id, p.supplier_id ORDER BY p.last_updated DESC,
                             strptime(substr(p.landing_file, length(p.landing_file) - 12, 8), '%d%m%Y') DESC) = 1
),
costs AS (SELECT order_item_id, min(supply_price) AS unit_cost FROM prices GROUP BY order_item_id)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, category_id, sum(amount) AS revenue,
       coalesce(sum(amount) FILTER (unit_cost IS NOT NULL), 0) AS costed_revenue,
       coalesce(sum(unit_cost * quantity), 0) AS cost,
       coalesce(sum(amount) FILTER (unit_cost IS NOT NULL), 0) - coalesce(sum(unit_cost * quantity), 0) AS margin
FROM lines LEFT JOIN costs USING (order_item_id) LEFT JOIN products USING (product_id)
GROUP BY ALL
