-- Orders whose stated total differs from the sum of their latest lines.
WITH {{ _latest }},
lines AS (SELECT order_id, SUM(price * quantity) AS s, COUNT(*) AS n FROM latest_items GROUP BY order_id)
SELECT o.order_id, o.total_amount, CAST(COALESCE(l.s, 0) AS DECIMAL(38, 2)) AS lines_total,
       CAST(o.total_amount - COALESCE(l.s, 0) AS DECIMAL(38, 2)) AS difference,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS line_count
FROM latest_orders o LEFT JOIN lines l ON o.order_id = l.order_id
WHERE o.total_amount IS NOT NULL AND o.total_amount <> COALESCE(l.s, 0)
