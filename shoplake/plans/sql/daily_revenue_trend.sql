-- Daily revenue and orders over every day of the span, with a trailing seven-day sum.
WITH {{ _latest }},
daily AS (
  SELECT CAST(order_date AS DATE) AS day, SUM(amount) AS revenue, COUNT(DISTINCT order_id) AS orders
  FROM sale_lines GROUP BY 1
),
days AS (
  SELECT CAST(d AS DATE) AS day
  FROM (SELECT MIN(day) AS a, MAX(day) AS b FROM daily), generate_series(a, b, INTERVAL 1 DAY) AS g(d)
),
full_days AS (
  SELECT days.day, COALESCE(daily.revenue, 0) AS revenue, COALESCE(daily.orders, 0) AS orders
  FROM days LEFT JOIN daily ON days.day = daily.day
)
SELECT f.day, CAST(f.revenue AS DOUBLE) AS revenue, CAST(f.orders AS BIGINT) AS orders,
       CAST((SELECT SUM(g.revenue) FROM full_days g WHERE g.day BETWEEN f.day - 6 AND f.day) AS DOUBLE) AS revenue_7d
FROM full_days f
