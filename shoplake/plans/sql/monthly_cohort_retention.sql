-- Share of each monthly cohort ordering again in each later month.
WITH {{ _latest }},
o AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM latest_orders WHERE customer_id IS NOT NULL),
cohort AS (SELECT customer_id, MIN(m) AS cohort_month FROM o GROUP BY customer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohort GROUP BY cohort_month),
last_month AS (SELECT MAX(m) AS lm FROM o),
grid AS (
  SELECT s.cohort_month, s.cohort_size, g.k AS month_offset
  FROM sizes s, last_month l,
       generate_series(0, CAST(date_diff('month', s.cohort_month, l.lm) AS BIGINT)) AS g(k)
),
act AS (
  SELECT c.cohort_month, date_diff('month', c.cohort_month, o.m) AS month_offset, COUNT(DISTINCT o.customer_id) AS n
  FROM o JOIN cohort c ON o.customer_id = c.customer_id GROUP BY 1, 2
)
SELECT g.cohort_month, CAST(g.month_offset AS INTEGER) AS month_offset, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS active_customers,
       CAST(COALESCE(a.n, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a ON g.cohort_month = a.cohort_month AND g.month_offset = a.month_offset
