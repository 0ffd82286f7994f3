-- Recency, frequency and monetary value per customer with quintile scores.
WITH {{ _latest }},
base AS (
  SELECT customer_id, date_diff('day', CAST(MAX(order_date) AS DATE), DATE '2024-07-01') AS recency_days,
         COUNT(DISTINCT order_id) AS frequency, SUM(amount) AS money
  FROM sale_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
),
pos AS (
  SELECT *, COUNT(*) OVER () AS n,
         row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1 AS pr,
         row_number() OVER (ORDER BY frequency, customer_id) - 1 AS pf,
         row_number() OVER (ORDER BY money, customer_id) - 1 AS pm
  FROM base
)
SELECT customer_id, CAST(recency_days AS INTEGER) AS recency_days, CAST(frequency AS BIGINT) AS frequency,
       CAST(money AS DOUBLE) AS monetary,
       CAST(1 + floor(5 * pr / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * pf / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * pm / n) AS INTEGER) AS m_score
FROM pos
