-- Reviews that appeared, changed or disappeared between consecutive snapshots.
WITH dates AS (SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS prev FROM (SELECT DISTINCT load_date FROM customer_reviews)),
sets AS (
  SELECT load_date, id, list_sort(list(DISTINCT {'c': customer_id, 'p': product_id, 'r': rating, 't': review_text, 'd': review_date})) AS s
  FROM customer_reviews GROUP BY load_date, id
),
cur AS (SELECT s.*, d.prev FROM sets s JOIN dates d ON s.load_date = d.load_date WHERE d.prev IS NOT NULL),
old AS (SELECT s.*, d.load_date AS nxt FROM sets s JOIN dates d ON s.load_date = d.prev)
SELECT COALESCE(c.load_date, o.nxt) AS load_date, CASE WHEN c.load_date IS NOT NULL THEN c.id ELSE o.id END AS id,
       CASE WHEN o.load_date IS NULL THEN 'new' WHEN c.load_date IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur c FULL OUTER JOIN old o ON c.prev = o.load_date AND c.id IS NOT DISTINCT FROM o.id
WHERE o.load_date IS NULL OR c.load_date IS NULL OR c.s IS DISTINCT FROM o.s
