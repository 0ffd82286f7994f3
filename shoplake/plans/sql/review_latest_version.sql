-- Latest known content of every review, flagged when gone from the newest snapshot.
WITH r AS (SELECT DISTINCT * FROM customer_reviews),
l AS (SELECT *, MAX(load_date) OVER (PARTITION BY id) AS last FROM r)
SELECT id, customer_id, product_id, rating, review_text, review_date, load_date AS last_seen,
       load_date < (SELECT MAX(load_date) FROM customer_reviews) AS removed
FROM l WHERE load_date = last
