-- Review mart over current review versions, exact copies counted once.
WITH RECURSIVE {{ _silver_customer_reviews }}, {{ _snapshots }},
cur AS (SELECT DISTINCT id, customer_id, product_id, rating, review_text, review_date
        FROM silver_customer_reviews WHERE is_active)
SELECT p.product_id, p.name AS product_name,
       CAST(SUM(cr.rating) AS DOUBLE) / NULLIF(COUNT(cr.rating), 0) AS avg_rating,
       CAST(COUNT(cr.review_text) AS BIGINT) AS total_reviews,
       CAST(COUNT(CASE WHEN cr.rating >= 4 THEN 1 END) AS BIGINT) AS positive_reviews,
       CAST(COUNT(CASE WHEN cr.rating < 3 THEN 1 END) AS BIGINT) AS negative_reviews
FROM silver_products p
LEFT JOIN cur cr ON p.product_id = cr.product_id
WHERE p.is_quarantined = false
GROUP BY 1, 2
