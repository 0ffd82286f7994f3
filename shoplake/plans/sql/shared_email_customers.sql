-- Groups of different customers sharing one normalised email.
WITH {{ _latest }},
e AS (SELECT customer_id, lower(trim(email)) AS email_norm FROM latest_customers WHERE email IS NOT NULL AND trim(email) <> '')
SELECT email_norm, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customer_count,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM e GROUP BY email_norm HAVING COUNT(DISTINCT customer_id) >= 2
