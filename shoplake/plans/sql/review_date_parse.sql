-- Every review row with its free-text date parsed into a date.
SELECT id, load_date, review_date,
       CASE
         WHEN regexp_full_match(trim(review_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(review_date), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(review_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN CAST(try_strptime(substr(trim(review_date), 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(review_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(review_date), '%d/%m/%Y') AS DATE)
       END AS review_day
FROM customer_reviews
