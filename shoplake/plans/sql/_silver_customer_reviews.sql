-- Type-2 history of customer_reviews (CTE fragment).
h_customer_reviews_rows AS (
  SELECT * FROM (SELECT id, customer_id, product_id, rating, review_text, review_date, r, count(*) AS m FROM (SELECT id, customer_id, product_id, rating, review_text, review_date, CAST(load_date AS TIMESTAMP) + INTERVAL 6 HOUR AS r FROM customer_reviews) GROUP BY ALL)
),
h_customer_reviews_batches AS (
  SELECT id, r, row_number() OVER (PARTITION BY id ORDER BY r) AS n,
         list({'v': {'customer_id': customer_id, 'product_id': product_id, 'rating': rating, 'review_text': review_text, 'review_date': review_date}, 'm': m}) AS rows
  FROM h_customer_reviews_rows WHERE NOT (id IS NULL) GROUP BY id, r
),
h_customer_reviews_fold AS (
  SELECT id, n, list_transform(rows, lambda a: {'v': a.v, 'm': a.m, 's': r}) AS cur,
         list_transform(list_filter(rows, lambda a: false), lambda a: {'v': a.v, 'm': a.m, 's': r, 'e': r}) AS closed
  FROM h_customer_reviews_batches WHERE n = 1
  UNION ALL
  SELECT q.id, q.n,
         CASE WHEN len(list_filter(f.cur, lambda c: NOT list_bool_or(list_transform(q.rows, lambda a: coalesce(c.v.customer_id <> a.v.customer_id, false) OR coalesce(c.v.product_id <> a.v.product_id, false) OR coalesce(c.v.rating <> a.v.rating, false) OR coalesce(c.v.review_text <> a.v.review_text, false) OR coalesce(c.v.review_date <> a.v.review_date, false))))) = 0
              THEN list_transform(q.rows, lambda a: {'v': a.v, 'm': a.m, 's': q.r})
              ELSE list_filter(f.cur, lambda c: NOT list_bool_or(list_transform(q.rows, lambda a: coalesce(c.v.customer_id <> a.v.customer_id, false) OR coalesce(c.v.product_id <> a.v.product_id, false) OR coalesce(c.v.rating <> a.v.rating, false) OR coalesce(c.v.review_text <> a.v.review_text, false) OR coalesce(c.v.review_date <> a.v.review_date, false)))) END,
         list_transform(list_filter(f.cur, lambda c: list_bool_or(list_transform(q.rows, lambda a: coalesce(c.v.customer_id <> a.v.customer_id, false) OR coalesce(c.v.product_id <> a.v.product_id, false) OR coalesce(c.v.rating <> a.v.rating, false) OR coalesce(c.v.review_text <> a.v.review_text, false) OR coalesce(c.v.review_date <> a.v.review_date, false)))),
                        lambda c: {'v': c.v, 'm': c.m, 's': c.s, 'e': q.r})
  FROM h_customer_reviews_fold f JOIN h_customer_reviews_batches q ON q.id = f.id AND q.n = f.n + 1
),
h_customer_reviews_last AS (
  SELECT id, cur FROM h_customer_reviews_fold QUALIFY n = max(n) OVER (PARTITION BY id)
),
h_customer_reviews_versions AS (
  SELECT id, x.v.customer_id AS customer_id, x.v.product_id AS product_id, x.v.rating AS rating, x.v.review_text AS review_text, x.v.review_date AS review_date, x.s AS effective_start_date, x.e AS effective_end_date, false AS is_active, x.m AS m
  FROM (SELECT id, unnest(closed) AS x FROM h_customer_reviews_fold)
  UNION ALL
  SELECT id, x.v.customer_id AS customer_id, x.v.product_id AS product_id, x.v.rating AS rating, x.v.review_text AS review_text, x.v.review_date AS review_date, x.s, x.s, true, x.m FROM (SELECT id, unnest(cur) AS x FROM h_customer_reviews_last)
  UNION ALL
  SELECT id, customer_id, product_id, rating, review_text, review_date, r, r, true, m FROM h_customer_reviews_rows WHERE id IS NULL
),
silver_customer_reviews AS (
  SELECT id, customer_id, product_id, rating, review_text, review_date, effective_start_date, effective_end_date, is_active
  FROM h_customer_reviews_versions, range(m) AS _copies
)
