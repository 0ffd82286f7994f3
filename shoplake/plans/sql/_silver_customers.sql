-- Type-2 history of customers (CTE fragment).
h_customers_rows AS (
  SELECT * FROM (SELECT customer_id, name, email, updated_at, r, 1 AS m FROM (SELECT customer_id, name, email, updated_at, CAST(strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y') AS TIMESTAMP) + INTERVAL 6 HOUR AS r FROM customers) GROUP BY ALL) QUALIFY updated_at = max(updated_at) OVER (PARTITION BY customer_id, r)
),
h_customers_batches AS (
  SELECT customer_id, r, row_number() OVER (PARTITION BY customer_id ORDER BY r) AS n,
         list({'v': {'name': name, 'email': email, 'updated_at': updated_at}, 'm': m}) AS rows
  FROM h_customers_rows WHERE NOT (customer_id IS NULL) GROUP BY customer_id, r
),
h_customers_fold AS (
  SELECT customer_id, n, list_transform(rows, lambda a: {'v': a.v, 'm': a.m, 's': r}) AS cur,
         list_transform(list_filter(rows, lambda a: false), lambda a: {'v': a.v, 'm': a.m, 's': r, 'e': r}) AS closed
  FROM h_customers_batches WHERE n = 1
  UNION ALL
  SELECT q.customer_id, q.n,
         CASE WHEN len(list_filter(f.cur, lambda c: NOT list_bool_or(list_transform(q.rows, lambda a: coalesce(c.v.name <> a.v.name, false) OR coalesce(c.v.email <> a.v.email, false) OR coalesce(c.v.updated_at <> a.v.updated_at, false))))) = 0
              THEN list_transform(q.rows, lambda a: {'v': a.v, 'm': a.m, 's': q.r})
              ELSE list_filter(f.cur, lambda c: NOT list_bool_or(list_transform(q.rows, lambda a: coalesce(c.v.name <> a.v.name, false) OR coalesce(c.v.email <> a.v.email, false) OR coalesce(c.v.updated_at <> a.v.updated_at, false)))) END,
         list_transform(list_filter(f.cur, lambda c: list_bool_or(list_transform(q.rows, lambda a: coalesce(c.v.name <> a.v.name, false) OR coalesce(c.v.email <> a.v.email, false) OR coalesce(c.v.updated_at <> a.v.updated_at, false)))),
                        lambda c: {'v': c.v, 'm': c.m, 's': c.s, 'e': q.r})
  FROM h_customers_fold f JOIN h_customers_batches q ON q.customer_id = f.customer_id AND q.n = f.n + 1
),
h_customers_last AS (
  SELECT customer_id, cur FROM h_customers_fold QUALIFY n = max(n) OVER (PARTITION BY customer_id)
),
h_customers_versions AS (
  SELECT customer_id, x.v.name AS name, x.v.email AS email, x.v.updated_at AS updated_at, x.s AS effective_start_date, x.e AS effective_end_date, false AS is_active, x.m AS m
  FROM (SELECT customer_id, unnest(closed) AS x FROM h_customers_fold)
  UNION ALL
  SELECT customer_id, x.v.name AS name, x.v.email AS email, x.v.updated_at AS updated_at, x.s, x.s, true, x.m FROM (SELECT customer_id, unnest(cur) AS x FROM h_customers_last)
  UNION ALL
  SELECT customer_id, name, email, updated_at, r, r, true, m FROM h_customers_rows WHERE customer_id IS NULL
),
silver_customers AS (
  SELECT customer_id, name, email, updated_at, effective_start_date, effective_end_date, is_active
  FROM h_customers_versions, range(m) AS _copies
)
