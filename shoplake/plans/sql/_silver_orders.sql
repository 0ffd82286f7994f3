-- Type-2 history of orders (CTE fragment).
h_orders_rows AS (
  SELECT * FROM (SELECT order_id, customer_id, order_date, total_amount, updated_at, r, 1 AS m FROM (SELECT order_id, customer_id, order_date, total_amount, updated_at, CAST(strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y') AS TIMESTAMP) + INTERVAL 6 HOUR AS r FROM shop_orders) GROUP BY ALL) QUALIFY updated_at = max(updated_at) OVER (PARTITION BY order_id, r)
),
h_orders_batches AS (
  SELECT order_id, r, row_number() OVER (PARTITION BY order_id ORDER BY r) AS n,
         list({'v': {'customer_id': customer_id, 'order_date': order_date, 'total_amount': total_amount, 'updated_at': updated_at}, 'm': m}) AS rows
  FROM h_orders_rows WHERE NOT (order_id IS NULL) GROUP BY order_id, r
),
h_orders_fold AS (
  SELECT order_id, n, list_transform(rows, lambda a: {'v': a.v, 'm': a.m, 's': r}) AS cur,
         list_transform(list_filter(rows, lambda a: false), lambda a: {'v': a.v, 'm': a.m, 's': r, 'e': r}) AS closed
  FROM h_orders_batches WHERE n = 1
  UNION ALL
  SELECT q.order_id, q.n,
         CASE WHEN len(list_filter(f.cur, lambda c: NOT list_bool_or(list_transform(q.rows, lambda a: coalesce(c.v.customer_id <> a.v.customer_id, false) OR coalesce(c.v.order_date <> a.v.order_date, false) OR coalesce(c.v.total_amount <> a.v.total_amount, false) OR coalesce(c.v.updated_at <> a.v.updated_at, false))))) = 0
              THEN list_transform(q.rows, lambda a: {'v': a.v, 'm': a.m, 's': q.r})
              ELSE list_filter(f.cur, lambda c: NOT list_bool_or(list_transform(q.rows, lambda a: coalesce(c.v.customer_id <> a.v.customer_id, false) OR coalesce(c.v.order_date <> a.v.order_date, false) OR coalesce(c.v.total_amount <> a.v.total_amount, false) OR coalesce(c.v.updated_at <> a.v.updated_at, false)))) END,
         list_transform(list_filter(f.cur, lambda c: list_bool_or(list_transform(q.rows, lambda a: coalesce(c.v.customer_id <> a.v.customer_id, false) OR coalesce(c.v.order_date <> a.v.order_date, false) OR coalesce(c.v.total_amount <> a.v.total_amount, false) OR coalesce(c.v.updated_at <> a.v.updated_at, false)))),
                        lambda c: {'v': c.v, 'm': c.m, 's': c.s, 'e': q.r})
  FROM h_orders_fold f JOIN h_orders_batches q ON q.order_id = f.order_id AND q.n = f.n + 1
),
h_orders_last AS (
  SELECT order_id, cur FROM h_orders_fold QUALIFY n = max(n) OVER (PARTITION BY order_id)
),
h_orders_versions AS (
  SELECT order_id, x.v.customer_id AS customer_id, x.v.order_date AS order_date, x.v.total_amount AS total_amount, x.v.updated_at AS updated_at, x.s AS effective_start_date, x.e AS effective_end_date, false AS is_active, x.m AS m
  FROM (SELECT order_id, unnest(closed) AS x FROM h_orders_fold)
  UNION ALL
  SELECT order_id, x.v.customer_id AS customer_id, x.v.order_date AS order_date, x.v.total_amount AS total_amount, x.v.updated_at AS updated_at, x.s, x.s, true, x.m FROM (SELECT order_id, unnest(cur) AS x FROM h_orders_last)
  UNION ALL
  SELECT order_id, customer_id, order_date, total_amount, updated_at, r, r, true, m FROM h_orders_rows WHERE order_id IS NULL
),
silver_orders AS (
  SELECT order_id, customer_id, order_date, total_amount, updated_at, effective_start_date, effective_end_date, is_active
  FROM h_orders_versions, range(m) AS _copies
)
