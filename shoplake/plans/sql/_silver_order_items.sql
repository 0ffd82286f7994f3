-- Type-2 history of order_items (CTE fragment).
h_order_items_rows AS (
  SELECT * FROM (SELECT order_item_id, order_id, product_id, quantity, price, updated_at, r, 1 AS m FROM (SELECT order_item_id, order_id, product_id, quantity, price, updated_at, CAST(strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y') AS TIMESTAMP) + INTERVAL 6 HOUR AS r FROM order_items) GROUP BY ALL) QUALIFY updated_at = max(updated_at) OVER (PARTITION BY order_item_id, r)
),
h_order_items_batches AS (
  SELECT order_item_id, r, row_number() OVER (PARTITION BY order_item_id ORDER BY r) AS n,
         list({'v': {'order_id': order_id, 'product_id': product_id, 'quantity': quantity, 'price': price, 'updated_at': updated_at}, 'm': m}) AS rows
  FROM h_order_items_rows WHERE NOT (order_item_id IS NULL) GROUP BY order_item_id, r
),
h_order_items_fold AS (
  SELECT order_item_id, n, list_transform(rows, lambda a: {'v': a.v, 'm': a.m, 's': r}) AS cur,
         list_transform(list_filter(rows, lambda a: false), lambda a: {'v': a.v, 'm': a.m, 's': r, 'e': r}) AS closed
  FROM h_order_items_batches WHERE n = 1
  UNION ALL
  SELECT q.order_item_id, q.n,
         CASE WHEN len(list_filter(f.cur, lambda c: NOT list_bool_or(list_transform(q.rows, lambda a: coalesce(c.v.order_id <> a.v.order_id, false) OR coalesce(c.v.product_id <> a.v.product_id, false) OR coalesce(c.v.quantity <> a.v.quantity, false) OR coalesce(c.v.price <> a.v.price, false) OR coalesce(c.v.updated_at <> a.v.updated_at, false))))) = 0
              THEN list_transform(q.rows, lambda a: {'v': a.v, 'm': a.m, 's': q.r})
              ELSE list_filter(f.cur, lambda c: NOT list_bool_or(list_transform(q.rows, lambda a: coalesce(c.v.order_id <> a.v.order_id, false) OR coalesce(c.v.product_id <> a.v.product_id, false) OR coalesce(c.v.quantity <> a.v.quantity, false) OR coalesce(c.v.price <> a.v.price, false) OR coalesce(c.v.updated_at <> a.v.updated_at, false)))) END,
         list_transform(list_filter(f.cur, lambda c: list_bool_or(list_transform(q.rows, lambda a: coalesce(c.v.order_id <> a.v.order_id, false) OR coalesce(c.v.product_id <> a.v.product_id, false) OR coalesce(c.v.quantity <> a.v.quantity, false) OR coalesce(c.v.price <> a.v.price, false) OR coalesce(c.v.updated_at <> a.v.updated_at, false)))),
                        lambda c: {'v': c.v, 'm': c.m, 's': c.s, 'e': q.r})
  FROM h_order_items_fold f JOIN h_order_items_batches q ON q.order_item_id = f.order_item_id AND q.n = f.n + 1
),
h_order_items_last AS (
  SELECT order_item_id, cur FROM h_order_items_fold QUALIFY n = max(n) OVER (PARTITION BY order_item_id)
),
h_order_items_versions AS (
  SELECT order_item_id, x.v.order_id AS order_id, x.v.product_id AS product_id, x.v.quantity AS quantity, x.v.price AS price, x.v.updated_at AS updated_at, x.s AS effective_start_date, x.e AS effective_end_date, false AS is_active, x.m AS m
  FROM (SELECT order_item_id, unnest(closed) AS x FROM h_order_items_fold)
  UNION ALL
  SELECT order_item_id, x.v.order_id AS order_id, x.v.product_id AS product_id, x.v.quantity AS quantity, x.v.price AS price, x.v.updated_at AS updated_at, x.s, x.s, true, x.m FROM (SELECT order_item_id, unnest(cur) AS x FROM h_order_items_last)
  UNION ALL
  SELECT order_item_id, order_id, product_id, quantity, price, updated_at, r, r, true, m FROM h_order_items_rows WHERE order_item_id IS NULL
),
silver_order_items AS (
  SELECT order_item_id, order_id, product_id, quantity, price, updated_at, effective_start_date, effective_end_date, is_active
  FROM h_order_items_versions, range(m) AS _copies
)
