-- Type-2 history of product_suppliers (CTE fragment).
h_product_suppliers_rows AS (
  SELECT * FROM (SELECT supplier_id, product_id, supply_price, last_updated, r, count(*) AS m FROM (SELECT supplier_id, product_id, supply_price, last_updated, CAST(strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y') AS TIMESTAMP) + INTERVAL 6 HOUR AS r FROM product_suppliers) GROUP BY ALL) QUALIFY last_updated = max(last_updated) OVER (PARTITION BY supplier_id, product_id, r)
),
h_product_suppliers_batches AS (
  SELECT supplier_id, product_id, r, row_number() OVER (PARTITION BY supplier_id, product_id ORDER BY r) AS n,
         list({'v': {'supply_price': supply_price, 'last_updated': last_updated}, 'm': m}) AS rows
  FROM h_product_suppliers_rows WHERE NOT (supplier_id IS NULL OR product_id IS NULL) GROUP BY supplier_id, product_id, r
),
h_product_suppliers_fold AS (
  SELECT supplier_id, product_id, n, list_transform(rows, lambda a: {'v': a.v, 'm': a.m, 's': r}) AS cur,
         list_transform(list_filter(rows, lambda a: false), lambda a: {'v': a.v, 'm': a.m, 's': r, 'e': r}) AS closed
  FROM h_product_suppliers_batches WHERE n = 1
  UNION ALL
  SELECT q.supplier_id, q.product_id, q.n,
         CASE WHEN len(list_filter(f.cur, lambda c: NOT list_bool_or(list_transform(q.rows, lambda a: coalesce(c.v.supply_price <> a.v.supply_price, false) OR coalesce(c.v.last_updated <> a.v.last_updated, false))))) = 0
              THEN list_transform(q.rows, lambda a: {'v': a.v, 'm': a.m, 's': q.r})
              ELSE list_filter(f.cur, lambda c: NOT list_bool_or(list_transform(q.rows, lambda a: coalesce(c.v.supply_price <> a.v.supply_price, false) OR coalesce(c.v.last_updated <> a.v.last_updated, false)))) END,
         list_transform(list_filter(f.cur, lambda c: list_bool_or(list_transform(q.rows, lambda a: coalesce(c.v.supply_price <> a.v.supply_price, false) OR coalesce(c.v.last_updated <> a.v.last_updated, false)))),
                        lambda c: {'v': c.v, 'm': c.m, 's': c.s, 'e': q.r})
  FROM h_product_suppliers_fold f JOIN h_product_suppliers_batches q ON q.supplier_id = f.supplier_id AND q.product_id = f.product_id AND q.n = f.n + 1
),
h_product_suppliers_last AS (
  SELECT supplier_id, product_id, cur FROM h_product_suppliers_fold QUALIFY n = max(n) OVER (PARTITION BY supplier_id, product_id)
),
h_product_suppliers_versions AS (
  SELECT supplier_id, product_id, x.v.supply_price AS supply_price, x.v.last_updated AS last_updated, x.s AS effective_start_date, x.e AS effective_end_date, false AS is_active, x.m AS m
  FROM (SELECT supplier_id, product_id, unnest(closed) AS x FROM h_product_suppliers_fold)
  UNION ALL
  SELECT supplier_id, product_id, x.v.supply_price AS supply_price, x.v.last_updated AS last_updated, x.s, x.s, true, x.m FROM (SELECT supplier_id, product_id, unnest(cur) AS x FROM h_product_suppliers_last)
  UNION ALL
  SELECT supplier_id, product_id, supply_price, last_updated, r, r, true, m FROM h_product_suppliers_rows WHERE supplier_id IS NULL OR product_id IS NULL
),
silver_product_suppliers AS (
  SELECT supplier_id, product_id, supply_price, last_updated, effective_start_date, effective_end_date, is_active
  FROM h_product_suppliers_versions, range(m) AS _copies
)
