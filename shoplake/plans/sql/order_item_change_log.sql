-- One row per replaced order-line version with old and new quantity and price.
WITH RECURSIVE {{ _silver_order_items }}
SELECT o.order_item_id, o.effective_end_date AS changed_at, o.quantity AS old_quantity, n.quantity AS new_quantity,
       o.price AS old_price, n.price AS new_price, o.updated_at AS old_updated_at, n.updated_at AS new_updated_at
FROM silver_order_items o
JOIN silver_order_items n ON o.order_item_id = n.order_item_id AND n.effective_start_date = o.effective_end_date
WHERE NOT o.is_active
