-- Latest order lines that cannot be valued, with the first reason.
WITH {{ _latest }}
SELECT order_item_id, order_id, product_id, quantity, price,
       CASE WHEN product_id IS NULL THEN 'no product' WHEN price IS NULL THEN 'no price'
            WHEN quantity IS NULL THEN 'no quantity' ELSE 'non-positive quantity' END AS reason
FROM latest_items
WHERE product_id IS NULL OR price IS NULL OR quantity IS NULL OR quantity <= 0
