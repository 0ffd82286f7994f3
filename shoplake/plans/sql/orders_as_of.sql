-- The version of each order current at 2024-06-15 12:00:00 UTC.
WITH RECURSIVE {{ _silver_orders }}
SELECT order_id, customer_id, order_date, total_amount, updated_at FROM silver_orders
WHERE effective_start_date <= TIMESTAMP '2024-06-15 12:00:00'
  AND (is_active OR effective_end_date > TIMESTAMP '2024-06-15 12:00:00')
