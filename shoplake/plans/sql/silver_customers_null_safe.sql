-- Null-safe type-2 history of customers.
WITH RECURSIVE {{ _silver_customers_null_safe }}
SELECT customer_id, name, email, updated_at, (customer_id IS NULL OR name IS NULL OR email IS NULL) AS is_quarantined, effective_start_date, effective_end_date, is_active FROM silver_customers_null_safe
