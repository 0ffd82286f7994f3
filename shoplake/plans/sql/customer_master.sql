-- One row per person over all accounts that share an email, directly or through others.
WITH RECURSIVE {{ _latest }},
mails AS (SELECT DISTINCT customer_id, lower(trim(email)) AS mail FROM customers WHERE customer_id IS NOT NULL AND trim(email) <> ''),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM mails a JOIN mails b USING (mail)),
reach AS (
  SELECT DISTINCT customer_id AS a, customer_id AS b FROM customers WHERE customer_id IS NOT NULL
  UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
),
accounts AS (SELECT a AS customer_id, min(b) AS person_id FROM reach GROUP BY a),
sizes AS (SELECT person_id, count(*) AS accounts FROM accounts GROUP BY person_id),
names AS (
  SELECT person_id, name FROM accounts JOIN latest_customers USING (customer_id) WHERE regexp_matches(name, '\S')
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY updated_at DESC, customer_id) = 1
),
addresses AS (
  SELECT person_id, email FROM accounts JOIN latest_customers USING (customer_id) WHERE regexp_matches(email, '\S')
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY updated_at DESC, customer_id) = 1
),
ordered AS (
  SELECT person_id, count(DISTINCT o.order_id) AS orders, max(o.order_date) AS last_order_date, sum(i.price * i.quantity) AS spent
  FROM accounts JOIN latest_orders o USING (customer_id) LEFT JOIN latest_items i ON i.order_id = o.order_id
  WHERE o.order_id IS NOT NULL GROUP BY person_id
),
reviewed AS (
  SELECT person_id, count(DISTINCT id) AS reviews FROM accounts JOIN customer_reviews USING (customer_id)
  WHERE load_date = (SELECT max(load_date) FROM customer_reviews) GROUP BY person_id
)
SELECT person_id, accounts, name, email, coalesce(orders, 0) AS orders, last_order_date,
       coalesce(spent, 0) AS total_spent, coalesce(reviews, 0) AS reviews
FROM sizes LEFT JOIN names USING (person_id) LEFT JOIN addresses USING (person_id)
LEFT JOIN ordered USING (person_id) LEFT JOIN reviewed USING (person_id)
