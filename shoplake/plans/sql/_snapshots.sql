-- Latest full loads of the snapshot tables with their quarantine flags (CTE fragment).
silver_categories AS (
  SELECT category_id, name, updated_at, (category_id IS NULL OR name IS NULL) AS is_quarantined
  FROM categories
  WHERE strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y')
        = (SELECT max(strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y')) FROM categories)
),
silver_products AS (
  SELECT product_id, name, category_id, price, updated_at, (name IS NULL OR category_id IS NULL) AS is_quarantined
  FROM products
  WHERE strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y')
        = (SELECT max(strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y')) FROM products)
),
silver_suppliers AS (
  SELECT supplier_id, supplier_name, contact_name, phone, email, address, city, country, created_at,
         (supplier_id IS NULL OR supplier_name IS NULL) AS is_quarantined
  FROM suppliers
  WHERE strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y')
        = (SELECT max(strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y')) FROM suppliers)
)
