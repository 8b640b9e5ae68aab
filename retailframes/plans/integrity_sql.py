"""SQL statements of what each integrity audit returns, for DuckDB over the stored tables.

Orders are read at their current rows (latest ``updated_at`` per id); the other
tables as stored.  Text keys and enum values compare as
``rtrim(lower(strip_accents(x)))``.  Each statement returns distinct
(table_name, rule, column_name, row_id).
"""

CURRENT_ORDERS = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM shop_orders) WHERE rn = 1)
"""

NOT_NULL_SQL = CURRENT_ORDERS + """
, flags AS (
  SELECT 'shop_users' AS t, id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN email IS NULL THEN 'email' END,
    CASE WHEN password IS NULL THEN 'password' END, CASE WHEN name IS NULL THEN 'name' END,
    CASE WHEN last_name IS NULL THEN 'last_name' END, CASE WHEN role IS NULL THEN 'role' END,
    CASE WHEN active IS NULL THEN 'active' END, CASE WHEN created_at IS NULL THEN 'created_at' END,
    CASE WHEN updated_at IS NULL THEN 'updated_at' END]) AS c FROM shop_users
  UNION ALL
  SELECT 'shop_address', id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN user_id IS NULL THEN 'user_id' END,
    CASE WHEN street IS NULL THEN 'street' END, CASE WHEN number IS NULL THEN 'number' END,
    CASE WHEN city IS NULL THEN 'city' END, CASE WHEN is_default IS NULL THEN 'is_default' END,
    CASE WHEN created_at IS NULL THEN 'created_at' END]) FROM shop_address
  UNION ALL
  SELECT 'shop_category', id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN name IS NULL THEN 'name' END,
    CASE WHEN active IS NULL THEN 'active' END, CASE WHEN created_at IS NULL THEN 'created_at' END]) FROM shop_category
  UNION ALL
  SELECT 'shop_subcategory', id, unnest([CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN category_id IS NULL THEN 'category_id' END, CASE WHEN name IS NULL THEN 'name' END,
    CASE WHEN active IS NULL THEN 'active' END, CASE WHEN created_at IS NULL THEN 'created_at' END])
  FROM shop_subcategory
  UNION ALL
  SELECT 'shop_product', id, unnest([CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN subcategory_id IS NULL THEN 'subcategory_id' END, CASE WHEN name IS NULL THEN 'name' END,
    CASE WHEN price IS NULL THEN 'price' END, CASE WHEN stock IS NULL THEN 'stock' END,
    CASE WHEN active IS NULL THEN 'active' END, CASE WHEN created_at IS NULL THEN 'created_at' END,
    CASE WHEN updated_at IS NULL THEN 'updated_at' END]) FROM shop_product
  UNION ALL
  SELECT 'shop_orders', id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN user_id IS NULL THEN 'user_id' END,
    CASE WHEN address_id IS NULL THEN 'address_id' END, CASE WHEN order_date IS NULL THEN 'order_date' END,
    CASE WHEN status IS NULL THEN 'status' END, CASE WHEN total IS NULL THEN 'total' END,
    CASE WHEN updated_at IS NULL THEN 'updated_at' END]) FROM cur
  UNION ALL
  SELECT 'shop_order_item', id, unnest([CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN product_id IS NULL THEN 'product_id' END,
    CASE WHEN quantity IS NULL THEN 'quantity' END, CASE WHEN unit_price IS NULL THEN 'unit_price' END])
  FROM shop_order_item
  UNION ALL
  SELECT 'shop_payment', id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN order_id IS NULL THEN 'order_id' END,
    CASE WHEN amount IS NULL THEN 'amount' END, CASE WHEN method IS NULL THEN 'method' END,
    CASE WHEN status IS NULL THEN 'status' END, CASE WHEN created_at IS NULL THEN 'created_at' END]) FROM shop_payment
  UNION ALL
  SELECT 'shop_shipment', id, unnest([CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN shipping_method IS NULL THEN 'shipping_method' END,
    CASE WHEN status IS NULL THEN 'status' END, CASE WHEN created_at IS NULL THEN 'created_at' END])
  FROM shop_shipment
  UNION ALL
  SELECT 'shop_bill', id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN order_id IS NULL THEN 'order_id' END,
    CASE WHEN reference IS NULL THEN 'reference' END, CASE WHEN total IS NULL THEN 'total' END,
    CASE WHEN created_at IS NULL THEN 'created_at' END]) FROM shop_bill)
SELECT DISTINCT t AS table_name, 'not_null' AS rule, c AS column_name, id AS row_id FROM flags WHERE c IS NOT NULL
"""

UNIQUE_SQL = CURRENT_ORDERS + """
, k AS (
  SELECT 'shop_users' AS t, 'id' AS c, CAST(id AS VARCHAR) AS k, id FROM shop_users
  UNION ALL SELECT 'shop_users', 'email', rtrim(lower(strip_accents(email))), id FROM shop_users
  UNION ALL SELECT 'shop_address', 'id', CAST(id AS VARCHAR), id FROM shop_address
  UNION ALL SELECT 'shop_category', 'id', CAST(id AS VARCHAR), id FROM shop_category
  UNION ALL SELECT 'shop_category', 'name', rtrim(lower(strip_accents(name))), id FROM shop_category
  UNION ALL SELECT 'shop_subcategory', 'id', CAST(id AS VARCHAR), id FROM shop_subcategory
  UNION ALL SELECT 'shop_subcategory', 'category_id,name',
            CAST(category_id AS VARCHAR) || '|' || rtrim(lower(strip_accents(name))), id FROM shop_subcategory
            WHERE category_id IS NOT NULL AND name IS NOT NULL
  UNION ALL SELECT 'shop_product', 'id', CAST(id AS VARCHAR), id FROM shop_product
  UNION ALL SELECT 'shop_orders', 'id', CAST(id AS VARCHAR), id FROM cur
  UNION ALL SELECT 'shop_order_item', 'id', CAST(id AS VARCHAR), id FROM shop_order_item
  UNION ALL SELECT 'shop_order_item', 'order_id,product_id', CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR),
            id FROM shop_order_item WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  UNION ALL SELECT 'shop_payment', 'id', CAST(id AS VARCHAR), id FROM shop_payment
  UNION ALL SELECT 'shop_shipment', 'id', CAST(id AS VARCHAR), id FROM shop_shipment
  UNION ALL SELECT 'shop_bill', 'id', CAST(id AS VARCHAR), id FROM shop_bill
  UNION ALL SELECT 'shop_bill', 'reference', rtrim(lower(strip_accents(reference))), id FROM shop_bill),
dup AS (SELECT t, c, k FROM k WHERE k IS NOT NULL GROUP BY t, c, k HAVING count(*) > 1)
SELECT DISTINCT k.t AS table_name, 'unique' AS rule, k.c AS column_name, k.id AS row_id
FROM k JOIN dup ON k.t = dup.t AND k.c = dup.c AND k.k = dup.k
"""

CHECKS_SQL = """
SELECT DISTINCT 'shop_product' AS table_name, 'check' AS rule, 'price' AS column_name, id AS row_id
FROM shop_product WHERE price < 0
UNION SELECT 'shop_product', 'check', 'stock', id FROM shop_product WHERE stock < 0
UNION SELECT 'shop_order_item', 'check', 'quantity', id FROM shop_order_item WHERE quantity <= 0
UNION SELECT 'shop_payment', 'check', 'amount', id FROM shop_payment WHERE amount <= 0
"""

ENUMS_SQL = CURRENT_ORDERS + """
SELECT DISTINCT 'shop_users' AS table_name, 'enum' AS rule, 'role' AS column_name, id AS row_id FROM shop_users
WHERE rtrim(lower(strip_accents(role))) NOT IN ('admin', 'manager', 'client')
UNION SELECT 'shop_orders', 'enum', 'status', id FROM cur
WHERE rtrim(lower(strip_accents(status))) NOT IN ('cart', 'pending', 'confirmed', 'shipped', 'delivered', 'cancelled')
UNION SELECT 'shop_payment', 'enum', 'status', id FROM shop_payment
WHERE rtrim(lower(strip_accents(status))) NOT IN ('pending', 'completed', 'failed', 'refunded')
UNION SELECT 'shop_shipment', 'enum', 'status', id FROM shop_shipment
WHERE rtrim(lower(strip_accents(status))) NOT IN ('pending', 'shipped', 'in_transit', 'delivered', 'returned')
"""

FOREIGN_KEYS_SQL = CURRENT_ORDERS + """
SELECT DISTINCT 'shop_address' AS table_name, 'foreign_key' AS rule, 'user_id' AS column_name, id AS row_id
FROM shop_address WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM shop_users WHERE id IS NOT NULL)
UNION SELECT 'shop_orders', 'foreign_key', 'user_id', id FROM cur
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM shop_users WHERE id IS NOT NULL)
UNION SELECT 'shop_orders', 'foreign_key', 'address_id', id FROM cur
WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT id FROM shop_address WHERE id IS NOT NULL)
UNION SELECT 'shop_subcategory', 'foreign_key', 'category_id', id FROM shop_subcategory
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM shop_category WHERE id IS NOT NULL)
UNION SELECT 'shop_product', 'foreign_key', 'subcategory_id', id FROM shop_product
WHERE subcategory_id IS NOT NULL AND subcategory_id NOT IN (SELECT id FROM shop_subcategory WHERE id IS NOT NULL)
UNION SELECT 'shop_order_item', 'foreign_key', 'order_id', id FROM shop_order_item
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM cur WHERE id IS NOT NULL)
UNION SELECT 'shop_order_item', 'foreign_key', 'product_id', id FROM shop_order_item
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM shop_product WHERE id IS NOT NULL)
UNION SELECT 'shop_payment', 'foreign_key', 'order_id', id FROM shop_payment
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM cur WHERE id IS NOT NULL)
UNION SELECT 'shop_shipment', 'foreign_key', 'order_id', id FROM shop_shipment
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM cur WHERE id IS NOT NULL)
UNION SELECT 'shop_bill', 'foreign_key', 'order_id', id FROM shop_bill
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM cur WHERE id IS NOT NULL)
"""

BOUNDS_SQL = """
WITH flags AS (
  SELECT 'shop_users' AS t, id, unnest([CASE WHEN length(email) > 150 THEN 'email' END,
    CASE WHEN length(password) > 255 THEN 'password' END, CASE WHEN length(name) > 100 THEN 'name' END,
    CASE WHEN length(last_name) > 100 THEN 'last_name' END]) AS c FROM shop_users
  UNION ALL
  SELECT 'shop_address', id, unnest([CASE WHEN length(street) > 200 THEN 'street' END,
    CASE WHEN length(number) > 20 THEN 'number' END, CASE WHEN length(city) > 100 THEN 'city' END,
    CASE WHEN length(postal_code) > 20 THEN 'postal_code' END]) FROM shop_address
  UNION ALL
  SELECT 'shop_category', id, unnest([CASE WHEN length(name) > 100 THEN 'name' END,
    CASE WHEN length(description) > 255 THEN 'description' END]) FROM shop_category
  UNION ALL
  SELECT 'shop_subcategory', id, unnest([CASE WHEN length(name) > 100 THEN 'name' END,
    CASE WHEN length(description) > 255 THEN 'description' END]) FROM shop_subcategory
  UNION ALL
  SELECT 'shop_product', id, unnest([CASE WHEN length(name) > 150 THEN 'name' END,
    CASE WHEN length(size) > 50 THEN 'size' END, CASE WHEN length(brand) > 100 THEN 'brand' END]) FROM shop_product
  UNION ALL
  SELECT 'shop_order_item', id, unnest([CASE WHEN abs(CAST(quantity AS DECIMAL(38,2)) * unit_price) >= 10000000000
    THEN 'subtotal' END]) FROM shop_order_item
  UNION ALL
  SELECT 'shop_payment', id, unnest([CASE WHEN length(method) > 50 THEN 'method' END]) FROM shop_payment
  UNION ALL
  SELECT 'shop_shipment', id, unnest([CASE WHEN length(tracking_number) > 100 THEN 'tracking_number' END,
    CASE WHEN length(shipping_method) > 50 THEN 'shipping_method' END]) FROM shop_shipment
  UNION ALL
  SELECT 'shop_bill', id, unnest([CASE WHEN length(reference) > 50 THEN 'reference' END]) FROM shop_bill)
SELECT DISTINCT t AS table_name, 'bounds' AS rule, c AS column_name, id AS row_id FROM flags WHERE c IS NOT NULL
"""

AUDIT_SQL = "\nUNION\n".join(f"SELECT * FROM ({q})" for q in (
    NOT_NULL_SQL, UNIQUE_SQL, CHECKS_SQL, ENUMS_SQL, FOREIGN_KEYS_SQL, BOUNDS_SQL))
