"""SQL statements of what the maintenance and document-edit jobs return, for DuckDB over the stored tables."""

from .report_sql import CTES

ORDER_ITEM_SUBTOTALS_SQL = """
SELECT DISTINCT *, CAST(quantity * unit_price AS DECIMAL(12,2)) AS subtotal FROM shop_order_item
"""

HASHED_PASSWORDS_SQL = """
SELECT DISTINCT id, email, sha256(password) AS password, name, last_name, role, active, created_at, updated_at
FROM shop_users
"""

COLLATED_BRAND_GROUPS_SQL = """
SELECT min(brand) AS brand, count(DISTINCT brand) AS variants, count(*) AS products
FROM shop_product GROUP BY rtrim(lower(strip_accents(brand)))
"""

CURRENT_ORDERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM shop_orders) WHERE rn = 1
"""

CATEGORY_DELETE_BLOCKERS_SQL = """
SELECT DISTINCT 'shop_product' AS table_name, p.id AS row_id, 'shop_subcategory' AS parent_table,
       p.subcategory_id AS parent_id
FROM shop_product p JOIN shop_subcategory s ON p.subcategory_id = s.id
JOIN shop_category c ON s.category_id = c.id
WHERE rtrim(lower(strip_accents(c.name))) = 'hogar'
"""

DELETE_OUT_OF_STOCK_SQL = "SELECT * FROM shop_product WHERE stock IS DISTINCT FROM 0"

MARK_BRAND_INACTIVE_SQL = """
SELECT * REPLACE (CASE WHEN brand = 'Kestrel' THEN false ELSE active END AS active) FROM shop_product
"""

UPDATE_FIRST_PRICE_SQL = """
SELECT * REPLACE (CASE WHEN id = (SELECT min(id) FROM shop_product WHERE brand = 'Kestrel')
                       THEN CAST(549000.00 AS DECIMAL(10,2)) ELSE price END AS price)
FROM shop_product
"""

DELETE_FIRST_MATCH_SQL = """
SELECT * FROM shop_product
WHERE id IS DISTINCT FROM (SELECT min(id) FROM shop_product WHERE brand = 'Kestrel')
"""

CLAMPED_STOCK_SQL = """
SELECT * REPLACE (CASE WHEN stock < 0 THEN 0 ELSE stock END AS stock,
                  CASE WHEN stock < 0 THEN TIMESTAMP '2027-01-01 00:00:00' ELSE updated_at END AS updated_at)
FROM shop_product
"""

CLEAN_SNAPSHOT_COUNTS_SQL = """
SELECT 'shop_users' AS table_name, (SELECT count(*) FROM shop_users) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_users)) AS rows_out
UNION ALL SELECT 'shop_address', (SELECT count(*) FROM shop_address),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_address))
UNION ALL SELECT 'shop_category', (SELECT count(*) FROM shop_category),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_category))
UNION ALL SELECT 'shop_subcategory', (SELECT count(*) FROM shop_subcategory),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_subcategory))
UNION ALL SELECT 'shop_product', (SELECT count(*) FROM shop_product),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_product))
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(DISTINCT id) FROM shop_orders)
UNION ALL SELECT 'shop_order_item', (SELECT count(*) FROM shop_order_item),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_order_item))
UNION ALL SELECT 'shop_payment', (SELECT count(*) FROM shop_payment),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_payment))
UNION ALL SELECT 'shop_shipment', (SELECT count(*) FROM shop_shipment),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_shipment))
UNION ALL SELECT 'shop_bill', (SELECT count(*) FROM shop_bill), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_bill))
"""

ABANDONED_CART_DELETES_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM shop_orders) WHERE rn = 1),
targets AS (SELECT id FROM cur WHERE rtrim(lower(strip_accents(status))) = 'cart'
            AND updated_at < TIMESTAMP '2026-01-01 00:00:00'),
refs AS (SELECT order_id FROM shop_payment UNION ALL SELECT order_id FROM shop_shipment
         UNION ALL SELECT order_id FROM shop_bill)
SELECT * FROM (
  SELECT DISTINCT 'shop_orders' AS table_name, id AS row_id FROM targets
  UNION SELECT 'shop_order_item', id FROM shop_order_item WHERE order_id IN (SELECT id FROM targets))
WHERE NOT EXISTS (SELECT 1 FROM refs WHERE order_id IN (SELECT id FROM targets))
"""

ERASED_ACCOUNTS_SQL = CTES + """
, owned AS (SELECT DISTINCT id, user_id FROM shop_address),
hits AS (SELECT user_id, id FROM cur UNION SELECT a.user_id, o.id FROM cur o JOIN owned a ON o.address_id = a.id)
SELECT user_id, addresses, blocking_orders, blocking_orders = 0 AS deleted FROM (
  SELECT u.id AS user_id, (SELECT count(*) FROM owned a WHERE a.user_id = u.id) AS addresses,
         (SELECT count(*) FROM hits h WHERE h.user_id = u.id) AS blocking_orders
  FROM (SELECT DISTINCT id FROM users WHERE NOT active) u)
"""

REPRICED_CARTS_SQL = CTES + """
, carts AS (SELECT * FROM cur WHERE rtrim(lower(strip_accents(status))) = 'cart'),
lines AS (SELECT i.order_id, i.quantity, i.unit_price, CASE WHEN p.id IS NULL THEN i.unit_price ELSE p.price END AS price
          FROM items i JOIN carts c ON i.order_id = c.id LEFT JOIN shop_product p ON i.product_id = p.id),
sums AS (SELECT order_id, sum(quantity * price) AS total, bool_or(price IS DISTINCT FROM unit_price) AS priced,
                bool_or(quantity < 1 OR price IS NULL OR abs(quantity * price) >= 10000000000) AS bad
         FROM lines GROUP BY order_id),
found AS (SELECT c.id, c.total AS old, c.updated_at, coalesce(s.total, 0) AS new, coalesce(s.priced, false) AS priced,
                 coalesce(s.bad, false) OR abs(coalesce(s.total, 0)) >= 10000000000 AS bad
          FROM carts c LEFT JOIN sums s ON s.order_id = c.id)
SELECT id AS order_id, CASE WHEN bad THEN 'rejected' WHEN priced OR new <> old THEN 'updated' ELSE 'unchanged' END AS outcome,
       CASE WHEN bad THEN old ELSE TRY_CAST(new AS DECIMAL(12,2)) END AS total,
       CASE WHEN NOT bad AND new <> old THEN TIMESTAMP '2027-01-01' ELSE updated_at END AS updated_at
FROM found
"""
