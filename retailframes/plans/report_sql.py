"""SQL statements of what each report returns, for DuckDB over the stored tables (views named as the tables).

Each constant states in plain SQL what the matching report in ``reports``
returns; the tests compare the two.  The store collation is written
``rtrim(lower(strip_accents(x)))``; current orders are the latest row per id.
"""

CTES = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM shop_orders) WHERE rn = 1),
placed AS (
  SELECT * FROM cur WHERE rtrim(lower(strip_accents(status))) NOT IN ('cart', 'cancelled')),
items AS (SELECT DISTINCT * FROM shop_order_item),
users AS (SELECT DISTINCT * FROM shop_users)
"""

CATEGORY_CATALOG_SQL = CTES + """
SELECT p.name AS Producto, p.brand AS Marca, p.price AS Precio, p.stock AS Disponibilidad, s.name AS Subcategoria
FROM shop_product p JOIN shop_subcategory s ON p.subcategory_id = s.id JOIN shop_category c ON s.category_id = c.id
WHERE rtrim(lower(strip_accents(c.name))) = 'electronica'
"""

LOW_STOCK_SQL = "SELECT name, brand, stock FROM shop_product WHERE stock < 25"

CUSTOMERS_BY_CITY_SQL = """
SELECT min(city) AS city, count(*) AS total_clientes FROM shop_address WHERE is_default
GROUP BY rtrim(lower(strip_accents(city)))
"""

UNDELIVERED_SHIPMENTS_SQL = CTES + """
SELECT o.id AS Orden_ID, u.name AS Cliente, s.shipping_method AS Transportadora, s.status AS Estado_Envio,
       s.tracking_number AS Guia
FROM shop_shipment s JOIN cur o ON s.order_id = o.id JOIN users u ON o.user_id = u.id
WHERE rtrim(lower(strip_accents(s.status))) <> 'delivered'
"""

ORDER_DETAIL_SQL = CTES + """
SELECT i.order_id AS Factura_Nro, p.name AS Articulo, i.quantity AS Cant, i.unit_price AS Precio_Unit,
       CAST(i.quantity * i.unit_price AS DECIMAL(12,2)) AS Total_Item
FROM items i JOIN shop_product p ON i.product_id = p.id
WHERE i.order_id = 1 AND EXISTS (SELECT 1 FROM cur WHERE cur.id = 1)
"""

BRAND_REVENUE_SQL = CTES + """
SELECT min(p.brand) AS Marca, CAST(sum(i.quantity) AS BIGINT) AS Unidades_Vendidas,
       CAST(sum(i.quantity * i.unit_price) AS DECIMAL(22,2)) AS Total_Ventas_COP
FROM items i JOIN shop_product p ON i.product_id = p.id JOIN placed o ON i.order_id = o.id
GROUP BY rtrim(lower(strip_accents(p.brand)))
"""

PAYMENT_METHODS_SQL = """
SELECT min(method) AS Metodo_Pago, count(*) AS Uso, CAST(sum(amount) AS DECIMAL(22,2)) AS Total_Recaudado
FROM shop_payment WHERE rtrim(lower(strip_accents(status))) = 'completed'
GROUP BY rtrim(lower(strip_accents(method)))
"""

OPEN_CARTS_SQL = CTES + """
SELECT u.name, u.email, o.total AS Valor_Carrito, o.order_date AS Desde_Cuando
FROM cur o JOIN users u ON o.user_id = u.id WHERE rtrim(lower(strip_accents(o.status))) = 'cart'
"""

INVOICE_AUDIT_SQL = CTES + """
SELECT b.reference AS Nro_Factura, u.name AS Cliente, a.city AS Ciudad_Destino, b.total AS Valor_Total
FROM shop_bill b JOIN cur o ON b.order_id = o.id JOIN users u ON o.user_id = u.id
JOIN shop_address a ON o.address_id = a.id
"""

STAFF_DIRECTORY_SQL = CTES + """
SELECT name, last_name, email, role FROM users
WHERE rtrim(lower(strip_accents(role))) IN ('admin', 'manager')
"""

UNPAID_FULFILLED_ORDERS_SQL = CTES + """
SELECT o.id AS order_id, o.status, o.total,
       (SELECT count(*) FROM shop_payment p WHERE p.order_id = o.id) AS attempts
FROM cur o
WHERE rtrim(lower(strip_accents(o.status))) IN ('confirmed', 'shipped', 'delivered')
  AND NOT EXISTS (SELECT 1 FROM shop_payment p WHERE p.order_id = o.id
                  AND rtrim(lower(strip_accents(p.status))) = 'completed')
"""

OPEN_CART_CONTENTS_SQL = CTES + """
SELECT o.id AS order_id, o.user_id, count(i.id) AS lines, CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(i.quantity * i.unit_price), 0) AS DECIMAL(22,2)) AS lines_value, o.total AS stored_total
FROM cur o LEFT JOIN items i ON i.order_id = o.id
WHERE rtrim(lower(strip_accents(o.status))) = 'cart'
GROUP BY o.id, o.user_id, o.total
"""

STOCK_VALUE_BY_CATEGORY_SQL = """
WITH pc AS (
  SELECT p.*, c.name AS cname FROM shop_product p
  LEFT JOIN (shop_subcategory s JOIN shop_category c ON s.category_id = c.id) ON p.subcategory_id = s.id)
SELECT min(cname) AS category, count(*) AS products, CAST(sum(stock) AS BIGINT) AS units,
       CAST(sum(price * stock) AS DECIMAL(31,2)) AS stock_value
FROM pc GROUP BY rtrim(lower(strip_accents(cname)))
"""

ORDERS_BY_STATUS_SQL = CTES + """
SELECT min(status) AS status, count(*) AS orders, CAST(sum(total) AS DECIMAL(22,2)) AS value
FROM cur GROUP BY rtrim(lower(strip_accents(status)))
"""

PRODUCT_CATALOG_VIEW_SQL = """
SELECT p.id, p.name, p.brand, p.price, p.stock, p.active, s.name AS subcategory, c.name AS category
FROM shop_product p LEFT JOIN shop_subcategory s ON p.subcategory_id = s.id
LEFT JOIN shop_category c ON s.category_id = c.id
"""

DISTINCT_BUYERS_BY_CITY_SQL = CTES + """
SELECT min(a.city) AS city, count(DISTINCT o.user_id) AS buyers
FROM placed o JOIN shop_address a ON o.address_id = a.id
GROUP BY rtrim(lower(strip_accents(a.city)))
"""

ORDER_TOTAL_QUANTILES_SQL = CTES + """
SELECT q, CAST(quantile_disc(total, q) AS DECIMAL(12,2)) AS total
FROM placed, (SELECT unnest([0.5, 0.9, 0.99]) AS q) qs GROUP BY q
"""

ORDER_TOTAL_RECONCILIATION_SQL = CTES + """
, lt AS (SELECT order_id, sum(quantity * unit_price) AS s FROM items WHERE unit_price IS NOT NULL GROUP BY order_id)
, bt AS (SELECT order_id, arg_max(total, id) AS bill_total FROM shop_bill GROUP BY order_id)
SELECT o.id AS order_id, o.status, o.total, CAST(coalesce(lt.s, 0) AS DECIMAL(22,2)) AS lines_total, bt.bill_total
FROM cur o LEFT JOIN lt ON lt.order_id = o.id LEFT JOIN bt ON bt.order_id = o.id
WHERE o.total <> coalesce(lt.s, 0) OR (bt.bill_total IS NOT NULL AND bt.bill_total <> o.total)
"""

PRICE_DRIFT_BY_PRODUCT_SQL = CTES + """
SELECT i.product_id, any_value(p.price) AS current_price, count(*) AS lines,
       count(*) FILTER (WHERE i.unit_price < p.price) AS below,
       count(*) FILTER (WHERE i.unit_price > p.price) AS above,
       min(i.unit_price) AS min_paid, max(i.unit_price) AS max_paid
FROM items i JOIN shop_product p ON i.product_id = p.id
WHERE i.unit_price IS NOT NULL GROUP BY i.product_id
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = CTES + """
SELECT strftime(o.order_date, '%Y-%m') AS month, min(c.name) AS category, CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(i.quantity * i.unit_price) AS DECIMAL(22,2)) AS revenue
FROM items i JOIN placed o ON i.order_id = o.id JOIN shop_product p ON i.product_id = p.id
JOIN shop_subcategory s ON p.subcategory_id = s.id JOIN shop_category c ON s.category_id = c.id
GROUP BY month, rtrim(lower(strip_accents(c.name)))
"""

CUSTOMER_ORDER_SUMMARY_SQL = CTES + """
SELECT user_id, count(*) AS orders, CAST(sum(total) AS DECIMAL(22,2)) AS spent,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM placed GROUP BY user_id
"""

DELIVERY_TIMES_BY_CARRIER_SQL = """
SELECT min(shipping_method) AS carrier, count(*) AS shipments,
       count(*) FILTER (WHERE rtrim(lower(strip_accents(status))) = 'delivered') AS delivered,
       count(*) FILTER (WHERE rtrim(lower(strip_accents(status))) = 'returned') AS returned,
       avg(epoch_us(delivered_at) - epoch_us(shipped_at)) FILTER (
           WHERE rtrim(lower(strip_accents(status))) = 'delivered') / 3600000000.0 AS avg_delivery_hours
FROM shop_shipment GROUP BY rtrim(lower(strip_accents(shipping_method)))
"""

TOP_PRODUCTS_BY_UNITS_SQL = CTES + """
, u AS (SELECT i.product_id, any_value(p.name) AS name, CAST(sum(i.quantity) AS BIGINT) AS units
        FROM items i JOIN placed o ON i.order_id = o.id JOIN shop_product p ON i.product_id = p.id
        GROUP BY i.product_id)
SELECT * FROM (SELECT product_id, name, units, CAST(rank() OVER (ORDER BY units DESC) AS INTEGER) AS rank FROM u)
WHERE rank <= 10
"""

REVENUE_BY_DESTINATION_CITY_SQL = CTES + """
SELECT min(a.city) AS city, count(*) AS orders, CAST(sum(o.total) AS DECIMAL(22,2)) AS revenue
FROM placed o JOIN shop_address a ON o.address_id = a.id GROUP BY rtrim(lower(strip_accents(a.city)))
"""

PAYMENT_ATTEMPTS_BY_METHOD_SQL = """
SELECT min(method) AS method, count(*) AS attempts,
       count(*) FILTER (WHERE rtrim(lower(strip_accents(status))) = 'completed') AS completed,
       count(*) FILTER (WHERE rtrim(lower(strip_accents(status))) = 'failed') AS failed,
       count(*) FILTER (WHERE rtrim(lower(strip_accents(status))) = 'refunded') AS refunded
FROM shop_payment GROUP BY rtrim(lower(strip_accents(method)))
"""

ORDERS_SHIPPED_TO_FOREIGN_ADDRESS_SQL = CTES + """
SELECT o.id AS order_id, o.user_id, o.address_id, a.user_id AS address_user_id
FROM cur o JOIN shop_address a ON o.address_id = a.id WHERE a.user_id IS DISTINCT FROM o.user_id
"""

DEFAULT_ADDRESS_CONFLICTS_SQL = """
WITH u AS (SELECT DISTINCT id FROM shop_users),
a AS (SELECT user_id, count(*) AS addresses, count(*) FILTER (WHERE is_default) AS defaults
      FROM shop_address GROUP BY user_id)
SELECT u.id AS user_id, coalesce(a.addresses, 0) AS addresses, coalesce(a.defaults, 0) AS defaults
FROM u LEFT JOIN a ON a.user_id = u.id WHERE coalesce(a.defaults, 0) <> 1
"""

MIGRATION_ORPHANS_SQL = """
SELECT DISTINCT 'shop_address' AS table_name, id AS row_id, 'users' AS collection, user_id AS parent_id
FROM shop_address WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM shop_users WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'shop_subcategory', id, 'categories', category_id FROM shop_subcategory
WHERE category_id IS NULL OR category_id NOT IN (SELECT id FROM shop_category WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'shop_order_item', id, 'orders', order_id FROM shop_order_item
WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'shop_payment', id, 'orders', order_id FROM shop_payment
WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'shop_bill', id, 'orders', order_id FROM shop_bill
WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'shop_shipment', id, 'orders', order_id FROM shop_shipment
WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)
"""

CART_CONVERSION_BY_MONTH_SQL = """
WITH v AS (SELECT DISTINCT id, status, order_date, updated_at FROM shop_orders),
per_order AS (
  SELECT id, arg_min(status, updated_at) AS first_status, arg_min(order_date, updated_at) AS first_date,
         arg_max(status, updated_at) AS now_status FROM v GROUP BY id)
SELECT strftime(first_date, '%Y-%m') AS month, count(*) AS carts,
       count(*) FILTER (WHERE rtrim(lower(strip_accents(now_status))) NOT IN ('cart', 'cancelled')) AS converted,
       count(*) FILTER (WHERE rtrim(lower(strip_accents(now_status))) = 'cart') AS open,
       count(*) FILTER (WHERE rtrim(lower(strip_accents(now_status))) = 'cancelled') AS cancelled
FROM per_order WHERE rtrim(lower(strip_accents(first_status))) = 'cart' GROUP BY 1
"""

CUSTOMER_RETENTION_BY_COHORT_SQL = CTES + """
, active AS (SELECT DISTINCT user_id, year(order_date) * 12 + month(order_date) - 1 AS m FROM placed
             WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
starts AS (SELECT user_id, min(m) AS c FROM active GROUP BY user_id),
sizes AS (SELECT c, count(*) AS n FROM starts GROUP BY c)
SELECT printf('%04d-%02d', s.c // 12, s.c % 12 + 1) AS cohort, CAST(a.m - s.c AS INTEGER) AS months_later,
       count(*) AS customers, any_value(z.n) AS cohort_size
FROM active a JOIN starts s ON a.user_id = s.user_id JOIN sizes z ON z.c = s.c GROUP BY s.c, a.m
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = CTES + """
, held AS (SELECT DISTINCT i.order_id, i.product_id FROM shop_order_item i
           JOIN placed o ON i.order_id = o.id JOIN shop_product p ON i.product_id = p.id),
times AS (SELECT product_id, CAST(count(*) AS DOUBLE) AS n FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       count(*) * (SELECT CAST(count(DISTINCT order_id) AS DOUBLE) FROM held) / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN times x ON x.product_id = a.product_id JOIN times y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""
