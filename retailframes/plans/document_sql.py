"""SQL statements of what each document builder returns, for DuckDB over the stored tables.

Nested lists are built with ordered ``list(...)`` aggregates and objects with
``struct_pack``; the tests compare these with ``documents``.
"""

CATEGORY_DOCUMENTS_SQL = """
SELECT c.id, c.name, c.description, c.active, c.created_at,
       coalesce((SELECT list(struct_pack(id := s.id, name := s.name, description := s.description,
                                         active := s.active, created_at := s.created_at) ORDER BY s.id)
                 FROM shop_subcategory s WHERE s.category_id = c.id), []) AS subcategories
FROM shop_category c
"""

USER_DOCUMENTS_SQL = """
WITH users AS (SELECT DISTINCT * FROM shop_users)
SELECT u.*,
       coalesce((SELECT list(struct_pack(id := a.id, street := a.street, number := a.number, city := a.city,
                                         postal_code := a.postal_code, is_default := a.is_default,
                                         created_at := a.created_at) ORDER BY a.id)
                 FROM shop_address a WHERE a.user_id = u.id), []) AS addresses
FROM users u
"""

ORDER_DOCUMENTS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM shop_orders) WHERE rn = 1),
items AS (SELECT DISTINCT * FROM shop_order_item)
SELECT o.id, o.user_id, o.order_date, o.status, o.total, o.updated_at,
       (SELECT struct_pack(id := a.id, user_id := a.user_id, street := a.street, number := a.number,
                           city := a.city, postal_code := a.postal_code, is_default := a.is_default,
                           created_at := a.created_at)
        FROM shop_address a WHERE a.id = o.address_id) AS shipping_address,
       coalesce((SELECT list(struct_pack(id := i.id, product_id := i.product_id, quantity := i.quantity,
                                         unit_price := i.unit_price) ORDER BY i.id)
                 FROM items i WHERE i.order_id = o.id), []) AS items,
       (SELECT arg_max(struct_pack(id := p.id, order_id := p.order_id, amount := p.amount, method := p.method,
                                   status := p.status, paid_at := p.paid_at, created_at := p.created_at), p.id)
        FROM shop_payment p WHERE p.order_id = o.id) AS payment,
       (SELECT arg_max(struct_pack(id := b.id, order_id := b.order_id, reference := b.reference, total := b.total,
                                   created_at := b.created_at), b.id)
        FROM shop_bill b WHERE b.order_id = o.id) AS bill,
       (SELECT arg_max(struct_pack(id := s.id, order_id := s.order_id, tracking_number := s.tracking_number,
                                   shipping_method := s.shipping_method, status := s.status,
                                   shipped_at := s.shipped_at, delivered_at := s.delivered_at,
                                   created_at := s.created_at), s.id)
        FROM shop_shipment s WHERE s.order_id = o.id) AS shipment
FROM cur o
"""

ORDERS_OF_GUEST_SQL = "SELECT * FROM (" + ORDER_DOCUMENTS_SQL + ") WHERE user_id = 3"

PRODUCT_DOCUMENTS_SQL = "SELECT * FROM shop_product"

STRINGIFIED_PRODUCTS_SQL = """
SELECT CAST(id AS VARCHAR) AS id, CAST(subcategory_id AS VARCHAR) AS subcategory_id, name,
       CAST(price AS VARCHAR) AS price, size, CAST(stock AS VARCHAR) AS stock, brand,
       CASE WHEN active THEN '1' WHEN NOT active THEN '0' END AS active,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       strftime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at
FROM shop_product
"""

STORE_COLLECTION_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'categories' AS collection, count(*) AS documents FROM shop_category
  UNION ALL SELECT 'users', count(*) FROM (SELECT DISTINCT * FROM shop_users)
  UNION ALL SELECT 'orders', count(DISTINCT id) FROM shop_orders
  UNION ALL SELECT 'products', count(*) FROM shop_product)
WHERE documents > 0
"""
