"""SQL statements of what the fulfilment jobs return, for DuckDB over the stored tables."""

from .report_sql import CTES

ALLOCATED_STOCK_SQL = CTES + """
, lines AS (
  SELECT i.id, i.order_id, i.product_id, i.quantity, greatest(coalesce(p.stock, 0), 0) AS stock,
         sum(i.quantity) OVER (PARTITION BY i.product_id ORDER BY o.order_date, o.id, i.id) - i.quantity AS before
  FROM items i JOIN cur o ON i.order_id = o.id LEFT JOIN (SELECT DISTINCT id, stock FROM shop_product) p ON i.product_id = p.id
  WHERE i.quantity > 0 AND rtrim(lower(strip_accents(o.status))) IN ('pending', 'confirmed')),
given AS (SELECT *, greatest(0, least(quantity, stock - before)) AS allocated FROM lines)
SELECT id AS line_id, order_id, product_id, quantity, CAST(allocated AS INTEGER) AS allocated,
       bool_and(allocated = quantity) OVER (PARTITION BY order_id) AS order_complete
FROM given
"""
