"""Business reports over the relational store.

Each report is a function from a store (table name to DataFrame) to a
DataFrame, with the store's literals as default arguments, plus a ``*_job``
wrapper that opens the tables under a folder.  Column names are the report's
published aliases.  Text filters and group keys use the store collation
(``fold``); groups are labelled by their smallest spelling in binary order so
results are deterministic.  Children are aggregated before they are joined to
their parents, so joins never fan out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .. import schema as S
from ..functions.text import enum_rank, fold, folded_eq, folded_isin
from ..functions.values import line_amount, subtotal
from ..store import Store, current, current_orders, load_store, placed_orders

REVENUE = "decimal(22,2)"


def _items(store: Store) -> DataFrame:
    return current(store, "order_item")


def category_catalog(store: Store, category: str = "Electronica") -> DataFrame:
    """Products of one category (matched under the store collation), highest stock first."""
    cat = store["category"].where(folded_eq("name", category)).select(F.col("id").alias("_cid"))
    sub = store["subcategory"].select(F.col("id").alias("_sid"), F.col("category_id").alias("_cid"),
                                      F.col("name").alias("Subcategoria"))
    sub = sub.join(cat, "_cid", "left_semi")
    p = store["product"]
    return (p.join(sub, p.subcategory_id == sub._sid, "inner")
             .select(p.name.alias("Producto"), p.brand.alias("Marca"), p.price.alias("Precio"),
                     p.stock.alias("Disponibilidad"), "Subcategoria")
             .orderBy(F.col("Disponibilidad").desc()))


def low_stock(store: Store, below: int = 25) -> DataFrame:
    """Products with stock strictly under ``below``, lowest first."""
    return (store["product"].where(F.col("stock") < F.lit(below))
            .select("name", "brand", "stock").orderBy("stock"))


def customers_by_city(store: Store) -> DataFrame:
    """Default addresses per city (addresses, not distinct users)."""
    return (store["address"].where(F.col("is_default"))
            .groupBy(fold("city").alias("_k"))
            .agg(F.min("city").alias("city"), F.count(F.lit(1)).alias("total_clientes"))
            .drop("_k"))


def undelivered_shipments(store: Store) -> DataFrame:
    """Shipments not delivered (returned ones included) with order, customer, carrier and tracking."""
    sh = store["shipment"].where(~folded_eq("status", "DELIVERED"))
    o = current_orders(store, ["id", "user_id"]).select(F.col("id").alias("_oid"), F.col("user_id").alias("_uid"))
    u = current(store, "users", ["id", "name"]).select(F.col("id").alias("_uid"), F.col("name").alias("Cliente"))
    return (sh.join(o, sh.order_id == o._oid, "inner")
              .join(u, "_uid", "inner")
              .select(F.col("_oid").alias("Orden_ID"), "Cliente",
                      sh.shipping_method.alias("Transportadora"), sh.status.alias("Estado_Envio"),
                      sh.tracking_number.alias("Guia")))


def order_detail(store: Store, order_id: int = 1) -> DataFrame:
    """One order's lines at the price paid, with the line total."""
    o = current_orders(store, ["id"]).where(F.col("id") == F.lit(order_id)).select(F.col("id").alias("_oid"))
    it = _items(store).where(F.col("order_id") == F.lit(order_id))
    p = store["product"].select(F.col("id").alias("_pid"), F.col("name").alias("Articulo"))
    return (it.join(o, it.order_id == o._oid, "left_semi")
              .join(p, it.product_id == p._pid, "inner")
              .select(it.order_id.alias("Factura_Nro"), "Articulo", it.quantity.alias("Cant"),
                      it.unit_price.alias("Precio_Unit"),
                      subtotal(it.quantity, it.unit_price).alias("Total_Item")))


def _placed_lines(store: Store) -> DataFrame:
    """Distinct order lines of placed (current, not cart, not cancelled) orders."""
    o = placed_orders(store, ["id", "order_date"]).select(F.col("id").alias("order_id"), "order_date")
    return _items(store).join(o, "order_id", "inner")


def brand_revenue(store: Store, exclude: Sequence[str] = S.NOT_PLACED) -> DataFrame:
    """Units and revenue per brand over orders whose status is not excluded, highest revenue first."""
    o = (current_orders(store, ["id", "status"]).where(~folded_isin("status", exclude))
         .select(F.col("id").alias("order_id")))
    it = _items(store).join(o, "order_id", "left_semi")
    # Pre-aggregate per product before meeting the catalogue: the join then sees
    # one row per product instead of one per line.
    per_product = (it.groupBy("product_id")
                     .agg(F.sum("quantity").alias("_units"),
                          F.sum(line_amount("quantity", "unit_price")).alias("_rev")))
    p = store["product"].select(F.col("id").alias("product_id"), "brand")
    return (per_product.join(p, "product_id", "inner")
            .groupBy(fold("brand").alias("_k"))
            .agg(F.min("brand").alias("Marca"),
                 F.sum("_units").cast("bigint").alias("Unidades_Vendidas"),
                 F.sum("_rev").cast(REVENUE).alias("Total_Ventas_COP"))
            .drop("_k")
            .orderBy(F.col("Total_Ventas_COP").desc()))


def payment_methods(store: Store, status: str = "COMPLETED") -> DataFrame:
    """Count and amount of payments in one status, per payment method."""
    return (store["payment"].where(folded_eq("status", status))
            .groupBy(fold("method").alias("_k"))
            .agg(F.min("method").alias("Metodo_Pago"), F.count(F.lit(1)).alias("Uso"),
                 F.sum("amount").cast(REVENUE).alias("Total_Recaudado"))
            .drop("_k"))


def open_carts(store: Store) -> DataFrame:
    """Open carts with their owner, stored value and start date (no age limit)."""
    o = current_orders(store, ["id", "user_id", "status", "total", "order_date"]).where(folded_eq("status", "CART"))
    u = current(store, "users", ["id", "name", "email"]).select(F.col("id").alias("_uid"), "name", "email")
    return (o.join(u, o.user_id == u._uid, "inner")
             .select("name", "email", o.total.alias("Valor_Carrito"), o.order_date.alias("Desde_Cuando")))


def invoice_audit(store: Store) -> DataFrame:
    """Each bill with its customer and the order's destination city."""
    b = store["bill"]
    o = current_orders(store, ["id", "user_id", "address_id"]).select(
        F.col("id").alias("_oid"), F.col("user_id").alias("_uid"), F.col("address_id").alias("_aid"))
    u = current(store, "users", ["id", "name"]).select(F.col("id").alias("_uid"), F.col("name").alias("Cliente"))
    a = store["address"].select(F.col("id").alias("_aid"), F.col("city").alias("Ciudad_Destino"))
    return (b.join(o, b.order_id == o._oid, "inner")
             .join(u, "_uid", "inner")
             .join(a, "_aid", "inner")
             .select(b.reference.alias("Nro_Factura"), "Cliente", "Ciudad_Destino", b.total.alias("Valor_Total")))


def staff_directory(store: Store, roles: Sequence[str] = ("ADMIN", "MANAGER")) -> DataFrame:
    """Users in the given roles, in declared role order."""
    u = current(store, "users", ["id", "name", "last_name", "email", "role"]).where(folded_isin("role", roles))
    return (u.select("name", "last_name", "email", "role")
             .orderBy(enum_rank("role", S.USER_ROLES)))


# ---------------------------------------------------------------- analytics


def unpaid_fulfilled_orders(store: Store) -> DataFrame:
    """Confirmed, shipped or delivered orders without a completed payment."""
    o = current_orders(store, ["id", "status", "total"]).where(
        folded_isin("status", ("CONFIRMED", "SHIPPED", "DELIVERED")))
    pay = (store["payment"].groupBy("order_id")
           .agg(F.count(F.lit(1)).alias("attempts"),
                F.count_if(folded_eq("status", "COMPLETED")).alias("_completed")))
    return (o.join(pay, o.id == pay.order_id, "left")
             .where(F.coalesce(F.col("_completed"), F.lit(0)) == 0)
             .select(o.id.alias("order_id"), o.status, o.total,
                     F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")))


def open_cart_contents(store: Store) -> DataFrame:
    """Each open cart's lines, units and line value next to its stored total."""
    o = current_orders(store, ["id", "user_id", "status", "total"]).where(folded_eq("status", "CART"))
    it = (_items(store).join(o.select(F.col("id").alias("order_id")), "order_id", "left_semi")
          .groupBy("order_id")
          .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
               F.sum(line_amount("quantity", "unit_price")).alias("lines_value")))
    return (o.join(it, o.id == it.order_id, "left")
             .select(o.id.alias("order_id"), o.user_id,
                     F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                     F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                     F.coalesce("lines_value", F.lit(0)).cast(REVENUE).alias("lines_value"),
                     o.total.alias("stored_total")))


def stock_value_by_category(store: Store) -> DataFrame:
    """Stock units and value per category; products without a resolvable category form a null group."""
    c = store["category"].select(F.col("id").alias("_cid"), F.col("name").alias("_cname"))
    s = (store["subcategory"].select(F.col("id").alias("subcategory_id"), F.col("category_id").alias("_cid"))
         .join(c, "_cid", "inner").select("subcategory_id", "_cname"))
    p = store["product"]
    return (p.join(s, "subcategory_id", "left")
             .groupBy(fold("_cname").alias("_k"))
             .agg(F.min("_cname").alias("category"), F.count(F.lit(1)).alias("products"),
                  F.sum("stock").cast("bigint").alias("units"),
                  F.sum(F.col("price") * F.col("stock")).cast("decimal(31,2)").alias("stock_value"))
             .drop("_k"))


def orders_by_status(store: Store) -> DataFrame:
    """Current orders and their stored value per status (store collation)."""
    return (current_orders(store, ["id", "status", "total"]).groupBy(fold("status").alias("_k"))
            .agg(F.min("status").alias("status"), F.count(F.lit(1)).alias("orders"),
                 F.sum("total").cast(REVENUE).alias("value"))
            .drop("_k"))


def product_catalog_view(store: Store) -> DataFrame:
    """Every product with its subcategory and category names."""
    c = store["category"].select(F.col("id").alias("_cid"), F.col("name").alias("category"))
    s = (store["subcategory"].select(F.col("id").alias("subcategory_id"), F.col("category_id").alias("_cid"),
                                     F.col("name").alias("subcategory"))
         .join(c, "_cid", "left").drop("_cid"))
    p = store["product"]
    return (p.join(s, "subcategory_id", "left")
             .select("id", "name", "brand", "price", "stock", "active", "subcategory", "category"))


def approx_distinct_buyers_by_city(store: Store, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buying accounts per delivery city.

    An HLL sketch per address (2^lg_k buckets, about 1.04 / sqrt(2^lg_k)
    relative error) is built map-side, so a busy address meets the address table
    as one row; sketches are then merged per city.  Small cities stay in the
    sketch's exact list mode, so their counts are exact.
    """
    o = (placed_orders(store, ["user_id", "address_id"]).groupBy("address_id")
         .agg(F.hll_sketch_agg("user_id", lg_k).alias("_s")))
    a = store["address"].select(F.col("id").alias("address_id"), "city")
    return (o.join(a, "address_id", "inner")
             .groupBy(fold("city").alias("_k"))
             .agg(F.min("city").alias("city"), F.hll_union_agg("_s").alias("_s"))
             .select("city", F.hll_sketch_estimate("_s").alias("buyers")))


def approx_order_total_quantiles(store: Store, qs: Sequence[float] = (0.5, 0.9, 0.99),
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of placed order totals (rank error at most n / accuracy)."""
    o = placed_orders(store, ["total"])
    est = o.agg(F.percentile_approx("total", list(qs), accuracy).alias("_t"))
    return (est.select(F.posexplode("_t").alias("_i", "total"))
               .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
                       F.col("total").cast("decimal(12,2)").alias("total")))


def order_total_reconciliation(store: Store) -> DataFrame:
    """Current orders whose total differs from the sum of their lines or from their latest bill."""
    o = current_orders(store, ["id", "status", "total"])
    lines = (_items(store).where(F.col("unit_price").isNotNull())
             .groupBy("order_id").agg(F.sum(line_amount("quantity", "unit_price")).alias("_lt")))
    bills = store["bill"].groupBy("order_id").agg(F.max_by("total", "id").alias("bill_total"))
    j = (o.join(lines, o.id == lines.order_id, "left").drop(lines.order_id)
          .join(bills, o.id == bills.order_id, "left").drop(bills.order_id))
    lt = F.coalesce(F.col("_lt"), F.lit(0)).cast(REVENUE)
    return (j.withColumn("lines_total", lt)
             .where((F.col("total") != F.col("lines_total"))
                    | (F.col("bill_total").isNotNull() & (F.col("bill_total") != F.col("total"))))
             .select(F.col("id").alias("order_id"), "status", "total", "lines_total", "bill_total"))


def price_drift_by_product(store: Store) -> DataFrame:
    """Paid prices against each product's current price: lines below, above, and the paid range."""
    # Collapse lines to (product, price paid) first; the catalogue join then sees
    # a handful of rows per product even for the best sellers.
    per_price = (_items(store).where(F.col("unit_price").isNotNull())
                 .groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("_n")))
    p = store["product"].select(F.col("id").alias("product_id"), F.col("price").alias("current_price"))
    j = per_price.join(p, "product_id", "inner")
    return (j.groupBy("product_id")
             .agg(F.first("current_price").alias("current_price"),
                  F.sum("_n").cast("bigint").alias("lines"),
                  F.sum(F.when(F.col("unit_price") < F.col("current_price"), F.col("_n")).otherwise(0))
                   .cast("bigint").alias("below"),
                  F.sum(F.when(F.col("unit_price") > F.col("current_price"), F.col("_n")).otherwise(0))
                   .cast("bigint").alias("above"),
                  F.min("unit_price").alias("min_paid"), F.max("unit_price").alias("max_paid")))


def monthly_revenue_by_category(store: Store) -> DataFrame:
    """Units and revenue per calendar month and category over placed orders."""
    lines = _placed_lines(store)
    per_month_product = (lines.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"), "product_id")
                         .agg(F.sum("quantity").alias("_u"),
                              F.sum(line_amount("quantity", "unit_price")).alias("_r")))
    c = store["category"].select(F.col("id").alias("_cid"), F.col("name").alias("_cname"))
    s = (store["subcategory"].select(F.col("id").alias("_sid"), F.col("category_id").alias("_cid"))
         .join(c, "_cid", "inner"))
    p = (store["product"].select(F.col("id").alias("product_id"), F.col("subcategory_id").alias("_sid"))
         .join(s, "_sid", "inner").select("product_id", "_cname"))
    return (per_month_product.join(p, "product_id", "inner")
            .groupBy("month", fold("_cname").alias("_k"))
            .agg(F.min("_cname").alias("category"), F.sum("_u").cast("bigint").alias("units"),
                 F.sum("_r").cast(REVENUE).alias("revenue"))
            .select("month", "category", "units", "revenue"))


def customer_order_summary(store: Store) -> DataFrame:
    """Per customer: placed orders, money spent, first and last order date."""
    return (placed_orders(store, ["user_id", "total", "order_date"]).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").cast(REVENUE).alias("spent"),
                 F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order")))


def delivery_times_by_carrier(store: Store) -> DataFrame:
    """Per carrier: shipments, deliveries, returns and mean delivery time in hours."""
    sh = store["shipment"]
    delivered = folded_eq("status", "DELIVERED")
    hours = F.expr("timestampdiff(MICROSECOND, shipped_at, delivered_at)") / F.lit(3.6e9)
    return (sh.groupBy(fold("shipping_method").alias("_k"))
            .agg(F.min("shipping_method").alias("carrier"), F.count(F.lit(1)).alias("shipments"),
                 F.count_if(delivered).alias("delivered"),
                 F.count_if(folded_eq("status", "RETURNED")).alias("returned"),
                 F.avg(F.when(delivered, hours)).alias("avg_delivery_hours"))
            .drop("_k"))


def top_products_by_units(store: Store, k: int = 10) -> DataFrame:
    """Best sellers by units in placed orders; every product ranked k or better, ties included.

    rank = 1 + number of products with more units.  The k-th best unit count is
    found with a bounded top-k; only products at or above it are ranked, so no
    window ever spans all products.
    """
    lines = _placed_lines(store)
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    p = store["product"].select(F.col("id").alias("product_id"), "name")
    # One row per product: materialised once, so the threshold and the result
    # do not both recompute the line aggregation.
    units = per_product.join(p, "product_id", "inner").checkpoint(eager=True)
    kth = units.orderBy(F.col("units").desc()).limit(k).agg(F.min("units").alias("t")).first()
    if kth is None or kth["t"] is None:
        return units.select("product_id", "name", "units", F.lit(None).cast("int").alias("rank")).limit(0)
    top = units.where(F.col("units") >= F.lit(kth["t"]))
    # At most k distinct unit values reach the threshold.
    above = Window.orderBy(F.col("units").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (top.groupBy("units").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("rank", F.sum("_n").over(above)))
    ranks = ranks.select("units", (F.coalesce(F.col("rank"), F.lit(0)) + 1).cast("int").alias("rank"))
    return (top.join(F.broadcast(ranks), "units", "inner")
               .where(F.col("rank") <= k)
               .select("product_id", "name", "units", "rank"))


def revenue_by_destination_city(store: Store) -> DataFrame:
    """Placed orders and their value per delivery city."""
    # One row per address meets the address table, however many orders go there.
    o = (placed_orders(store, ["address_id", "total"]).groupBy("address_id")
         .agg(F.count(F.lit(1)).alias("_n"), F.sum("total").alias("_v")))
    a = store["address"].select(F.col("id").alias("address_id"), "city")
    return (o.join(a, "address_id", "inner")
             .groupBy(fold("city").alias("_k"))
             .agg(F.min("city").alias("city"), F.sum("_n").alias("orders"),
                  F.sum("_v").cast(REVENUE).alias("revenue"))
             .drop("_k"))


def payment_attempts_by_method(store: Store) -> DataFrame:
    """Payment attempts per method, split by completed, failed and refunded."""
    return (store["payment"].groupBy(fold("method").alias("_k"))
            .agg(F.min("method").alias("method"), F.count(F.lit(1)).alias("attempts"),
                 F.count_if(folded_eq("status", "COMPLETED")).alias("completed"),
                 F.count_if(folded_eq("status", "FAILED")).alias("failed"),
                 F.count_if(folded_eq("status", "REFUNDED")).alias("refunded"))
            .drop("_k"))


def orders_shipped_to_foreign_address(store: Store) -> DataFrame:
    """Current orders delivered to an address owned by another account."""
    o = current_orders(store, ["id", "user_id", "address_id"]).select(F.col("id").alias("order_id"),
                                                                      "user_id", "address_id")
    a = store["address"].select(F.col("id").alias("address_id"), F.col("user_id").alias("address_user_id"))
    return (o.join(a, "address_id", "inner")
             .where(~F.col("user_id").eqNullSafe(F.col("address_user_id")))
             .select("order_id", "user_id", "address_id", "address_user_id"))


# ------------------------------------------------------------------- jobs

def _job(fn, tables):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(load_store(spark, root, tables))
    run.__name__ = fn.__name__ + "_job"
    run.__doc__ = f"Run ``{fn.__name__}`` over the store tables under ``root``."
    return run


category_catalog_job = _job(category_catalog, ["product", "subcategory", "category"])
low_stock_job = _job(low_stock, ["product"])
customers_by_city_job = _job(customers_by_city, ["address"])
undelivered_shipments_job = _job(undelivered_shipments, ["shipment", "orders", "users"])
order_detail_job = _job(order_detail, ["order_item", "product", "orders"])
brand_revenue_job = _job(brand_revenue, ["order_item", "product", "orders"])
payment_methods_job = _job(payment_methods, ["payment"])
open_carts_job = _job(open_carts, ["orders", "users"])
invoice_audit_job = _job(invoice_audit, ["bill", "orders", "users", "address"])
staff_directory_job = _job(staff_directory, ["users"])
unpaid_fulfilled_orders_job = _job(unpaid_fulfilled_orders, ["orders", "payment"])
open_cart_contents_job = _job(open_cart_contents, ["orders", "order_item"])
stock_value_by_category_job = _job(stock_value_by_category, ["product", "subcategory", "category"])
orders_by_status_job = _job(orders_by_status, ["orders"])
product_catalog_view_job = _job(product_catalog_view, ["product", "subcategory", "category"])
approx_distinct_buyers_by_city_job = _job(approx_distinct_buyers_by_city, ["orders", "address"])
approx_order_total_quantiles_job = _job(approx_order_total_quantiles, ["orders"])
order_total_reconciliation_job = _job(order_total_reconciliation, ["orders", "order_item", "bill"])
price_drift_by_product_job = _job(price_drift_by_product, ["order_item", "product"])
monthly_revenue_by_category_job = _job(monthly_revenue_by_category,
                                       ["order_item", "product", "subcategory", "category", "orders"])
customer_order_summary_job = _job(customer_order_summary, ["orders"])
delivery_times_by_carrier_job = _job(delivery_times_by_carrier, ["shipment"])
top_products_by_units_job = _job(top_products_by_units, ["order_item", "product", "orders"])
revenue_by_destination_city_job = _job(revenue_by_destination_city, ["orders", "address"])
payment_attempts_by_method_job = _job(payment_attempts_by_method, ["payment"])
orders_shipped_to_foreign_address_job = _job(orders_shipped_to_foreign_address, ["orders", "address"])


# ------------------------------------------------------- added store audits

def default_address_conflicts(store: Store) -> DataFrame:
    """Accounts that do not have exactly one default delivery address.

    Reports that count default addresses per city assume one per account.
    One row per distinct account with none or several: user_id, addresses
    (its address rows), defaults (those marked default).
    """
    a = (store["address"].groupBy("user_id")
         .agg(F.count(F.lit(1)).alias("addresses"), F.count_if(F.col("is_default")).alias("defaults")))
    u = current(store, "users", ["id"]).select(F.col("id").alias("user_id"))
    return (u.join(a, "user_id", "left")
             .select("user_id", F.coalesce("addresses", F.lit(0)).cast("bigint").alias("addresses"),
                     F.coalesce("defaults", F.lit(0)).cast("bigint").alias("defaults"))
             .where(F.col("defaults") != 1))


MIGRATION_EDGES = (("address", "user_id", "users", "users"),
                   ("subcategory", "category_id", "category", "categories"),
                   ("order_item", "order_id", "orders", "orders"),
                   ("payment", "order_id", "orders", "orders"),
                   ("bill", "order_id", "orders", "orders"),
                   ("shipment", "order_id", "orders", "orders"))


def migration_orphans(store: Store) -> DataFrame:
    """Child rows that no document will contain when the store is nested into collections.

    A child is nested under its parent document; one whose parent is missing,
    or whose key is null, appears in no collection.  One row per such child:
    table_name, row_id, collection (where it would have been nested),
    parent_id.  Repeated rows appear once.
    """
    frames = []
    for child, fk, parent, collection in MIGRATION_EDGES:
        parents = current(store, parent, ["id"]).select(F.col("id").alias("_pid"))
        kids = current(store, child, ["id", fk])
        frames.append(kids.join(parents, kids[fk] == parents["_pid"], "left_anti")
                      .select(F.lit(S.table(child).stored).alias("table_name"), F.col("id").alias("row_id"),
                              F.lit(collection).alias("collection"), F.col(fk).alias("parent_id")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


default_address_conflicts_job = _job(default_address_conflicts, ["address", "users"])
migration_orphans_job = _job(migration_orphans, ["users", "address", "category", "subcategory", "orders",
                                                 "order_item", "payment", "bill", "shipment"])


def cart_conversion_by_month(store: Store) -> DataFrame:
    """How carts turn into sales, from the orders change feed.

    Per order id, its first version (earliest ``updated_at``) and its current
    one are taken in one aggregation.  Orders whose first version is a cart are
    counted per month of that version's ``order_date``: carts, converted (now
    placed), open (still a cart) and cancelled.
    """
    o = store["orders"].select("id", "status", "order_date", "updated_at")
    per_order = (o.groupBy("id")
                  .agg(F.min_by(F.struct("status", "order_date"), "updated_at").alias("first"),
                       F.max_by(F.col("status"), F.col("updated_at")).alias("now"))
                  .where(folded_eq(F.col("first.status"), "CART")))
    now_cart = folded_eq(F.col("now"), "CART")
    now_cancelled = folded_eq(F.col("now"), "CANCELLED")
    return (per_order.groupBy(F.date_format("first.order_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("carts"),
                 F.count_if(~now_cart & ~now_cancelled).alias("converted"),
                 F.count_if(now_cart).alias("open"),
                 F.count_if(now_cancelled).alias("cancelled")))


cart_conversion_by_month_job = _job(cart_conversion_by_month, ["orders"])


def customer_retention_by_cohort(store: Store) -> DataFrame:
    """How many customers of each monthly cohort order again in each later month.

    A customer's cohort is the month of their first placed order.  One row per
    cohort and month with orders: cohort, months_later, customers, cohort_size.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    # One row per customer, holding at most one entry per calendar month.
    customers = (placed_orders(store, ["user_id", "order_date"]).where(F.col("user_id").isNotNull())
                 .groupBy("user_id").agg(F.min(month).alias("_first"), F.collect_set(month).alias("_months")))
    active = (customers.select("_first", F.explode("_months").alias("_month"))
              .groupBy("_first", "_month").agg(F.count(F.lit(1)).alias("customers")))
    size = F.max(F.when(F.col("_month") == F.col("_first"), F.col("customers"))).over(Window.partitionBy("_first"))
    return active.select(
        F.format_string("%04d-%02d", F.floor(F.col("_first") / 12), F.col("_first") % 12 + 1).alias("cohort"),
        (F.col("_month") - F.col("_first")).cast("int").alias("months_later"), "customers", size.alias("cohort_size"))


def products_bought_together(store: Store) -> DataFrame:
    """Pairs of products that placed orders contain together, with their lift.

    One row per pair: product_a (the smaller id), product_b, orders holding
    both, and lift, which is over 1 where the pair is more frequent than chance.
    """
    placed = placed_orders(store, ["id"]).select(F.col("id").alias("order_id"))
    known = store["product"].select(F.col("id").alias("product_id"))
    held = (store["order_item"].select("order_id", "product_id").distinct()
            .join(placed, "order_id", "left_semi").join(known, "product_id", "left_semi")
            .checkpoint(eager=True))
    total = held.agg(F.count_distinct("order_id")).first()[0]
    times = held.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("_n"))
    a, b = (held.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = (a.join(b, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    return (pairs.join(times.select(F.col("product_id").alias("product_a"), F.col("_n").alias("_a")), "product_a")
            .join(times.select(F.col("product_id").alias("product_b"), F.col("_n").alias("_b")), "product_b")
            .select("product_a", "product_b", "orders",
                    (F.col("orders") * F.lit(float(total)) / (F.col("_a") * F.col("_b"))).alias("lift")))


customer_retention_by_cohort_job = _job(customer_retention_by_cohort, ["orders"])
products_bought_together_job = _job(products_bought_together, ["orders", "order_item", "product"])
