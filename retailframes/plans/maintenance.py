"""Maintenance jobs: cleaned snapshots, merges of the orders feed, corrections and deletes.

Store tables are immutable Parquet, so every change is written as a new
version of the table (``<out>/<table>/v=<run>``) and the input is never
overwritten while it is read.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.text import fold, folded_eq
from ..functions.values import sha256_hex, subtotal
from ..operators import constraints as C
from ..operators.crud import delete_many, delete_one, update_many, update_one
from ..operators.writes import delete_blockers, update_rows, without
from ..session import run_concurrently, run_folder
from ..sources.collections import latest_version, replace_collection
from ..store import current, current_orders, latest_versions, load_store, read_table

CLAMP_TIME = datetime(2027, 1, 1)
CART_CUTOFF = datetime(2026, 1, 1)
CART_MONEY = "decimal(12,2)"


def _publish(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as the next version of table ``name`` under ``root`` and return that version."""
    replace_collection(df, root, name, keep_empty=True)
    v = latest_version(df.sparkSession, root, name)
    return df.sparkSession.read.schema(df.schema).parquet(v)


def cleaned_tables(store: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table with exact repeated rows once; orders at one row per id (its latest version)."""
    return {name: current(store, name) for name in store}


def clean_store_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write a cleaned copy of the store and report rows in and out per table."""
    out = out or run_folder(spark, "clean_store_snapshot")
    store = load_store(spark, root)

    def clean(name: str, df: DataFrame):
        t = S.table(name)
        path = os.path.join(out, t.stored)
        df.write.mode("errorifexists").parquet(path)
        return (t.stored, store[name].count(), spark.read.parquet(path).count())

    rows = run_concurrently([lambda n=n, d=d: clean(n, d) for n, d in cleaned_tables(store).items()])
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint")


def merge_current(target: DataFrame | None, changes: DataFrame, key: str = "id",
                  version: str = "updated_at") -> DataFrame:
    """Merge change rows into a current-state table: new keys inserted, older versions replaced.

    A change never replaces a newer version already in the target, whatever
    order the changes arrive in.
    """
    rows = changes if target is None else target.unionByName(changes)
    return latest_versions(rows, key, version)


def current_orders_merge(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Merge the orders change feed under ``root`` into the current-orders table and return it.

    The table is kept as versions under ``target_root``; each merge writes the
    next version from the newest one and the feed.  Merging the same feed again
    changes nothing.
    """
    target_root = target_root or run_folder(spark, "current_orders")
    prev = latest_version(spark, target_root, "current_orders")
    target = spark.read.schema(S.table("orders").schema).parquet(prev) if prev else None
    merged = merge_current(target, read_table(spark, root, "orders"))
    return _publish(merged.select(*S.table("orders").column_names), target_root, "current_orders")


def clamp_negative_stock(products: DataFrame, now: datetime = CLAMP_TIME) -> DataFrame:
    """Negative stock set to 0; ``updated_at`` refreshed only on rows that change."""
    t = S.table("product")
    return update_rows(products, t, F.col("stock") < 0, {"stock": 0}, now).select(*t.column_names)


def clamp_negative_stock_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the clamped products as a new version, and what the changed rows still break beside it.

    Changed rows are checked against every row rule of the table.  Faults that
    they had before, such as a name that is too long, don't undo the new stock;
    they are listed in ``shop_product_violations``.
    """
    out = out or run_folder(spark, "clamp_negative_stock")
    t = S.table("product")
    products = read_table(spark, root, "product")
    changed = products.where(F.col("stock") < 0).select("id")
    clamped = _publish(clamp_negative_stock(products), out, "shop_product")
    _publish(C.row_violations(clamped.join(changed, "id", "left_semi"), t), out, "shop_product_violations")
    return clamped


def erasable_accounts(store: Mapping[str, DataFrame]) -> DataFrame:
    """Deactivated accounts: user_id, addresses, blocking_orders and whether the account can go.

    An order blocks an account that placed it, and one whose address it goes to.
    Orders are counted per account and address first, so a busy account or
    address is one row in every join.
    """
    targets = (current(store, "users", ["id", "active"]).where(~F.col("active"))
               .select(F.col("id").alias("user_id")).distinct())
    owned = current(store, "address", ["id", "user_id"]).select(F.col("id").alias("address_id"),
                                                                F.col("user_id").alias("owner"))
    orders = (current_orders(store, ["id", "user_id", "address_id"]).groupBy("user_id", "address_id")
              .agg(F.count(F.lit(1)).alias("n")))
    # An account's own order to its own address counts once, as placed by it.
    elsewhere = (orders.join(owned, "address_id").where(~F.col("owner").eqNullSafe(F.col("user_id")))
                 .select(F.col("owner").alias("user_id"), "n"))
    blocking = orders.select("user_id", "n").union(elsewhere).groupBy("user_id").agg(F.sum("n").alias("blocking_orders"))
    addresses = owned.groupBy(F.col("owner").alias("user_id")).agg(F.count(F.lit(1)).alias("addresses"))
    none = F.lit(0).cast("bigint")
    return (targets.join(addresses, "user_id", "left").join(blocking, "user_id", "left")
            .select("user_id", F.coalesce("addresses", none).alias("addresses"),
                    F.coalesce("blocking_orders", none).alias("blocking_orders"))
            .withColumn("deleted", F.col("blocking_orders") == 0))


def erase_inactive_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete deactivated accounts that no order refers to, with their addresses.

    New versions of both tables are written without the deleted rows; one row
    per deactivated account tells what became of it.
    """
    out = out or run_folder(spark, "erase_inactive_accounts")
    store = load_store(spark, root, ["users", "address", "orders"])
    report = erasable_accounts(store).checkpoint(eager=True)
    gone = report.where("deleted").select("user_id")
    _publish(without(store["users"], gone.select(F.col("user_id").alias("id"))), out, "shop_users")
    _publish(store["address"].join(gone, "user_id", "left_anti").select(*store["address"].columns), out, "shop_address")
    return report


def abandoned_carts(store: Mapping[str, DataFrame], cutoff: datetime = CART_CUTOFF) -> DataFrame:
    """Ids of carts whose current version is older than ``cutoff``."""
    o = current_orders(store)
    return o.where(folded_eq("status", "CART") & (F.col("updated_at") < F.lit(cutoff))).select("id")


def delete_abandoned_carts(spark: SparkSession, root: str, cutoff: datetime = CART_CUTOFF,
                           out: str | None = None) -> DataFrame:
    """Delete old carts and their lines unless a payment, shipment or bill refers to one.

    When blocked, nothing is written and no rows are returned.  Otherwise new
    versions of the orders and order_item tables are written without the
    deleted rows, and one row per deleted row is returned.
    """
    out = out or run_folder(spark, "delete_abandoned_carts")
    store = load_store(spark, root, ["orders", "order_item", "payment", "shipment", "bill"])
    targets = abandoned_carts(store, cutoff).checkpoint(eager=True)
    schema = "table_name string, row_id bigint"
    blocked = C.union_all(store[n].select("order_id") for n in ("payment", "shipment", "bill"))
    if blocked.join(targets, blocked.order_id == targets.id, "left_semi").limit(1).count():
        return spark.createDataFrame([], schema)
    items = store["order_item"].join(targets.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    gone_items = items.select("id").distinct().checkpoint(eager=True)
    _publish(without(store["orders"], targets), out, "shop_orders")
    _publish(without(store["order_item"], gone_items), out, "shop_order_item")
    return (targets.select(F.lit("shop_orders").alias("table_name"), F.col("id").alias("row_id"))
            .unionByName(gone_items.select(F.lit("shop_order_item").alias("table_name"),
                                           F.col("id").alias("row_id"))))


def repriced_lines(store: Mapping[str, DataFrame], carts: DataFrame) -> DataFrame:
    """The distinct lines of ``carts`` with ``new_price``, their product's price today; unknown products keep theirs."""
    today = store["product"].select(F.col("id").alias("product_id"), F.col("price").alias("_today"))
    return (current(store, "order_item").join(carts.select(F.col("id").alias("order_id")), "order_id", "left_semi")
            .join(today, "product_id", "left")
            .withColumn("new_price", F.coalesce("_today", "unit_price")).drop("_today"))


def repriced_carts(carts: DataFrame, lines: DataFrame, now: datetime) -> DataFrame:
    """``carts`` with their totals over the new prices, an ``outcome`` and the ``rules`` that a rejected cart breaks.

    A cart is rejected whole, and keeps its values, if a line has no price or a
    quantity under 1, or if an amount is too large for its column.
    """
    amount = F.col("quantity").cast("decimal(10,0)") * F.col("new_price")
    fault = (F.when(F.coalesce(F.col("quantity") < 1, F.lit(True)), "quantity").when(F.col("new_price").isNull(), "unit_price")
             .when(amount.try_cast(CART_MONEY).isNull(), "subtotal"))
    per_cart = lines.groupBy(F.col("order_id").alias("id")).agg(
        F.sum(amount).alias("_sum"), F.array_sort(F.collect_set(fault)).alias("_faults"),
        F.bool_or(~F.col("new_price").eqNullSafe(F.col("unit_price"))).alias("_priced"))
    new_total = F.coalesce("_sum", F.lit(0).cast("decimal(31,2)")).try_cast(CART_MONEY)
    nothing = F.array().cast("array<string>")
    found = (carts.join(per_cart, "id", "left").withColumn("_new", new_total)
             .withColumn("rules", F.concat(F.coalesce("_faults", nothing),
                                           F.when(F.col("_new").isNull(), F.array(F.lit("total"))).otherwise(nothing))))
    rejected = F.size("rules") > 0
    moved = ~rejected & ~F.col("_new").eqNullSafe(F.col("total"))
    return (found.withColumn("moved", moved)
            .withColumn("outcome", F.when(rejected, "rejected").when(F.col("moved") | F.coalesce("_priced", F.lit(False)), "updated")
                        .otherwise("unchanged"))
            .withColumns({"total": F.when(F.col("moved"), F.col("_new")).otherwise(F.col("total")),
                          "updated_at": F.when(F.col("moved"), F.lit(now).cast("timestamp_ntz")).otherwise(F.col("updated_at"))})
            .select(*carts.columns, "outcome", "moved", "rules"))


def reprice_open_carts(spark: SparkSession, root: str, now: datetime = CLAMP_TIME, out: str | None = None) -> DataFrame:
    """Give open carts today's prices and report what became of each.

    The orders feed gets a newer version of every cart whose total changed, the
    order lines are stored with their new prices and subtotals, and
    ``rejected_carts`` lists the carts left alone with the rules they break.
    """
    out = out or run_folder(spark, "reprice_open_carts")
    store = load_store(spark, root, ["orders", "order_item", "product"])
    carts = current_orders(store).where(folded_eq("status", "CART"))
    lines = repriced_lines(store, carts).checkpoint(eager=True)
    done = repriced_carts(carts, lines, now).checkpoint(eager=True)
    orders = store["orders"]
    _publish(orders.unionByName(done.where("moved").select(*orders.columns)), out, "shop_orders")
    updated = done.where(F.col("outcome") == "updated").select(F.col("id").alias("order_id"))
    prices = lines.join(updated, "order_id", "left_semi").select("id", "new_price")
    items = (current(store, "order_item").join(prices, "id", "left")
             .withColumn("unit_price", F.coalesce("new_price", "unit_price")).drop("new_price"))
    _publish(items.withColumn("subtotal", subtotal("quantity", "unit_price")), out, "shop_order_item")
    _publish(done.select(F.col("id").alias("order_id"), F.explode("rules").alias("rule")), out, "rejected_carts")
    return done.select(F.col("id").alias("order_id"), "outcome", "total", "updated_at")


def category_delete_blockers(store: Mapping[str, DataFrame], name: str = "Hogar") -> DataFrame:
    """Rows that forbid deleting every category named ``name`` (store collation)."""
    return delete_blockers(store, "category", folded_eq("name", name))


def category_delete_blockers_job(spark: SparkSession, root: str) -> DataFrame:
    return category_delete_blockers(load_store(spark, root, ["category", "subcategory", "product"]))


def hash_user_passwords(users: DataFrame) -> DataFrame:
    """Distinct users with the password replaced by its SHA-256 hex digest."""
    return users.distinct().withColumn("password", sha256_hex("password"))


def hash_user_passwords_job(spark: SparkSession, root: str) -> DataFrame:
    return hash_user_passwords(read_table(spark, root, "users"))


def order_item_subtotals(items: DataFrame) -> DataFrame:
    """Distinct order lines with the generated ``subtotal`` column."""
    return items.distinct().withColumn("subtotal", subtotal("quantity", "unit_price"))


def order_item_subtotals_job(spark: SparkSession, root: str) -> DataFrame:
    return order_item_subtotals(read_table(spark, root, "order_item"))


def collated_brand_groups(products: DataFrame) -> DataFrame:
    """Brands grouped the way the store compares text, with their spellings and product rows."""
    return (products.groupBy(fold("brand").alias("_k"))
            .agg(F.min("brand").alias("brand"), F.count_distinct("brand").alias("variants"),
                 F.count(F.lit(1)).alias("products"))
            .drop("_k"))


def collated_brand_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return collated_brand_groups(read_table(spark, root, "product"))


# ------------------------------------------------------- product collection edits

BRAND = "Kestrel"
NEW_PRICE = "549000.00"


def _product_collection_job(edit):
    def run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
        out = out or run_folder(spark, edit.__name__)
        return _publish(edit(read_table(spark, root, "product")), out, "products")
    run.__name__ = edit.__name__ + "_job"
    run.__doc__ = f"Apply ``{edit.__name__}`` to the product collection and store it as a new version."
    return run


def update_one_product_price(products: DataFrame, brand: str = BRAND, price: str = NEW_PRICE) -> DataFrame:
    """New price on the matching product document with the smallest id (exact brand match)."""
    return update_one(products, {"brand": brand}, {"price": F.lit(price).cast("decimal(10,2)")}, ["id"])


def update_many_brand_inactive(products: DataFrame, brand: str = BRAND) -> DataFrame:
    """Every product document of ``brand`` (exact match) marked inactive."""
    return update_many(products, {"brand": brand}, {"active": False})


def delete_one_product(products: DataFrame, brand: str = BRAND) -> DataFrame:
    """The matching product document with the smallest id removed."""
    return delete_one(products, {"brand": brand}, ["id"])


def delete_out_of_stock_products(products: DataFrame) -> DataFrame:
    """Every product document with stock 0 removed."""
    return delete_many(products, {"stock": 0})


update_one_product_price_job = _product_collection_job(update_one_product_price)
update_many_brand_inactive_job = _product_collection_job(update_many_brand_inactive)
delete_one_product_job = _product_collection_job(delete_one_product)
delete_out_of_stock_products_job = _product_collection_job(delete_out_of_stock_products)


def current_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """The current state of every order of the feed under ``root``, merged into a fresh table."""
    return current_orders_merge(spark, root, run_folder(spark, "current_orders"))
