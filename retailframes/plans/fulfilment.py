"""Planning what to deliver and what to restock: stock shared out among open orders, and expected sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.text import folded_isin
from ..store import Store, current, current_orders, load_store, placed_orders

OPEN = ("PENDING", "CONFIRMED")
TABLES = ["product", "orders", "order_item"]


def allocate_stock(store: Store) -> DataFrame:
    """How many units of its product each line of an open order gets, oldest orders first.

    A line gets what the lines before it leave of the stock, also when that is
    only a part of its quantity.  ``order_complete`` tells whether all lines of
    its order got everything.  What earlier lines ask for is summed per product
    and day first and within a day after that, so a product that stands in a
    large share of all lines is never one task's work.
    """
    orders = (current_orders(store, ["id", "order_date", "status"]).where(folded_isin("status", OPEN))
              .select(F.col("id").alias("order_id"), "order_date"))
    lines = (current(store, "order_item", ["id", "order_id", "product_id", "quantity"]).where("quantity > 0")
             .join(orders, "order_id").withColumn("day", F.to_date("order_date")))
    days = lines.groupBy("product_id", "day").agg(F.sum("quantity").alias("asked"))
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    stock = current(store, "product", ["id", "stock"]).select(F.col("id").alias("product_id"), "stock")
    left = (days.withColumn("before", F.coalesce(F.sum("asked").over(earlier), F.lit(0))).join(stock, "product_id", "left")
            .select("product_id", "day", (F.greatest(F.coalesce("stock", F.lit(0)), F.lit(0)) - F.col("before")).alias("left")))
    same_day = (Window.partitionBy("product_id", "day").orderBy("order_date", "order_id", "id")
                .rowsBetween(Window.unboundedPreceding, -1))
    given = (lines.withColumn("before", F.coalesce(F.sum("quantity").over(same_day), F.lit(0)))
             .join(left, ["product_id", "day"])
             .withColumn("allocated", F.greatest(F.lit(0), F.least(F.col("quantity"), F.col("left") - F.col("before"))).cast("int")))
    complete = given.groupBy("order_id").agg(F.bool_and(F.col("allocated") == F.col("quantity")).alias("order_complete"))
    return given.join(complete, "order_id").select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity",
                                                   "allocated", "order_complete")


def forecast_demand(store: Store, start: date = date(2026, 10, 1), months: int = 3, history: int = 24) -> DataFrame:
    """Expected units of each product in each of the ``months`` from ``start`` (a month's first day) on.

    A product's mean monthly sales over the ``history`` months before ``start``,
    times how far the whole store's sales in that calendar month stand above or
    below its mean month.  Single products sell too little to show a season of
    their own.  Orders from ``start`` on are never read.
    """
    first = F.lit(start)
    recent = (F.col("order_date") < first) & (F.col("order_date") >= F.add_months(first, -history))
    orders = (placed_orders(store, ["id", "order_date"]).where(recent)
              .select(F.col("id").alias("order_id"), F.trunc("order_date", "month").alias("month")))
    sales = (current(store, "order_item", ["id", "order_id", "product_id", "quantity"]).join(orders, "order_id")
             .groupBy("product_id", "month").agg(F.sum("quantity").alias("units")))
    monthly = sales.groupBy("month").agg(F.sum("units").alias("units"))
    # One row holds the months of the history, at most ``history`` of them.
    season = (monthly.agg(F.avg("units").alias("mean"), F.collect_list(F.struct("month", "units")).alias("months"))
              .select("mean", F.explode("months").alias("m")).groupBy(F.month("m.month").alias("of_year"))
              .agg((F.avg("m.units") / F.first("mean")).alias("factor")))
    ahead = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months(first, i))
    expected = sales.groupBy("product_id").agg((F.sum("units") / history).alias("mean"))
    return (current(store, "product", ["id"]).select(F.col("id").alias("product_id"), F.explode(ahead).alias("month"))
            .join(expected, "product_id", "left")
            .join(F.broadcast(season), F.month("month") == F.col("of_year"), "left")
            .select("product_id", F.date_format("month", "yyyy-MM").alias("month"),
                    F.greatest(F.lit(0.0), F.coalesce("mean", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias("units")))


def allocate_stock_job(spark: SparkSession, root: str) -> DataFrame:
    return allocate_stock(load_store(spark, root, TABLES))


def forecast_demand_job(spark: SparkSession, root: str) -> DataFrame:
    return forecast_demand(load_store(spark, root, TABLES))
