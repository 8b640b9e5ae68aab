"""Streaming jobs over files that arrive in several batches, with a stop and restart in between."""

import datetime as dt
import os

from pyspark.sql import functions as F

from retailframes import schema as S
from retailframes.streaming import jobs

from .conftest import data, duck_rows, rows_of

O = S.table("orders")


def _drop(spark, folder, rows, name):
    """Land one Parquet file in ``folder``: written aside, then moved in whole."""
    staging = folder + "-staging-" + name
    spark.createDataFrame(rows, O.schema).coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.rename(os.path.join(staging, part), os.path.join(folder, name + ".parquet"))


def test_current_orders_and_daily_revenue_survive_restart(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(src)
    d1, d2 = dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 2, 11)
    t = [dt.datetime(2025, 1, 3, h) for h in range(6)]
    from decimal import Decimal as D
    # Order 1: a newer PENDING version first, then an older CART version (late, must not win).
    _drop(spark, src, [(1, 1, 1, d1, "PENDING", D("10.00"), t[2]), (2, 1, 1, d2, "CART", D("5.00"), t[0])], "a")
    jobs.stream_daily_revenue(spark, src, out, ck)
    jobs.stream_current_orders(spark, src, str(tmp_path / "cur"), str(tmp_path / "ck2"))
    _drop(spark, src, [(1, 1, 1, d1, "CART", D("10.00"), t[1]), (2, 1, 1, d2, "SHIPPED", D("7.00"), t[3]),
                       (3, 1, 1, d2, "cancelled", D("1.00"), t[3])], "b")
    # Restart: the same checkpoint picks up only the new file.
    daily = {r.day: (r.orders, r.revenue) for r in jobs.stream_daily_revenue(spark, src, out, ck).collect()}
    assert daily == {d1.date(): (1, D("10.00")), d2.date(): (1, D("7.00"))}
    cur = {r.id: r.status for r in jobs.stream_current_orders(spark, src, str(tmp_path / "cur"),
                                                             str(tmp_path / "ck2")).collect()}
    assert cur == {1: "PENDING", 2: "SHIPPED", 3: "cancelled"}
    # Running again with nothing new changes nothing.
    again = {r.day: (r.orders, r.revenue) for r in jobs.stream_daily_revenue(spark, src, out, ck).collect()}
    assert again == daily


def test_stream_matches_batch_on_store(spark, tmp_path):
    src = str(tmp_path / "src")
    (spark.read.parquet(os.path.join(data("odd"), "shop_orders.parquet")).orderBy(F.rand(3)).repartition(5)
        .write.parquet(src))
    cur = jobs.stream_current_orders(spark, src, str(tmp_path / "o"), str(tmp_path / "c"), files_per_batch=2)
    want = duck_rows(data("odd"), "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
                                  "(PARTITION BY id ORDER BY updated_at DESC) rn FROM shop_orders) WHERE rn = 1")
    assert rows_of(cur) == want
    daily = jobs.stream_daily_revenue(spark, src, str(tmp_path / "o2"), str(tmp_path / "c2"), files_per_batch=1)
    want_daily = duck_rows(data("odd"), """
        WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC)
                     rn FROM shop_orders) WHERE rn = 1)
        SELECT CAST(order_date AS DATE), count(*), CAST(sum(total) AS DECIMAL(22,2)) FROM cur
        WHERE rtrim(lower(strip_accents(status))) NOT IN ('cart', 'cancelled') GROUP BY 1""")
    assert rows_of(daily) == want_daily


def test_export_counts_count_each_file_once(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    lines = spark.read.parquet(os.path.join(data("sf0.01"), "shop_export_lines.parquet"))
    names = [r.file_name for r in lines.select("file_name").distinct().collect()]
    for i, name in enumerate(sorted(names)):
        text = [r.line for r in lines.where(F.col("file_name") == name).orderBy("line_no").collect()]
        os.makedirs(src, exist_ok=True)
        with open(os.path.join(src, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(text) + "\n")
        got = jobs.stream_export_table_counts(spark, src, out, ck)
    got = sorted(tuple(r) for r in got.collect())
    from retailframes.sources.export import read_export_tables
    want = sorted(tuple(r) for r in read_export_tables(lines).groupBy("table_name").count().collect())
    assert got == want
    again = sorted(tuple(r) for r in jobs.stream_export_table_counts(spark, src, out, ck).collect())
    assert again == want
