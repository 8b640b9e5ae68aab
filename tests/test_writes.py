"""Constrained writes on made-up rows: ids, defaults, updates, cascades, restricts and batch loads."""

import datetime as dt
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retailframes import schema as S
from retailframes.operators.writes import (DeleteBlocked, apply_defaults, assign_ids, delete_blockers, delete_cascade,
                                           delete_rows, update_rows)
from retailframes.plans import maintenance as MT
from retailframes.plans import migration as M
from retailframes.sources.export import read_export_tables

NOW = dt.datetime(2026, 1, 1)


def test_assign_ids_consecutive_in_order(spark):
    rows = [(f"f{f}", n) for f in (2, 1, 3) for n in range(1, 400)]
    df = spark.createDataFrame(rows, "file_name string, line_no long").repartition(7)
    out = assign_ids(df, ["file_name", "line_no"], start=1001, partitions=5).collect()
    got = sorted((r.file_name, r.line_no, r.new_id) for r in out)
    want = [(f, n, 1001 + i) for i, (f, n) in enumerate(sorted(rows))]
    assert got == want


def test_defaults_fill_only_omitted(spark):
    t = S.table("orders")
    df = spark.createDataFrame([(1, 5, None)], "id long, user_id long, status string")
    cells = F.create_map(F.lit("id"), F.lit("1"), F.lit("status"), F.lit(None).cast("string"))
    out = apply_defaults(df.withColumn("cells", cells), t, NOW, present=F.col("cells")).first()
    assert out.status is None  # an explicit null stays null
    assert out.total == 0 and out.order_date == NOW and out.updated_at == NOW
    whole = apply_defaults(spark.createDataFrame([(2,)], "id long"), t, NOW).first()
    assert whole.status == "CART" and whole.address_id is None


def test_update_refreshes_only_changed_rows(spark):
    t = S.table("product")
    old = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, -2, old), (2, 0, old), (3, None, old), (4, 5, old)],
                               "id long, stock int, updated_at timestamp_ntz")
    out = {r.id: r for r in update_rows(df, t, F.col("stock") <= 0, {"stock": 0}, NOW).collect()}
    assert (out[1].stock, out[1].updated_at, out[1]._changed) == (0, NOW, True)
    assert (out[2].stock, out[2].updated_at, out[2]._changed) == (0, old, False)
    assert out[3].stock is None and out[3].updated_at == old
    assert out[4].stock == 5 and out[4].updated_at == old


def _tiny_store(spark):
    ts = dt.datetime(2025, 1, 1)
    cat = spark.createDataFrame([(1, "Hogar", None, True, ts), (2, "hogar ", None, True, ts), (3, "Moda", None, True, ts)],
                                S.table("category").schema)
    sub = spark.createDataFrame([(10, 1, "Cocina", None, True, ts), (11, 2, "Baño", None, True, ts),
                                 (12, 3, "Ropa", None, True, ts), (13, 1, "Vacía", None, True, ts)],
                                S.table("subcategory").schema)
    prod = spark.createDataFrame([(100, 10, "Olla", 1, None, 1, None, True, ts, ts),
                                  (101, 11, "Toalla", 1, None, 1, None, True, ts, ts),
                                  (102, 12, "Camisa", 1, None, 1, None, True, ts, ts)],
                                 "id long, subcategory_id long, name string, price int, size string, stock int, "
                                 "brand string, active boolean, created_at timestamp_ntz, updated_at timestamp_ntz")
    prod = prod.withColumn("price", F.col("price").cast("decimal(10,2)")).select(*S.table("product").column_names)
    return {"category": cat, "subcategory": sub, "product": prod}


def test_category_blockers_follow_cascades(spark):
    store = _tiny_store(spark)
    got = sorted(tuple(r) for r in MT.category_delete_blockers(store, "HOGAR").collect())
    assert got == [("shop_product", 100, "shop_subcategory", 10), ("shop_product", 101, "shop_subcategory", 11)]
    assert MT.category_delete_blockers(store, "Nada").count() == 0
    gone = delete_cascade(store, "category", F.col("id") == 1)
    assert sorted(r.id for r in gone["subcategory"].collect()) == [10, 13]


def test_restrict_reached_through_cascade(spark):
    store = _tiny_store(spark)
    blockers = delete_blockers(store, "category", F.col("name") == "Moda").collect()
    assert [(r.row_id, r.parent_id) for r in blockers] == [(102, 12)]


# Made-up export: a clean users batch, an address batch whose only reference is
# to an exported user, and an orders batch that points at a missing address.
EXPORT = "\n".join([
    "[",
    '{"type":"header","version":"1"}',
    ',{"type":"table","name":"users","database":"shop","data":',
    "[",
    '{"id":"900","email":"nueva@example.com","password":"secreto-de-prueba","name":"Ana","last_name":"Ríos",'
    '"role":"CLIENT","active":"1","created_at":"2025-03-01 10:30:00","updated_at":"2025-03-01 10:30:00"}',
    "]",
    "}",
    ',{"type":"table","name":"address","database":"shop","data":',
    "[",
    '{"id":"901","user_id":"900","street":"Calle 1","number":"2-3","city":"Cali","postal_code":"07",'
    '"is_default":"1","created_at":"2025-03-01 10:30:00"}',
    "]",
    "}",
    ',{"type":"table","name":"orders","database":"shop","data":',
    "[",
    '{"id":"902","user_id":"900","address_id":"999","order_date":"2025-03-02 10:00:00","status":"PENDING",'
    '"total":"10.00","updated_at":"2025-03-02 10:00:00"}',
    "]",
    "}",
    ',{"type":"table","name":"order_item","database":"shop","data":',
    "[",
    '{"id":"903","order_id":"902","product_id":"1","quantity":"2","unit_price":"5.00"}',
    "]",
    "}",
    "]",
])


def test_load_accepts_clean_batches_and_follows_parents(spark):
    lines = spark.createDataFrame([("x.json", i + 1, s) for i, s in enumerate(EXPORT.split("\n"))],
                                  "file_name string, line_no long, line string")
    rows = read_export_tables(lines)
    ts = dt.datetime(2024, 1, 1)
    store = {name: spark.createDataFrame([], S.table(name).schema) for name in S.LOAD_ORDER}
    store["product"] = spark.createDataFrame([(1, 1, "P", None, None, 1, None, True, ts, ts)],
                                             S.table("product").schema)
    out = tempfile.mkdtemp(prefix="load-")
    got = {r.table_name: (r.offered, r.accepted, r.written) for r in M.load_batches(spark, rows, store, out).collect()}
    assert got["shop_users"] == (1, True, 1)
    assert got["shop_address"] == (1, True, 1)
    assert got["shop_orders"] == (1, False, 0)  # address 999 exists nowhere
    assert got["shop_order_item"] == (1, False, 0)  # its order's batch was rejected
    assert got["shop_bill"] == (0, True, 0)
    users = spark.read.parquet(os.path.join(out, "tables", "shop_users")).first()
    assert users.password == hashlib.sha256("secreto-de-prueba".encode()).hexdigest()
    findings = spark.read.parquet(os.path.join(out, "quarantine", "findings"))
    assert {(r.table_name, r.column_name) for r in findings.collect()} == {
        ("shop_orders", "address_id"), ("shop_order_item", "order_id")}

    # The accepted rows now belong to the store, so the same batch is refused.
    again = {r.table_name: r.accepted for r in M.load_batches(spark, rows, M.with_loaded(spark, store, out), out).collect()}
    assert not again["shop_users"] and not again["shop_address"]
    assert spark.read.parquet(os.path.join(out, "tables", "shop_users")).count() == 1


def test_delete_stops_on_blockers(spark):
    store = _tiny_store(spark)
    with pytest.raises(DeleteBlocked) as blocked:
        delete_rows(store, "category", F.col("name") == "Moda")
    assert [r.row_id for r in blocked.value.blockers.collect()] == [102]
    left = delete_rows({**store, "product": store["product"].limit(0)}, "category", F.col("name") == "Moda")
    assert sorted(r.id for r in left["category"].collect()) == [1, 2]
    assert sorted(r.id for r in left["subcategory"].collect()) == [10, 11, 13]


def test_update_recomputes_subtotal(spark):
    lines = spark.createDataFrame([(1, 2, 5.0, 10.0), (2, 3, 1.0, 3.0)], "id long, quantity int, unit_price double, subtotal double")
    lines = lines.withColumns({c: F.col(c).cast("decimal(10,2)") for c in ("unit_price", "subtotal")})
    out = update_rows(lines, S.table("order_item"), F.col("id") == 1, {"quantity": 4}, NOW)
    assert {r.id: float(r.subtotal) for r in out.collect()} == {1: 20.0, 2: 3.0}
