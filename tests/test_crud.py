"""Document mutations and maintenance jobs on made-up rows."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from retailframes import schema as S
from retailframes.operators.crud import delete_many, delete_one, find, insert_documents, update_many, update_one
from retailframes.plans import maintenance as MT
from retailframes.sources.collections import read_collection, replace_collection, versions

TS = dt.datetime(2025, 1, 1)


def _products(spark, rows):
    full = [(i, 1, f"p{i}", None, None, stock, brand, True, TS, TS) for i, brand, stock in rows]
    return spark.createDataFrame(full, S.table("product").schema)


def test_one_forms_touch_exactly_one_match(spark):
    df = _products(spark, [(5, "Kestrel", 1), (2, "Kestrel", 0), (9, "Kestrel", -1), (3, "kestrel", 0), (4, None, 0)])
    upd = {r.id: r for r in update_one(df, {"brand": "Kestrel"}, {"price": F.lit("549000.00")}).collect()}
    assert [i for i, r in upd.items() if r.price is not None] == [2]
    many = {r.id: r.active for r in update_many(df, {"brand": "Kestrel"}, {"active": False}).collect()}
    assert many == {5: False, 2: False, 9: False, 3: True, 4: True}
    assert sorted(r.id for r in delete_one(df, {"brand": "Kestrel"}).collect()) == [3, 4, 5, 9]
    assert sorted(r.id for r in delete_many(df, {"stock": 0}).collect()) == [5, 9]
    assert delete_many(df, {}).count() == 0
    assert update_one(df, {"brand": "Nadie"}, {"price": F.lit(1)}).where("price IS NOT NULL").count() == 0
    assert delete_one(df, {"brand": "Nadie"}).count() == 5
    assert sorted(r.id for r in find(df, {"brand": None}).collect()) == []


def test_update_adds_new_fields_and_insert_allows_repeats(spark):
    df = _products(spark, [(1, "A", 1), (2, "B", 2)])
    out = update_many(df, {"brand": "A"}, {"color": "rojo"}).collect()
    assert {r.id: r.color for r in out} == {1: "rojo", 2: None}
    new = spark.createDataFrame([(1, "Otro", "x")], "id long, name string, extra string")
    both = insert_documents(df, new)
    assert both.count() == 3 and both.where("id = 1").count() == 2
    assert both.where("extra = 'x'").first().brand is None


def test_clamp_refreshes_changed_rows_only(spark):
    df = _products(spark, [(1, "A", -4), (2, "B", 0), (3, "C", None), (4, "D", 7)])
    now = dt.datetime(2027, 1, 1)
    out = {r.id: r for r in MT.clamp_negative_stock(df, now).collect()}
    assert (out[1].stock, out[1].updated_at) == (0, now)
    assert all(out[i].updated_at == TS for i in (2, 3, 4)) and out[3].stock is None


def test_versions_keep_earlier_output_when_empty(spark):
    root = tempfile.mkdtemp(prefix="collections-")
    df = _products(spark, [(1, "A", 1)])
    assert replace_collection(df, root, "products") == 1
    assert replace_collection(df.limit(0), root, "products") == 0
    assert len(versions(spark, root, "products")) == 1
    assert read_collection(spark, root, "products").count() == 1
    assert replace_collection(insert_documents(df, df), root, "products") == 2
    assert read_collection(spark, root, "products").count() == 2


def test_merge_current_never_lets_older_win(spark):
    o = S.table("orders")
    t1, t2, t3 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)
    first = spark.createDataFrame([(1, 1, 1, t1, "CART", None, t2), (2, 1, 1, t1, "CART", None, t1)], o.schema)
    later = spark.createDataFrame([(1, 1, 1, t1, "PENDING", None, t1), (2, 1, 1, t1, "PAID", None, t3),
                                   (3, 1, 1, t1, "CART", None, t1), (3, 1, 1, t1, "CART", None, t1)], o.schema)
    merged = {r.id: r.status for r in MT.merge_current(MT.merge_current(None, first), later).collect()}
    assert merged == {1: "CART", 2: "PAID", 3: "CART"}


def test_cart_delete_blocked_by_payment(spark, tmp_path):
    import os
    o, it, pay = S.table("orders"), S.table("order_item"), S.table("payment")
    old, new = dt.datetime(2025, 1, 1), dt.datetime(2026, 6, 1)
    root = str(tmp_path)
    spark.createDataFrame([(1, 1, 1, old, "CART", None, old), (1, 1, 1, old, "cart ", None, old),
                           (2, 1, 1, old, "CART", None, new), (3, 1, 1, old, "PENDING", None, old)],
                          o.schema).write.parquet(os.path.join(root, "shop_orders.parquet"))
    spark.createDataFrame([(10, 1, 1, 1, None), (11, 2, 1, 1, None), (12, 1, 2, 1, None)],
                          it.schema).write.parquet(os.path.join(root, "shop_order_item.parquet"))
    for name in ("shipment", "bill"):
        spark.createDataFrame([], S.table(name).schema).write.parquet(os.path.join(root, f"shop_{name}.parquet"))
    spark.createDataFrame([], pay.schema).write.parquet(os.path.join(root, "shop_payment.parquet"))
    got = sorted(tuple(r) for r in MT.delete_abandoned_carts(spark, root).collect())
    assert got == [("shop_order_item", 10), ("shop_order_item", 12), ("shop_orders", 1)]
    blocked_root = str(tmp_path / "blocked")
    os.makedirs(blocked_root)
    for name in ("orders", "order_item", "shipment", "bill"):
        spark.read.parquet(os.path.join(root, f"shop_{name}.parquet")).write.parquet(
            os.path.join(blocked_root, f"shop_{name}.parquet"))
    spark.createDataFrame([(5, 1, None, "CASH", "PENDING", None, old)], pay.schema).write.parquet(
        os.path.join(blocked_root, "shop_payment.parquet"))
    assert MT.delete_abandoned_carts(spark, blocked_root).count() == 0
