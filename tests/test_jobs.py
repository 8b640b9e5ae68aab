"""Store and export jobs against plain-Python versions over the test stores."""

import hashlib
import json
import os

import pandas as pd
import pytest
from retailframes.plans import maintenance as MT
from retailframes.plans import migration as M

from . import brute
from .conftest import data, duck_rows, rows_of


def _export(spark, store):
    lines = M.read_lines(spark, data(store)).toPandas()
    return brute.export_rows(lines)


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_assign_export_user_ids(spark, store):
    users = pd.read_parquet(os.path.join(data(store), "shop_users.parquet"))
    m = int(users["id"].max())
    exported = sorted((f, n, c.get("id")) for f, n, t, c in _export(spark, store) if t == "users")
    want = [(f, n, old, m + k) for k, (f, n, old) in enumerate(exported, start=1)]
    assert sorted(tuple(r) for r in M.assign_export_user_ids_job(spark, data(store)).collect()) == want


PARENT = {("address", "user_id"): "users", ("orders", "user_id"): "users", ("orders", "address_id"): "address",
          ("subcategory", "category_id"): "category", ("product", "subcategory_id"): "subcategory",
          ("order_item", "order_id"): "orders", ("payment", "order_id"): "orders",
          ("shipment", "order_id"): "orders", ("bill", "order_id"): "orders", ("order_item", "product_id"): "product"}


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_export_foreign_references(spark, store):
    rows = _export(spark, store)
    ids = {}
    for f, n, t, c in rows:
        ids.setdefault(t, set()).add(c.get("id"))
    for t in set(p for p in PARENT.values()):
        stored = pd.read_parquet(os.path.join(data(store), f"shop_{t}.parquet"))["id"].dropna()
        ids.setdefault(t, set()).update(str(int(i)) for i in stored)
    want = sorted((f, n, t, col, c[col]) for f, n, t, c in rows for (tt, col), p in PARENT.items()
                  if tt == t and c.get(col) is not None and c[col] not in ids.get(p, set()))
    got = sorted(tuple(r) for r in M.export_foreign_references_job(spark, data(store)).collect())
    assert got == want and got


def _last(rows, table, key, value):
    hits = [(f, n, c) for f, n, t, c in rows if t == table and value is not None and c.get(key) == value]
    return max(hits, key=lambda h: (h[0], h[1]))[2] if hits else None


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_export_order_and_user_documents(spark, store):
    rows = _export(spark, store)
    cols = {"address": ["id", "user_id", "street", "number", "city", "postal_code", "is_default", "created_at"],
            "payment": ["id", "order_id", "amount", "method", "status", "paid_at", "created_at"],
            "bill": ["id", "order_id", "reference", "total", "created_at"],
            "shipment": ["id", "order_id", "tracking_number", "shipping_method", "status", "shipped_at",
                         "delivered_at", "created_at"]}

    def pick(c, names):
        return None if c is None else tuple(c.get(k) for k in names)

    want = []
    for f, n, t, c in sorted(rows, key=lambda r: (r[0], r[1])):
        if t != "orders":
            continue
        items = tuple(tuple(i.get(k) for k in ("id", "product_id", "quantity", "unit_price"))
                      for ff, nn, tt, i in sorted(rows, key=lambda r: (r[0], r[1]))
                      if tt == "order_item" and c.get("id") is not None and i.get("order_id") == c.get("id"))
        want.append(tuple(c.get(k) for k in ("id", "user_id", "order_date", "status", "total", "updated_at"))
                    + (pick(_last(rows, "address", "id", c.get("address_id")), cols["address"]), items)
                    + tuple(pick(_last(rows, name, "order_id", c.get("id")), cols[name])
                            for name in ("payment", "bill", "shipment")))
    got = rows_of(M.export_order_documents_job(spark, data(store)))
    assert got == sorted(want, key=repr)
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    want_users = sorted(((c.get("id"), c.get("email"),
                          tuple(a.get("id") for _, _, ta, a in ordered
                                if ta == "address" and c.get("id") is not None and a.get("user_id") == c.get("id")))
                         for _, _, t, c in ordered if t == "users"), key=repr)
    docs = M.export_user_documents_job(spark, data(store)).collect()
    got_users = sorted(((d.id, d.email, tuple(a.id for a in d.addresses)) for d in docs), key=repr)
    assert got_users == want_users


def test_hash_user_passwords(spark):
    got = {r.id: r.password for r in MT.hash_user_passwords_job(spark, data("odd")).collect()}
    users = pd.read_parquet(os.path.join(data("odd"), "shop_users.parquet")).drop_duplicates()
    assert len(got) == len(users)
    for i, pw in zip(users["id"], users["password"]):
        assert got[i] == (None if pw is None else hashlib.sha256(pw.encode("utf-8")).hexdigest())


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_order_item_subtotals(spark, store):
    got = rows_of(MT.order_item_subtotals_job(spark, data(store)))
    want = duck_rows(data(store), "SELECT DISTINCT *, CAST(quantity * unit_price AS DECIMAL(12,2)) FROM shop_order_item")
    assert got == want


def test_clean_snapshot_counts(spark, tmp_path):
    got = {r.table_name: (r.rows_in, r.rows_out)
           for r in MT.clean_store_snapshot(spark, data("odd"), str(tmp_path / "c")).collect()}
    for t in brute.STORE_TABLES:
        df = pd.read_parquet(os.path.join(data("odd"), f"shop_{t}.parquet"))
        out = df["id"].nunique() if t == "orders" else len(df.drop_duplicates())
        assert got[f"shop_{t}"] == (len(df), out), t
