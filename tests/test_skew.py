"""Hot keys: one order holds a third of all lines and one product most of them; results stay whole."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest

from retailframes import schema as S
from retailframes.plans import integrity as I
from retailframes.plans import integrity_sql, report_sql
from retailframes.plans import reports as R
from retailframes.store import load_store

from .conftest import duck_rows, rows_of


@pytest.fixture(scope="module")
def hot_store(spark, tmp_path_factory):
    # Made-up store rows for the test.
    root = str(tmp_path_factory.mktemp("hot"))
    ts = dt.datetime(2025, 1, 1)
    tables = {
        "users": [(u, f"u{u}@example.com", "pw", f"N{u}", "L", "CLIENT", True, ts, ts) for u in range(1, 21)],
        "address": [(u, u, "Calle", "1", "Cali" if u % 2 else "Cali  ", None, True, ts) for u in range(1, 21)],
        "category": [(1, "Hogar", None, True, ts)],
        "subcategory": [(1, 1, "Cocina", None, True, ts)],
        "product": [(p, 1, f"P{p}", Decimal("10.00"), None, 5, "Marca" if p % 2 else "MARCA", True, ts, ts)
                    for p in range(1, 11)],
        "orders": [(o, 1 + o % 20, 1 + o % 20, ts, "PENDING" if o % 3 else "CART", Decimal("5.00"), ts)
                   for o in range(1, 301)],
        "payment": [], "shipment": [], "bill": [],
    }
    items = []
    n = 0
    for o in range(1, 301):
        for k in range(4):
            n += 1
            items.append((n, o, 1 if k < 3 else 2 + k, 1 + k, Decimal("2.50")))
    for k in range(600):  # order 7 gets a third of all lines, mostly product 1
        n += 1
        items.append((n, 7, 1 if k % 10 else 3, 1, Decimal("1.00")))
    items.append((n + 1, 8, 99, 1, Decimal("1.00")))  # a line of a missing product
    tables["order_item"] = items
    tables["address"].append((21, 99, "Calle", "2", "Cali", None, False, ts))  # an address of a missing user
    for name, rows in tables.items():
        spark.createDataFrame(rows, S.table(name).schema).write.parquet(os.path.join(root, f"shop_{name}.parquet"))
    return root


@pytest.mark.parametrize("job,sql", [
    (R.brand_revenue_job, report_sql.BRAND_REVENUE_SQL),
    (R.order_total_reconciliation_job, report_sql.ORDER_TOTAL_RECONCILIATION_SQL),
    (R.open_cart_contents_job, report_sql.OPEN_CART_CONTENTS_SQL),
    (R.price_drift_by_product_job, report_sql.PRICE_DRIFT_BY_PRODUCT_SQL),
    (R.top_products_by_units_job, report_sql.TOP_PRODUCTS_BY_UNITS_SQL),
    (I.check_unique_job, integrity_sql.UNIQUE_SQL),
    (I.check_foreign_keys_job, integrity_sql.FOREIGN_KEYS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_hot_keys_give_whole_results(spark, hot_store, job, sql):
    got = rows_of(job(spark, hot_store))
    assert got == duck_rows(hot_store, sql) and got


def test_references_stream_past_their_parents(spark, hot_store):
    plan = I.check_foreign_keys_job(spark, hot_store)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin") == sum(len(t.foreign_keys) for t in S.TABLES.values())
    assert "SortMergeJoin" not in plan


def test_audit_takes_parents_as_stored(spark, hot_store):
    plan = I.store_violations(load_store(spark, hot_store))._jdf.queryExecution().optimizedPlan().toString()
    assert "AS _ref" in plan and not re.search(r"Aggregate .*AS _ref", plan)
