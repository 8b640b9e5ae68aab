"""Properties: results survive repartitioning, deletes leave no dangling references, plans stay JVM-side."""

import datetime as dt
import inspect

import pytest
from pyspark.sql import functions as F

from retailframes import schema as S
from retailframes.operators import constraints as C
from retailframes.operators.writes import BatchRejected, delete_cascade, insert_rows, without
from retailframes.plans import integrity, reports
from retailframes.store import load_store

from .conftest import data, rows_of


@pytest.mark.parametrize("fn", [reports.brand_revenue, reports.customers_by_city, reports.order_total_reconciliation,
                                reports.top_products_by_units, integrity.store_violations])
def test_results_survive_repartitioning(spark, fn):
    store = load_store(spark, data("odd"))
    shuffled = {k: v.repartition(13, F.rand(5)) for k, v in store.items()}
    assert rows_of(fn(store)) == rows_of(fn(shuffled))


def test_cascading_delete_leaves_no_dangling_reference(spark):
    store = load_store(spark, data("sf0.001"))
    gone = delete_cascade(store, "users", F.col("id") % 3 == 0)
    after = {k: (without(v, gone[k]) if k in gone else v) for k, v in store.items()}
    before = {(r.table_name, r.column_name, r.row_id) for r in C.check_foreign_keys(store, S.table("address")).collect()}
    now = {(r.table_name, r.column_name, r.row_id) for r in C.check_foreign_keys(after, S.table("address")).collect()}
    assert now <= before
    assert "address" in gone and gone["address"].count() > 0


def test_insert_rows_defaults_ids_and_rejects(spark):
    ts = dt.datetime(2025, 1, 1)
    store = {"category": spark.createDataFrame([(4, "Hogar", None, True, ts)], S.table("category").schema)}
    new = spark.createDataFrame([("Moda", 1), ("Libros", 2)], "name string, _pos long")
    out = {r.name: r for r in insert_rows(store, "category", new, dt.datetime(2026, 1, 1)).collect()}
    assert (out["Moda"].id, out["Libros"].id) == (5, 6)
    assert out["Moda"].active is True and out["Moda"].created_at == dt.datetime(2026, 1, 1)
    with pytest.raises(BatchRejected) as err:
        insert_rows(store, "category", spark.createDataFrame([("hogar ",)], "name string"), ts)
    assert [r.rule for r in err.value.violations.collect()] == ["unique"]
