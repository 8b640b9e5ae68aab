"""An audit kept up to date equals a full audit after random edits."""

import re

import pytest
from pyspark.sql import functions as F

from retailframes.operators import constraints
from retailframes.plans import integrity, revalidation
from retailframes.store import load_store

from .conftest import data


def edited(store, seed):
    """Made-up edits: rows dropped, repeated, renamed to another row's key, and pointed elsewhere."""
    out = {}
    for name, df in store.items():
        dice = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(40))
        df = df.where(dice != 0)
        again = df.where(dice == 1)
        for column, value in {"email": F.lit("someone@example.com"), "name": F.lit(None).cast("string"), "stock": F.lit(-1),
                              "reference": F.lower("reference") if "reference" in df.columns else None,
                              "order_id": F.col("order_id") + 1 if "order_id" in df.columns else None,
                              "user_id": F.lit(-5).cast("bigint")}.items():
            if column in df.columns:
                df = df.withColumn(column, F.when(dice == 2, value).otherwise(F.col(column)).cast(df.schema[column].dataType))
        out[name] = df.unionByName(again).checkpoint()
    return out


def rows(df):
    return {(r.table_name, r.rule, r.column_name, r.row_id) for r in df.select(*revalidation.VIOLATION).collect()}


@pytest.mark.parametrize("name", ["odd"])
def test_refreshed_audit_equals_a_full_one(spark, tmp_path, name):
    path = str(tmp_path / "violations")
    before = load_store(spark, data(name))
    was = rows(integrity.store_violations(before))
    revalidation.record_changes(integrity.store_violations(before).withColumn("change", F.lit("added")), path)
    for seed in (1, 2):
        after = edited(before, seed)
        now = rows(integrity.store_violations(after))
        changes = revalidation.refresh_integrity_audit(path, before, after).collect()
        assert {tuple(r)[:4] for r in changes if r.change == "added"} == now - was
        assert {tuple(r)[:4] for r in changes if r.change == "resolved"} == was - now
        assert len(changes) == len(now ^ was) > 0
        assert rows(revalidation.stored_violations(spark, path)) == now
        before, was = after, now
    assert revalidation.refresh_integrity_audit(path, before, before).collect() == []


def test_keys_of_the_store_stream_past_changed_ones(spark):
    store = integrity.audited_store(load_store(spark, data("sf0.001")))
    changed = spark.createDataFrame([("shop_users", 1)], "table_name string, row_id long")
    plan = revalidation.violation_changes(constraints.empty_violations(spark), store, store, changed)
    assert re.search("ShuffledHashJoin .*LeftSemi", plan._jdf.queryExecution().executedPlan().toString())
