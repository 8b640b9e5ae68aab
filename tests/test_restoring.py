"""Typed documents, restored tables and synced collections against plain-Python versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from retailframes.sources.collections import read_synced, sync_collection
from retailframes.store import load_store


def test_sync_writes_only_changes(spark, tmp_path):
    path = str(tmp_path / "orders")
    item = "items array<struct<id:long,price:decimal(10,2)>>"
    make = lambda rows: spark.createDataFrame(rows, f"id long, at timestamp_ntz, note string, {item}")
    day = dt.datetime(2026, 1, 1)
    old = [(1, day, None, [(1, None)]), (2, day, "a", []), (3, None, "b", None), (4, day, "c", [(2, None)])]
    new = [(1, day, None, [(1, None)]), (2, day, None, []), (3, None, "b", []), (5, day, "c", []), (6, None, None, None)]
    actions = lambda df: {r.id: r.action for r in df.collect()}
    files = lambda: {p for p in (tmp_path / "orders").rglob("*.parquet")}
    assert actions(sync_collection(make(old), path)) == dict.fromkeys((1, 2, 3, 4), "inserted")
    before = files()
    assert actions(sync_collection(make(new), path)) == {2: "replaced", 3: "replaced", 5: "inserted", 6: "inserted"}
    after = files()
    assert before < after
    assert actions(sync_collection(make(new), path)) == {} and files() == after
    assert actions(sync_collection(make(new[:1]), path)) == {}
    stored = sorted(read_synced(spark, path).collect(), key=lambda r: r.id)
    assert stored == sorted(make(new + old[3:]).collect(), key=lambda r: r.id)


def test_sync_of_nothing(spark, tmp_path):
    empty = spark.createDataFrame([], "id long, note string")
    assert sync_collection(empty, str(tmp_path / "none")).collect() == []
    assert sync_collection(empty, str(tmp_path / "none")).collect() == []
