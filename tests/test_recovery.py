"""Edits, loads and streams in the cases that lose data easily: stops, repeated ids, equal file names."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from retailframes.functions.text import fold, fold_literal
from retailframes.operators.crud import delete_one, update_one
from retailframes.plans.migration import hash_exported_passwords
from retailframes.sources.collections import replace_collection, read_collection
from retailframes.sources.export import read_export_files
from retailframes.store import latest_versions
from retailframes.streaming.jobs import ORDERS, order_versions, stream_current_orders


def orders(spark, *rows):
    at = datetime(2026, 1, 1)
    return spark.createDataFrame([(i, 1, 1, at, status, None, at.replace(day=day)) for i, status, day in rows], ORDERS.schema)


def test_a_replayed_batch_leaves_every_version_once(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    for batch in ([(1, "CART", 1)], [(1, "SHIPPED", 2), (2, "CART", 2)]):
        orders(spark, *batch).coalesce(1).write.mode("append").parquet(source)
        stream_current_orders(spark, source, out, checkpoint)
    for name in ("1", ".1.crc"):  # as a stop before the end of the batch leaves it
        os.remove(os.path.join(checkpoint, "commits", name))
    current = stream_current_orders(spark, source, out, checkpoint)
    assert {(r.id, r.status) for r in current.collect()} == {(1, "SHIPPED"), (2, "CART")}
    assert order_versions(spark, out).count() == 3


def test_files_with_one_base_name_stay_apart(spark, tmp_path):
    for folder, lines in (("a", "x\ny\nz"), ("b", "x\ny")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "export.json").write_text(lines)
    rows = read_export_files(spark, [str(tmp_path / "a"), str(tmp_path / "b")]).collect()
    assert len(rows) == 5 and len({(r.file_name, r.line_no) for r in rows}) == 5


def test_one_document_changes_where_ids_repeat(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a")], "id int, brand string")
    assert update_one(docs, {"brand": "a"}, {"brand": "b"}).where("brand = 'b'").count() == 1
    assert sorted(r.id for r in delete_one(docs, {"brand": "a"}).collect()) == [1, 2]


def test_an_edit_may_leave_a_collection_empty(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a")], "id int, brand string")
    replace_collection(docs, str(tmp_path), "products")
    replace_collection(docs.where("id = 2"), str(tmp_path), "products", keep_empty=True)
    assert read_collection(spark, str(tmp_path), "products", docs.schema).count() == 0


def test_passwords_are_hashed_in_the_exported_cells(spark):
    # The password is made up for this test.
    rows = spark.createDataFrame([("users", {"id": "1", "password": "abc"}), ("bill", {"password": "abc"})],
                                 "table_name string, cells map<string,string>")
    got = {r.table_name: r.cells["password"] for r in hash_exported_passwords(rows).collect()}
    assert got == {"users": "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad", "bill": "abc"}


def test_current_versions_keep_the_key_for_pushdown(spark, tmp_path):
    orders(spark, (1, "CART", 1), (1, "SHIPPED", 2)).write.parquet(str(tmp_path / "o"))
    one = latest_versions(spark.read.parquet(str(tmp_path / "o"))).where(F.col("id") == 1)
    assert "EqualTo(id,1)" in one._jdf.queryExecution().toString()
    assert [r.status for r in one.collect()] == ["SHIPPED"]


def test_decomposed_and_vietnamese_letters_fold(spark):
    words = ["café", "Việt "]
    got = [r[0] for r in spark.createDataFrame([(w,) for w in words], "w string").select(fold("w")).collect()]
    assert got == ["cafe", "viet"] == [fold_literal(w) for w in words]
