"""Reading the multi-table export: splitting, typing and line numbering."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from retailframes.plans import migration as M
from retailframes.sources.export import read_export_files, read_export_tables

from . import brute
from .conftest import data


def _rows(df):
    return sorted((r.file_name, r.line_no, r.table_name, tuple(sorted(r.cells.items()))) for r in df.collect())


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_split_matches_line_walk(spark, store):
    lines = M.read_lines(spark, data(store))
    got = _rows(read_export_tables(lines))
    want = sorted((f, n, t, tuple(sorted(c.items())))
                  for f, n, t, c in brute.export_rows(lines.toPandas()))
    assert got == want


def _lines(spark, text_by_file):
    rows = [(f, i + 1, line) for f, text in text_by_file.items() for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


# Made-up export files for the edge cases: a repeated table (last wins), a table
# without data, an empty table, an unknown table and a second file.
FILE_A = "\n".join([
    "[",
    '{"type":"header","version":"1"}',
    ',{"type":"database","name":"shop"}',
    ',{"type":"table","name":"payment","database":"shop","data":',
    "[",
    '{"id":"1","order_id":"3","amount":"1.00"}',
    "]",
    "}",
    ',{"type":"table","name":"bill","database":"shop"}',
    ',{"type":"table","name":"audit_log","database":"shop","data":',
    "[",
    '{"id":"9","type":"table","name":"users"}',
    "]",
    "}",
    ',{"type":"table","name":"payment","database":"shop","data":',
    "[",
    '{"id":"2","order_id":"3","amount":"12,50"},',
    '{"id":"3","order_id":null,"method":"Caf\\u00e9"}',
    "]",
    "}",
    ',{"type":"table","name":"category","database":"shop","data":',
    "[",
    "]",
    "}",
    "]",
])
FILE_B = "\n".join([
    "[",
    '{"type":"header","version":"1"}',
    ',{"type":"table","name":"users","database":"shop","data":',
    "[",
    '{"id":"7","email":"a@example.com","active":"true","created_at":"2025-03-01 10:30:00"}',
    "]",
    "}",
    "]",
])


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_edge_cases(spark, newline):
    # With Windows line ends every split line keeps a trailing carriage return.
    text = {"a.json": FILE_A.replace("\n", newline), "b.json": FILE_B.replace("\n", newline)}
    rows = read_export_tables(_lines(spark, text)).collect()
    got = sorted((r.file_name, r.line_no, r.table_name, r.cells.get("id")) for r in rows)
    assert got == [("a.json", 17, "payment", "2"), ("a.json", 18, "payment", "3"), ("b.json", 5, "users", "7")]
    cells = {r.cells["id"]: r.cells for r in rows}
    assert cells["3"]["order_id"] is None and "amount" not in cells["3"]
    assert cells["3"]["method"] == "Café"


def test_typing_flags_bad_cells(spark):
    rows = read_export_tables(_lines(spark, {"a.json": FILE_A, "b.json": FILE_B}))
    fails = sorted(tuple(r) for r in M.export_cast_failures(rows).collect())
    assert fails == [("a.json", 17, "payment", "amount", "12,50"), ("b.json", 5, "users", "active", "true")]
    typed = M.typed_export_tables(rows)
    p = {r.id: r for r in typed["payment"].collect()}
    assert p[2].amount is None and p[2].order_id == 3 and p[3].order_id is None


@pytest.mark.parametrize("text,dtype,ok", [
    (" 3", "int", True), ("-12", "bigint", True), ("dos", "int", False), ("", "int", False),
    ("12.50", "decimal(10,2)", True), ("12,50", "decimal(10,2)", False), ("abc", "decimal(10,2)", False),
    ("12.505", "decimal(10,2)", False), ("123456789.00", "decimal(10,2)", False), ("7", "decimal(12,2)", True),
    ("1", "boolean", True), ("0", "boolean", True), ("true", "boolean", False),
    ("2025-03-01 10:30:00", "timestamp_ntz", True), ("[]", "timestamp_ntz", False), ("", "timestamp_ntz", False),
    ("2025-3-01 10:30:00", "timestamp_ntz", False), ("2025-02-30 10:30:00", "timestamp_ntz", False),
])
def test_strict_cast(spark, text, dtype, ok):
    from pyspark.sql import types as T
    from retailframes.functions.values import strict_cast
    t = T._parse_datatype_string(dtype)
    v = spark.range(1).select(strict_cast(F.lit(text), t).alias("v")).first()["v"]
    assert (v is not None) == ok


KINDS = {
    "users": {"id": "int", "active": "bool", "created_at": "ts", "updated_at": "ts"},
    "address": {"id": "int", "user_id": "int", "is_default": "bool", "created_at": "ts"},
    "category": {"id": "int", "active": "bool", "created_at": "ts"},
    "subcategory": {"id": "int", "category_id": "int", "active": "bool", "created_at": "ts"},
    "product": {"id": "int", "subcategory_id": "int", "price": 10, "stock": "int", "active": "bool",
                "created_at": "ts", "updated_at": "ts"},
    "orders": {"id": "int", "user_id": "int", "address_id": "int", "order_date": "ts", "total": 12,
               "updated_at": "ts"},
    "order_item": {"id": "int", "order_id": "int", "product_id": "int", "quantity": "int", "unit_price": 10,
                   "subtotal": 12},
    "payment": {"id": "int", "order_id": "int", "amount": 12, "paid_at": "ts", "created_at": "ts"},
    "shipment": {"id": "int", "order_id": "int", "shipped_at": "ts", "delivered_at": "ts", "created_at": "ts"},
    "bill": {"id": "int", "order_id": "int", "total": 12, "created_at": "ts"},
}


def _parses(text, kind):
    import re
    from datetime import datetime
    if kind == "int":
        return re.fullmatch(r"\s*-?[0-9]+\s*", text) is not None
    if kind == "bool":
        return text in ("1", "0")
    if kind == "ts":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
            return False
        try:
            datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            return True
        except ValueError:
            return False
    m = re.fullmatch(r"-?([0-9]+)(\.[0-9]{1,2})?", text)
    return m is not None and len(m.group(1).lstrip("0")) <= kind - 2


def test_line_numbers_survive_splitting(spark):
    src = pd.read_parquet(os.path.join(data("sf0.01"), "shop_export_lines.parquet"))
    folder = tempfile.mkdtemp(prefix="export-files-")
    for f, g in src.groupby("file_name"):
        with open(os.path.join(folder, f), "w", encoding="utf-8") as fh:
            fh.write("\n".join(g.sort_values("line_no")["line"]) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = read_export_files(spark, folder)
        assert got.rdd.getNumPartitions() > 4
        got = sorted(tuple(r) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted(zip(src["file_name"], src["line_no"].astype(int), src["line"]))
    assert got == want


def test_read_dump_gives_tables_with_positions(spark, tmp_path):
    from retailframes.sources.export import read_dump
    for name, text in {"a.json": FILE_A, "b.json": FILE_B}.items():
        (tmp_path / name).write_text(text + "\n", encoding="utf-8")
    tables = read_dump(spark, str(tmp_path))
    assert sorted((r.file_name, r.line_no, r.id, r.amount) for r in tables["payment"].collect()) == [
        ("a.json", 17, "2", "12,50"), ("a.json", 18, "3", None)]
    assert [r.email for r in tables["users"].collect()] == ["a@example.com"]
    assert tables["bill"].count() == 0 and set(tables) == set(["users", "address", "category", "subcategory",
                                                               "product", "orders", "order_item", "payment",
                                                               "shipment", "bill"])


def test_migrate_from_dump_files(spark, tmp_path):
    from retailframes.plans.migration import migrate
    dump = tmp_path / "dump"
    dump.mkdir()
    for name, text in {"a.json": FILE_A, "b.json": FILE_B}.items():
        (dump / name).write_text(text + "\n", encoding="utf-8")
    got = {r.collection: r.documents for r in migrate(spark, str(dump), str(tmp_path / "out")).collect()}
    assert got == {"users": 1}
    again = {r.collection: r.documents for r in migrate(spark, str(dump), str(tmp_path / "out")).collect()}
    assert again == got


def test_hash_column_and_collated(spark):
    import hashlib
    from retailframes.functions.text import collated
    from retailframes.functions.values import hash_column
    # Made-up passwords for the test.
    df = spark.createDataFrame([("clave ",), (None,)], "password string")
    got = [r.password for r in hash_column(df, "password").collect()]
    assert got == [hashlib.sha256("clave ".encode()).hexdigest(), None]
    row = spark.range(1).select((collated(F.lit("Vértice  ")) == F.lit("VERTICE")).alias("eq"),
                                (collated(F.lit(" a")) == F.lit("a")).alias("lead")).first()
    assert row.eq is True and row.lead is False


@pytest.mark.parametrize("bucket", [1, 3, 64])
def test_split_with_records_spanning_many_buckets(spark, monkeypatch, bucket):
    import retailframes.sources.export as X
    monkeypatch.setattr(X, "BUCKET", bucket)
    lines = M.read_lines(spark, data("odd"))
    got = _rows(read_export_tables(lines))
    want = sorted((f, n, t, tuple(sorted(c.items()))) for f, n, t, c in brute.export_rows(lines.toPandas()))
    assert got == want


# Made-up exports of one content in several layouts, with brackets, quotes and commas inside texts.
RECORDS = [
    {"type": "header", "version": "1", "tables": ["users", {"name": "bill"}]},
    {"type": "database", "name": "shop"},
    {"type": "table", "name": "bill", "data": [{"id": "1"}]},
    {"type": "table", "name": "users", "meta": {"rows": [{"id": "no row"}]}, "data": [
        {"id": "7", "name": 'a "quoted", {odd} [text]\\', "email": None}, {"id": "8", "name": "Ñandú\n", "email": ""}, {}]},
    {"name": "category", "data": [{"id": "3"}, {"id": "4"}], "type": "table"},
    {"type": "table", "name": "bill"},
    {"type": "table", "name": "payment", "data": []},
    {"type": "table", "name": "audit_log", "data": [{"id": "5"}]},
]


def _layouts():
    import json
    dump = lambda x, **k: json.dumps(x, ensure_ascii=False, **k)
    rows = lambda r: ",\n".join(map(dump, r["data"]))
    table = lambda r: dump({k: v for k, v in r.items() if k != "data"})[:-1] + ', "data":\n[\n' + rows(r) + "\n]\n}"
    return {
        "one line": json.dumps(RECORDS),
        "indented": dump(RECORDS, indent=2),
        "a line for every token": dump(RECORDS, indent=0).replace('": ', '"\n:\n'),
        "commas at line ends": "[\n" + ",\n".join(map(dump, RECORDS)) + "\n]",
        "commas at line starts": "[\n" + "\n,".join(map(dump, RECORDS)) + "\n]",
        "rows on lines": "[" + ",\n".join(table(r) if "data" in r else dump(r) for r in RECORDS) + "]",
        "empty": "[]",
    }


@pytest.mark.parametrize("bucket, keep", [(2, True), (7, False), (1 << 16, True)])
def test_any_layout_reads_as_json(spark, monkeypatch, bucket, keep):
    import retailframes.sources.export as X
    monkeypatch.setattr(X, "BUCKET", bucket)
    got = sorted(((r.file_name, r.table_name, r.row_no, r.cells) for r in
                  X.parse_exports(_lines(spark, _layouts()), keep).collect()), key=str)
    want = [(layout, r["name"], i + 1, row) for layout in _layouts() if layout != "empty" for r in RECORDS
            if r["name" if "name" in r else "type"] in ("users", "category") for i, row in enumerate(r["data"])]
    assert got == sorted(want, key=str)


def test_casts_ignore_the_session_time_zone(spark):
    from pyspark.sql import types as T
    from retailframes.functions.values import render, strict_cast
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        skipped = "2025-03-30 02:30:00"  # an hour that this zone leaves out
        df = spark.createDataFrame([(skipped,), (skipped + "\n",)], "t string")
        typed = df.select(strict_cast("t", T.TimestampNTZType()).alias("t"))
        assert [r.t for r in typed.select(render(F.col("t"), T.TimestampNTZType()).alias("t")).collect()] == [skipped, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("text, kind", [("3\n", "int"), ("12.50\n", "decimal(10,2)"), ("1\n", "boolean")])
def test_a_final_line_break_is_no_number(spark, text, kind):
    from pyspark.sql import types as T
    from retailframes.functions.values import strict_cast, strict_cast_sql
    dtype = T._parse_datatype_string(kind)
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(strict_cast(F.col("t"), dtype), F.expr(strict_cast_sql("t", dtype))).first() == (None, None)
