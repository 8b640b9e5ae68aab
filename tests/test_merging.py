"""Merging shop exports, compared with the same rules in plain Python over the parsed files."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from retailframes import schema as S
from retailframes.functions.text import fold_literal
from retailframes.operators.scripts import Delete, Insert, Update, run_script
from retailframes.plans import merging

from .conftest import data


def plain_rows(lines):
    """(file, table, row number, cells) of the tables that count."""
    for name, part in lines.groupby("file_name"):
        last = {r["name"]: r.get("data") or [] for r in json.loads("\n".join(part.sort_values("line_no")["line"]))
                if r["type"] == "table" and r["name"] in S.TABLES}
        for table, rows in last.items():
            for i, cells in enumerate(rows):
                yield name, table, i + 1, cells


def plain_merge(rows):
    entities = {}
    for file, table, n, cells in sorted(rows, key=lambda r: r[:3]):
        if cells.get("id") is not None:
            entities[table, file.split("/")[0], cells["id"]] = ((file, n), cells)
    records, of = defaultdict(dict), {}
    for level in (set(S.TABLES) - {"subcategory"}, {"subcategory"}):
        for (table, shop, old), (place, cells) in sorted(entities.items(), key=lambda e: e[1][0]):
            if table not in level:
                continue
            text = cells.get("email") if table == "users" else cells.get("name")
            above = of.get(("category", shop, cells.get("category_id")))
            key = place
            if table in ("users", "category") and text is not None:
                key = fold_literal(text)
            elif table == "subcategory" and text is not None and above:
                key = (above, fold_literal(text))
            of[table, shop, old] = records[table].setdefault(key, place)
    ids = {(t, place): i + 1 for t, found in records.items() for i, place in enumerate(sorted(found.values()))}
    new = {e: ids[e[0], place] for e, place in of.items()}
    refs = lambda table, shop, cells: {fk.column: new.get((fk.parent, shop, cells.get(fk.column)))
                                       for fk in S.table(table).foreign_keys}
    return {e: (new[e], refs(e[0], e[1], cells)) for e, (_, cells) in entities.items()}, ids


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_duplicate_ids(spark, store):
    rows = list(plain_rows(merging.read_group_lines(spark, data(store)).toPandas()))
    copies, files = Counter(), defaultdict(set)
    for file, table, _, cells in rows:
        copies[table, cells.get("id")] += 1
        files[table, cells.get("id")].add(file)
    want = sorted((f, t, n, c["id"], copies[t, c["id"]], len(files[t, c["id"]])) for f, t, n, c in rows
                  if c.get("id") is not None and copies[t, c["id"]] > 1)
    assert want and sorted(map(tuple, merging.export_duplicate_ids_job(spark, data(store)).collect())) == want


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_merge(spark, tmp_path, store):
    want, ids = plain_merge(plain_rows(merging.read_group_lines(spark, data(store)).toPandas()))
    got = {(r.table_name, r.shop, r.old_id): (r.new_id, r.refs)
           for r in merging.merge_shop_exports(spark, data(store), str(tmp_path)).collect()}
    assert got == want
    sizes = Counter(table for table, _ in ids)
    for t in S.TABLES.values():
        stored = spark.read.parquet(str(tmp_path / t.stored))
        assert sorted(r.id for r in stored.select("id").collect()) == list(range(1, sizes[t.name] + 1))
        assert [(f.name, f.dataType) for f in stored.schema][:len(t.columns)] == [(c.name, c.dtype) for c in t.columns]
    assert all(len(r.password) == 64 for r in spark.read.parquet(str(tmp_path / "shop_users")).select("password").collect())


def test_rows_that_equal_nothing_stay_spread_over_tasks(spark):
    # Made-up order lines: only accounts, categories and subcategories can become one record.
    lines = spark.range(0, 4000, 1, 8).select(
        F.lit("order_item").alias("table_name"), F.lit("shop").alias("shop"), F.col("id").cast("string").alias("old_id"),
        F.create_map(F.lit("id"), F.col("id").cast("string")).alias("cells"),
        F.struct(F.lit("shop/a.json").alias("file_name"), F.col("id").alias("row_no")).alias("place")).checkpoint()
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tasks = merging.merged_entities(lines).where("record = place").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["count"] for r in tasks) == 4000 and max(r["count"] for r in tasks) <= 1000


def test_greek_accents_fold():
    assert fold_literal("Άλφα ") == fold_literal("αλφα")


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_row_changes(spark, store):
    records = defaultdict(list)
    for file, table, n, cells in sorted(plain_rows(merging.read_group_lines(spark, data(store)).toPandas()), key=lambda r: r[:3]):
        if cells.get("id") is not None:
            records[file.split("/")[0], table, cells["id"]].append((file, n, cells))
    want = sorted(((file, table, n, i, c, old.get(c), new.get(c)) for (_, table, i), found in records.items()
                   for (_, _, old), (file, n, new) in zip(found, found[1:])
                   for c in old.keys() | new.keys() if old.get(c) != new.get(c)), key=repr)
    assert want and sorted(map(tuple, merging.export_row_changes_job(spark, data(store)).collect()), key=repr) == want


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_document_script(spark, tmp_path, store):
    rows = sorted((r for r in plain_rows(merging.read_group_lines(spark, data(store)).toPandas()) if r[1] == "product"),
                  key=lambda r: r[:3])
    fields = S.table("product").column_names
    docs = [{"position": i, **{f: cells.get(f) for f in fields}} for i, (*_, cells) in enumerate(rows, 1)]
    kestrel = [d for d in docs if d["brand"] == "Kestrel"]
    for d in kestrel:
        d["active"] = "0"
    for d in kestrel[:1]:
        d.update(price="549000.00", active="1")
    gone = [d["position"] for d in kestrel if d["active"] == "0"][:1]
    want = [tuple(d.values()) for d in docs if d["position"] not in gone and d["stock"] != "0"]
    got = merging.run_document_script(spark, data(store), str(tmp_path))
    assert kestrel and got.columns == ["position", *fields] and sorted(map(tuple, got.collect())) == want


def test_scripts_see_earlier_commands_and_keep_positions(spark):
    new = spark.createDataFrame([(2, "b", None), (1, "a", "x"), (3, "a", "x")], "n int, id string, kind string")
    add = Insert(new, ["n"], ["id", "kind"])
    docs = run_script([Delete({"id": "a"}), add, Delete({"id": "a"}, first=True), Update({"kind": "none"}, {"id": "c"}, first=True),
                       Delete({"kind": "x"}), add, Update({"id": "a"}, {"kind": "y"}, first=True)])
    assert sorted(map(tuple, docs.collect())) == [(2, "b", None), (4, "a", "y"), (5, "b", None), (6, "a", "x")]
