"""Jobs over the raw multi-table JSON export of another shop.

The export arrives as text lines (``shop_export_lines``: file_name, line_no,
line).  These jobs split it into table rows, type the text cells, nest the rows
into document collections with their leaves kept as exported text, check the
references before a load, give exported accounts new store ids, and load the
rows into the typed store tables batch by batch.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.values import sha256_hex
from ..operators import constraints as C
from ..operators.crud import insert_documents
from ..operators.nesting import embed_lookup, embed_many, embed_one
from ..operators.typing import FAILURE_SCHEMA, cast_failures, document_failures, typed_documents, typed_rows
from ..operators.writes import apply_defaults, assign_ids, with_generated
from ..session import job_folder, run_concurrently, run_folder
from .documents import COLLECTION_SCHEMAS, publish_collections
from ..sources.collections import path_exists
from ..sources.export import LINES_SCHEMA, read_export_files, read_export_tables
from ..store import load_store, read_table

POSITION = ["file_name", "line_no"]
LOAD_TIME = datetime(2026, 1, 1)


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """The export's text lines kept as a table under ``root``."""
    return spark.read.schema(LINES_SCHEMA).parquet(os.path.join(root, "shop_export_lines.parquet"))


def text_rows(rows: DataFrame, table: str) -> DataFrame:
    """Exported rows of one table as text columns (missing cells null), with their position."""
    t = S.table(table)
    return (rows.where(F.col("table_name") == table)
                .select(*POSITION, *[F.col("cells")[c].alias(c) for c in t.column_names]))


def export_user_documents(rows: DataFrame) -> DataFrame:
    """Every exported users row with its exported addresses (without user_id), in export order."""
    users, addr = text_rows(rows, "users"), text_rows(rows, "address")
    fields = [c for c in S.table("address").column_names if c != "user_id"]
    doc = embed_many(users, addr, "id", "user_id", "addresses", order_by=POSITION, fields=fields)
    return doc.select(*S.table("users").column_names, "addresses")


def export_order_documents(rows: DataFrame) -> DataFrame:
    """Every exported orders row nested like an order snapshot, leaves as exported text.

    Ids match as exact text and null matches nothing; of repeated children the
    last in export order wins.
    """
    o = text_rows(rows, "orders")
    doc = embed_lookup(o, text_rows(rows, "address"), "address_id", "id", "shipping_address",
                       order_by=POSITION, fields=S.table("address").column_names)
    items = text_rows(rows, "order_item")
    doc = embed_many(doc, items, "id", "order_id", "items", order_by=POSITION,
                     fields=["id", "product_id", "quantity", "unit_price"])
    for name in ("payment", "bill", "shipment"):
        doc = embed_one(doc, text_rows(rows, name), "id", "order_id", name, order_by=POSITION,
                        fields=S.table(name).column_names)
    order_cols = [c for c in S.table("orders").column_names if c != "address_id"]
    return doc.select(*order_cols, "shipping_address", "items", "payment", "bill", "shipment")


def export_category_documents(rows: DataFrame) -> DataFrame:
    cats, subs = text_rows(rows, "category"), text_rows(rows, "subcategory")
    fields = [c for c in S.table("subcategory").column_names if c != "category_id"]
    doc = embed_many(cats, subs, "id", "category_id", "subcategories", order_by=POSITION, fields=fields)
    return doc.select(*S.table("category").column_names, "subcategories")


def export_product_documents(rows: DataFrame) -> DataFrame:
    return text_rows(rows, "product").drop(*POSITION)


def export_collections(rows: DataFrame) -> dict[str, DataFrame]:
    return {
        "categories": export_category_documents(rows),
        "users": export_user_documents(rows),
        "orders": export_order_documents(rows),
        "products": export_product_documents(rows),
    }


def typed_export_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """Each store table's exported rows cast to the store types; failed cells are null."""
    return {t.name: typed_rows(rows.where(F.col("table_name") == t.name), t) for t in S.TABLES.values()}


def export_cast_failures(rows: DataFrame) -> DataFrame:
    """Every non-null exported cell of a declared column that does not parse as its store type."""
    return C.union_all(cast_failures(rows.where(F.col("table_name") == t.name), t) for t in S.TABLES.values())


def export_foreign_references(rows: DataFrame, store: Mapping[str, DataFrame]) -> DataFrame:
    """Exported references that match neither an exported parent id (exact text) nor a store id.

    Every reference of every table meets the union of parent keys in one
    anti-join keyed on (parent table, id text).
    """
    parents = sorted({fk.parent for t in S.TABLES.values() for fk in t.foreign_keys})
    keys = []
    for p in parents:
        keys.append(rows.where(F.col("table_name") == p)
                    .select(F.lit(p).alias("_parent"), F.col("cells")["id"].alias("_ref")))
        if p in store:
            keys.append(store[p].select(F.lit(p).alias("_parent"), F.col("id").cast("string").alias("_ref")))
    refs = []
    for t in S.TABLES.values():
        for fk in t.foreign_keys:
            refs.append(rows.where(F.col("table_name") == t.name)
                        .select(*POSITION, "table_name", F.lit(fk.column).alias("column_name"),
                                F.lit(fk.parent).alias("_parent"), F.col("cells")[fk.column].alias("ref")))
    refs = C.union_all(refs).where(F.col("ref").isNotNull())
    parent_keys = C.union_all(keys).where(F.col("_ref").isNotNull())
    return (refs.join(parent_keys, (refs._parent == parent_keys._parent) & (refs.ref == parent_keys._ref),
                      "left_anti")
                .select(*POSITION, "table_name", "column_name", "ref"))


def assign_export_user_ids(rows: DataFrame, users: DataFrame) -> DataFrame:
    """New consecutive ids for exported users, after the highest store id, in export order."""
    m = users.agg(F.max("id").alias("m")).first()["m"] or 0
    new = rows.where(F.col("table_name") == "users").select(*POSITION, F.col("cells")["id"].alias("old_id"))
    return assign_ids(new, POSITION, start=m + 1).select(*POSITION, "old_id", "new_id")


def insert_export_products(rows: DataFrame, products: DataFrame) -> DataFrame:
    """The product collection with the exported products appended, unchecked (failed cells null)."""
    t = S.table("product")
    new = typed_rows(rows.where(F.col("table_name") == "product"), t).drop(*POSITION)
    return insert_documents(products, new).select(*t.column_names)


def hash_exported_passwords(rows: DataFrame) -> DataFrame:
    """Exported table rows with the password cells of accounts replaced by their digests."""
    secret = lambda cell: (F.col("table_name") == "users") & (cell == "password")
    return rows.withColumn("cells", F.transform_values(
        "cells", lambda cell, value: F.when(secret(cell), F.sha2(value, 256)).otherwise(value)))


def export_batches(rows: DataFrame, now: datetime = LOAD_TIME,
                   tables: Sequence[str] = S.LOAD_ORDER, hashed: bool = False) -> dict[str, DataFrame]:
    """Each table's exported rows as a typed insert batch, with their position.

    Omitted fields take the store defaults (an explicit null stays null),
    passwords are hashed and ``subtotal`` is computed, so nothing unhashed or
    ungenerated is ever written.  ``hashed`` rows went through ``hash_exported_passwords``.
    """
    out = {}
    for name in tables:
        t = S.table(name)
        typed = typed_rows(rows.where(F.col("table_name") == name), t, keep_cells=True)
        batch = apply_defaults(typed, t, now, present=F.col("cells")).drop("cells")
        if name == "users" and not hashed:
            batch = batch.withColumn("password", sha256_hex("password"))
        out[name] = with_generated(batch, t)
    return out


def batch_findings(rows: DataFrame, batches: Mapping[str, DataFrame], store: Mapping[str, DataFrame],
                   tables: Sequence[str] | None = None) -> DataFrame:
    """Everything that can reject a batch, as (table_name, rule, column_name, row_id, file_name, line_no, needs).

    ``needs`` is null for a violation that rejects the batch outright, or the
    parent table whose batch must be accepted for a reference to resolve (the
    reference matches no stored row, only a row of that parent's batch).
    """
    findings = []
    for name, batch in batches.items():
        if tables is not None and name not in tables:
            continue
        t = S.table(name)
        findings.append(cast_failures(rows.where(F.col("table_name") == name), t).select(
            F.lit(t.stored).alias("table_name"), F.lit("type").alias("rule"), "column_name",
            F.lit(None).cast("bigint").alias("row_id"), *POSITION, F.lit(None).cast("string").alias("needs")))
        # Every rule carries the rows' positions along, so repeated ids cost nothing extra.
        rules = [v for v in [C.row_violations(batch, t, keep=POSITION)] if v is not None]
        keyed = C.keyed_rows([(batch, t)], POSITION)
        if keyed is not None:
            rules.append(C.duplicate_keys(keyed, POSITION))
            stored = C.keyed_rows([(store[name], t)]) if name in store else None
            if stored is not None:
                rules.append(keyed.join(stored.drop("row_id"), ["table_name", "column_name", "_key"], "left_semi")
                              .select("table_name", F.lit("unique").alias("rule"), "column_name", "row_id", *POSITION))
        for fk in t.foreign_keys:
            refs = batch.where(F.col(fk.column).isNotNull()).select(
                F.lit(t.stored).alias("table_name"), F.lit(fk.column).alias("column_name"),
                F.col("id").alias("row_id"), F.col(fk.column).alias("_ref"), *POSITION)
            unresolved = refs.join(store[fk.parent].select(F.col("id").alias("_ref")), "_ref", "left_anti") \
                if fk.parent in store else refs
            if fk.parent not in batches:
                findings.append(unresolved.select("table_name", F.lit("foreign_key").alias("rule"), "column_name",
                                                  "row_id", *POSITION, F.lit(None).cast("string").alias("needs")))
                continue
            in_batch = batches[fk.parent].select(F.col("id").alias("_ref"), F.lit(fk.parent).alias("needs"))
            findings.append(unresolved.join(in_batch.dropDuplicates(["_ref"]), "_ref", "left")
                            .select("table_name", F.lit("foreign_key").alias("rule"), "column_name", "row_id",
                                    *POSITION, "needs")
                            .where(F.col("needs").isNotNull()))
            findings.append(unresolved.join(in_batch, "_ref", "left_anti")
                            .select("table_name", F.lit("foreign_key").alias("rule"), "column_name", "row_id",
                                    *POSITION, F.lit(None).cast("string").alias("needs")))
        if rules:
            findings.append(C.union_all(rules).withColumn("needs", F.lit(None).cast("string")))
    return C.union_all(findings)


def with_loaded(spark: SparkSession, store: Mapping[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """``store`` together with the rows that earlier loads appended under ``out``."""
    tables = dict(store)
    for name, df in store.items():
        path = os.path.join(out, "tables", S.table(name).stored)
        if path_exists(spark, path):
            tables[name] = df.unionByName(spark.read.schema(df.schema).parquet(path))
    return tables


def load_batches(spark: SparkSession, rows: DataFrame, store: Mapping[str, DataFrame], out: str,
                 now: datetime = LOAD_TIME, hashed: bool = False) -> DataFrame:
    """Load each table's exported rows as one batch, parents first; append only clean batches.

    A batch is rejected when any row has a failed cast, breaks a not-null,
    unique, check, enum or length rule, repeats a key of the stored table, or
    refers to a row found neither in the store nor in a batch accepted earlier
    in this load.  Each batch's findings come from its own job (run side by
    side); acceptance is then decided in load order over a per-table summary,
    which gives the same answer as loading the tables one after another.  Accepted batches are appended under
    ``out/tables``; rejected ones go with their findings to ``out/quarantine``.
    """
    if not hashed:
        rows = hash_exported_passwords(rows)
    offered = {r["table_name"]: r["n"] for r in
               rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    present = [n for n in S.LOAD_ORDER if offered.get(n, 0)]
    # Each batch is materialised once in the checkpoint folder: every finding
    # and the final write then start from it instead of re-typing the export.
    batches = {n: b.checkpoint(eager=True) for n, b in export_batches(rows, now, present, hashed=True).items()}

    def examine(name: str):
        found = batch_findings(rows, batches, store, [name]).checkpoint(eager=True)
        return found, found.groupBy("table_name", "needs").count().collect()

    # Each batch is examined by its own job; the jobs run side by side.
    examined = run_concurrently([lambda n=n: examine(n) for n in present])
    findings = C.union_all(f for f, _ in examined) if examined else None
    summary = [r for _, rows_ in examined for r in rows_]
    blocked = {r["table_name"] for r in summary if r["needs"] is None}
    needs: dict[str, set[str]] = {}
    for r in summary:
        if r["needs"] is not None:
            needs.setdefault(r["table_name"], set()).add(r["needs"])
    accepted: dict[str, bool] = {}
    results = []
    for name in S.LOAD_ORDER:
        t = S.table(name)
        n = offered.get(name, 0)
        # An absent or empty batch breaks no rule, so it counts as accepted (and writes nothing).
        ok = t.stored not in blocked and all(accepted.get(p, False) for p in needs.get(t.stored, ()))
        accepted[name] = ok
        if ok and n:
            cols = t.column_names + [g.name for g in t.generated]
            batches[name].select(*cols).write.mode("append").parquet(os.path.join(out, "tables", t.stored))
        results.append((t.stored, n, ok, n if ok else 0))
    rejected = [S.table(n).stored for n in S.LOAD_ORDER if offered.get(n, 0) and not accepted[n]]
    if rejected and findings is not None:
        # Rejected batches are kept as exported (raw cells), next to every finding that
        # rejects them: outright violations, and references into a parent batch that
        # was itself rejected.
        stored_name = F.concat(F.lit(S.STORED_PREFIX), F.col("table_name"))
        (rows.where(stored_name.isin(rejected)).withColumn("table_name", stored_name)
             .write.mode("append").partitionBy("table_name").parquet(os.path.join(out, "quarantine", "rows")))
        refused_parents = [n for n in S.LOAD_ORDER if not accepted[n]]
        (findings.where(F.col("table_name").isin(rejected)
                        & (F.col("needs").isNull() | F.col("needs").isin(refused_parents)))
                 .write.mode("append").partitionBy("table_name")
                 .parquet(os.path.join(out, "quarantine", "findings")))
    return spark.createDataFrame(results, "table_name string, offered bigint, accepted boolean, written bigint")


# ------------------------------------------------------------------- jobs

def read_export_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return read_export_tables(read_lines(spark, root))


def parsed_export(spark: SparkSession, root: str) -> DataFrame:
    """The export under ``root`` split into table rows once, checkpointed for jobs that read it repeatedly."""
    return read_export_tables(read_lines(spark, root)).checkpoint(eager=True)


def type_export_cells(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """List every exported cell that fails its store type, and write the typed tables (failed cells null)."""
    out = out or run_folder(spark, "type_export_cells")
    rows = parsed_export(spark, root)
    run_concurrently([lambda n=n, d=d: d.write.mode("errorifexists").parquet(os.path.join(out, S.table(n).stored))
                      for n, d in typed_export_tables(rows).items()])
    return export_cast_failures(rows).select(*FAILURE_SCHEMA.names)


def export_user_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return export_user_documents(parsed_export(spark, root))


def export_order_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return export_order_documents(parsed_export(spark, root))


def type_order_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The exported order documents with typed leaves; leaves that fail are null and listed under ``out``."""
    out = out or run_folder(spark, "type_order_documents")
    docs = export_order_documents_job(spark, root).checkpoint(eager=True)
    document_failures(docs, COLLECTION_SCHEMAS["orders"]).write.mode("errorifexists").parquet(os.path.join(out, "failures"))
    return typed_documents(docs, COLLECTION_SCHEMAS["orders"])


def migrate_export_to_collections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Turn the raw export under ``root`` into the four collections, publish each non-empty one, count documents."""
    out = out or job_folder(spark, "migrate_export_to_collections")
    return publish_export(spark, parsed_export(spark, root), out)


def migrate(spark: SparkSession, dump: str | Sequence[str], out: str) -> DataFrame:
    """Migrate export files (a folder, a file or a list) to the four collections under ``out``.

    Each collection is stored as a new Parquet version and written as JSON
    Lines with nulls kept; an empty collection keeps its earlier output.
    Returns (collection, documents) for the collections with documents.
    """
    rows = read_export_tables(read_export_files(spark, dump)).checkpoint(eager=True)
    return publish_export(spark, rows, out)


def publish_export(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Publish the collections nested from parsed export rows; see ``migrate``."""
    return publish_collections(spark, export_collections(rows), out)


def export_foreign_references_job(spark: SparkSession, root: str) -> DataFrame:
    rows = parsed_export(spark, root)
    parents = sorted({fk.parent for t in S.TABLES.values() for fk in t.foreign_keys})
    return export_foreign_references(rows, load_store(spark, root, parents))


def assign_export_user_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return assign_export_user_ids(read_export_tables(read_lines(spark, root)), read_table(spark, root, "users"))


def insert_export_products_job(spark: SparkSession, root: str) -> DataFrame:
    return insert_export_products(read_export_tables(read_lines(spark, root)), read_table(spark, root, "product"))


def load_export_into_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the export under ``root`` into the store under ``root``, writing appends to ``out``.

    Rows that earlier loads left in ``out`` belong to the store, so the same
    batch is not accepted twice.  Without ``out``, the appends go to a fresh folder.
    """
    out = out or run_folder(spark, "load_export_into_store")
    # Passwords are hashed before the rows are first kept anywhere.
    rows = hash_exported_passwords(read_export_tables(read_lines(spark, root), keep=False)).checkpoint(eager=True)
    return load_batches(spark, rows, with_loaded(spark, load_store(spark, root), out), out, hashed=True)

