"""Merging the exports of several shops into one store.

Each shop of a group numbers its rows on its own and exports them quarter by
quarter, so an id can stand for several versions of a row, and for other rows in
another shop.  These jobs list the ids that repeat, and bring all shops together
under new ids with every reference rewritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .. import schema as S
from ..functions.text import fold, sql_string
from ..functions.values import strict_cast_sql
from ..operators.scripts import Delete, Insert, Update, run_script
from ..operators.writes import assign_ids, with_generated
from ..session import run_concurrently, run_folder
from ..sources.collections import read_collection, replace_collection
from ..sources.export import LINES_SCHEMA, parse_exports
from .migration import hash_exported_passwords

PLACE = ["file_name", "row_no"]
ENTITY = ["table_name", "shop", "old_id"]


def read_group_lines(spark: SparkSession, root: str) -> DataFrame:
    """The text lines of all shops' exports kept as a table under ``root``."""
    return spark.read.schema(LINES_SCHEMA).parquet(os.path.join(root, "shop_group_export_lines.parquet"))


def duplicate_ids(rows: DataFrame) -> DataFrame:
    """Every exported row whose id, as exact text, another row of its table has too, in any file.

    ``copies`` counts the rows with that id and ``files`` the files that hold
    them.  Rows without an id match nothing.
    """
    ids = rows.select(*PLACE, "table_name", F.col("cells")["id"].alias("id")).where("id IS NOT NULL")
    held = (ids.groupBy("table_name", "id", "file_name").agg(F.count("*").alias("n"))
            .groupBy("table_name", "id").agg(F.sum("n").alias("copies"), F.count("*").alias("files")).where("copies > 1"))
    return ids.join(held, ["table_name", "id"]).select("file_name", "table_name", "row_no", "id", "copies", "files")


def row_changes(rows: DataFrame) -> DataFrame:
    """What differs whenever a shop exports a row again: one row per changed column, with its old and new text.

    Rows of one shop, table and id are versions of one record in the order of
    files and rows; each is compared exactly with the one before.  A missing
    cell counts as null.  Rows without an id are left out.
    """
    versions = rows.select(*PLACE, "table_name", "cells", F.substring_index("file_name", "/", 1).alias("shop"),
                           F.col("cells")["id"].alias("id")).where("id IS NOT NULL")
    before = F.lag("cells").over(Window.partitionBy("shop", "table_name", "id").orderBy(*PLACE))
    columns = F.array_union(F.map_keys("before"), F.map_keys("cells"))
    changes = F.filter(F.transform(columns, lambda c: F.struct(
        c.alias("column_name"), F.col("before")[c].alias("old_value"), F.col("cells")[c].alias("new_value"))),
        lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return (versions.withColumn("before", before).where("before IS NOT NULL")
            .select("file_name", "table_name", "row_no", "id", F.explode(changes).alias("c"))
            .select("file_name", "table_name", "row_no", "id", "c.*"))


def shop_entities(rows: DataFrame) -> DataFrame:
    """One row per shop, table and id: the last that the shop exported, with its ``place``."""
    place = F.struct(*PLACE)
    return (rows.withColumns({"shop": F.substring_index("file_name", "/", 1), "old_id": F.col("cells")["id"]})
            .where("old_id IS NOT NULL").groupBy(*ENTITY)
            .agg(F.max_by("cells", place).alias("cells"), F.max(place).alias("place")))


def merged_entities(entities: DataFrame) -> DataFrame:
    """``entities`` with the ``record`` that each becomes part of, named by the place of the record's first row.

    Accounts are one record if their emails are equal, categories if their names
    are, and subcategories if their names are and their categories have become
    one, all in the store's comparison of text.  Missing text equals nothing.
    """
    def joined(df: DataFrame) -> DataFrame:
        # Rows that equal nothing stay out of the join, where their null key would bring them all into one task.
        alone = df.where("same IS NULL").withColumn("record", F.col("place"))
        named = df.where("same IS NOT NULL")
        first = named.groupBy("table_name", "same").agg(F.min("place").alias("record"))
        return named.join(first, ["table_name", "same"]).unionByName(alone).drop("same")

    name, table = fold(F.col("cells")["name"]), F.col("table_name")
    top = joined(entities.where(table != "subcategory").withColumn(
        "same", F.when(table == "users", fold(F.col("cells")["email"])).when(table == "category", name)))
    categories = top.where(table == "category").select(
        "shop", F.col("old_id").alias("category"), F.to_json("record").alias("category_record"))
    below = (entities.where(table == "subcategory").withColumn("category", F.col("cells")["category_id"])
             .join(categories, ["shop", "category"], "left")
             .withColumn("same", F.concat("category_record", name)).drop("category", "category_record"))
    return top.unionByName(joined(below))


def with_new_ids(merged: DataFrame) -> DataFrame:
    """``merged`` entities with ``new_id``: per table 1, 2, 3... in the order of the records' first rows."""
    records = merged.where("record = place").select("table_name", "record.*")
    numbered = assign_ids(records, ["table_name", *PLACE], name="number")
    first = numbered.groupBy("table_name").agg(F.min("number").alias("first"))
    ids = (numbered.join(F.broadcast(first), "table_name")  # one row per table
           .select("table_name", F.struct(*PLACE).alias("record"), (F.col("number") - F.col("first") + 1).alias("new_id")))
    return merged.join(ids, ["table_name", "record"])


def rewritten_references(entities: DataFrame) -> DataFrame:
    """(table_name, shop, old_id, refs): each reference column with the new id of what it names in the same shop."""
    named = [F.when(F.col("table_name") == t.name, F.struct(
        F.lit(fk.column).alias("column"), F.lit(fk.parent).alias("parent"), F.col("cells")[fk.column].alias("ref")))
        for t in S.TABLES.values() for fk in t.foreign_keys]
    asked = entities.select(*ENTITY, F.explode_outer(F.array_compact(F.array(*named))).alias("r")).select(*ENTITY, "r.*")
    parents = entities.select(F.col("table_name").alias("parent"), "shop", F.col("old_id").alias("ref"), "new_id")
    found = F.when(F.col("column").isNotNull(), F.struct("column", "new_id"))
    return (asked.join(parents, ["parent", "shop", "ref"], "left").groupBy(*ENTITY)
            .agg(F.map_from_entries(F.collect_list(found)).alias("refs")))


def merged_table(entities: DataFrame, t: S.Table) -> DataFrame:
    """The records of one table as typed rows with their new ids and references; cells that fail are null."""
    references = {fk.column for fk in t.foreign_keys}

    def value(c: S.Col) -> str:
        if c.name == "id":
            return "new_id AS id"
        if c.name in references:
            return f"refs[{sql_string(c.name)}] AS `{c.name}`"
        return f"{strict_cast_sql(f'cells[{sql_string(c.name)}]', c.dtype)} AS `{c.name}`"

    rows = entities.where((F.col("table_name") == t.name) & (F.col("record") == F.col("place")))
    return with_generated(rows.selectExpr(*[value(c) for c in t.columns]), t)


def merge_shops(rows: DataFrame, out: str) -> DataFrame:
    """Merge parsed export ``rows`` of several shops, write the ten tables under ``out``, and return the map of ids.

    A shop is the first folder of its file names.  Passwords are hashed before
    anything is written.  The result has one row per entity of a shop:
    (table_name, shop, old_id, new_id, refs).
    """
    entities = with_new_ids(merged_entities(shop_entities(hash_exported_passwords(rows)).checkpoint(eager=True)))
    entities = entities.checkpoint(eager=True)
    entities = entities.join(rewritten_references(entities), ENTITY).checkpoint(eager=True)
    run_concurrently([lambda t=t: merged_table(entities, t).write.parquet(os.path.join(out, t.stored))
                      for t in S.TABLES.values()])
    return entities.select(*ENTITY, "new_id", "refs")


# ------------------------------------------------------------------- jobs

def export_duplicate_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_ids(parse_exports(read_group_lines(spark, root)).select(
        *PLACE, "table_name", F.map_filter("cells", lambda k, v: k == "id").alias("cells")).checkpoint(eager=True))


def merge_shop_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the exports of all shops under ``root`` into one store written to ``out``; see ``merge_shops``."""
    out = out or run_folder(spark, "merge_shop_exports")
    return merge_shops(parse_exports(read_group_lines(spark, root), keep=False), out)


def export_row_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return row_changes(parse_exports(read_group_lines(spark, root), keep=False))


def product_script(rows: DataFrame, brand: str = "Kestrel", price: str = "549000.00") -> list[Insert | Update | Delete]:
    """Take in all exported products, close ``brand`` but for its first product at a new price, drop what is sold out."""
    fields = S.table("product").column_names
    products = rows.where("table_name = 'product'").select(*PLACE, *[F.col("cells")[c].alias(c) for c in fields])
    return [Insert(products, PLACE, fields),
            Update({"brand": brand}, {"active": "0"}),
            Update({"brand": brand}, {"price": price, "active": "1"}, first=True),
            Delete({"brand": brand, "active": "0"}, first=True),
            Delete({"stock": "0"})]


def run_document_script(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run ``product_script`` on an empty collection and store the result under ``out`` in order of insertion."""
    out = out or run_folder(spark, "run_document_script")
    docs = run_script(product_script(parse_exports(read_group_lines(spark, root), keep=False)))
    replace_collection(docs.repartitionByRange("position").sortWithinPartitions("position"), out, "products", keep_empty=True)
    return read_collection(spark, out, "products", docs.schema)
