"""Keeping a stored integrity audit up to date without auditing the whole store again.

A change to some rows can only touch the violations of those rows, of rows that
share a unique key with them before or after, and of rows that refer to them.
Only these are looked at again.  The audit is kept as appended changes, so
violations that stay are left in place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..operators import constraints as C
from ..sources.collections import path_exists
from .integrity import audited_store

VIOLATION = C.VIOLATION_SCHEMA.names
CHANGE_SCHEMA = T.StructType([*C.VIOLATION_SCHEMA.fields, T.StructField("change", T.StringType()),
                              T.StructField("_run", T.IntegerType())])


def changed_rows(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_id) of all rows that only one of two stores has, or that differ in any column."""
    def contents(store: Mapping[str, DataFrame], n: int) -> DataFrame:
        return C.union_all(df.select(F.lit(S.table(name).stored).alias("table_name"), F.col("id").alias("row_id"),
                                     F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns]).alias("content"),
                                     F.lit(n).alias("n")) for name, df in store.items())

    return (contents(before, -1).union(contents(after, 1)).groupBy("table_name", "row_id", "content").agg(F.sum("n").alias("n"))
            .where("n != 0").select("table_name", "row_id").distinct())


def violation_changes(stored: DataFrame, before: Mapping[str, DataFrame], after: Mapping[str, DataFrame],
                      changed: DataFrame) -> DataFrame:
    """(violation, change): what the ``changed`` rows (table_name, row_id) add to or resolve of ``stored``.

    ``before`` and ``after`` are the store's tables as an audit reads them, and
    ``stored`` has the violations of ``before``.
    """
    tables = [t for t in S.TABLES.values() if t.name in after]
    ids = {t.name: changed.where(F.col("table_name") == t.stored).select(F.col("row_id").alias("id")) for t in tables}
    touched = {t.name: after[t.name].join(ids[t.name], "id", "left_semi") for t in tables}
    found = [v for t in tables for v in [C.row_violations(touched[t.name], t)] if v is not None]

    keyed = C.keyed_rows((after[t.name], t) for t in tables)
    every = keyed.union(C.keyed_rows((before[t.name], t) for t in tables))
    key = ["table_name", "column_name", "_key"]
    # Only what changed is held in memory, and the store's keys stream past it.
    keys = (every.join(changed.hint("shuffle_hash"), ["table_name", "row_id"], "left_semi").select(*key).distinct()
            .checkpoint(eager=True).hint("shuffle_hash"))
    found.append(C.duplicate_keys(keyed.join(keys, key, "left_semi").select(*keyed.columns)))
    partners = every.join(keys, key, "left_semi").select("table_name", "column_name", "row_id").distinct()

    def dependants(t: S.Table) -> DataFrame:
        """Rows of ``t`` that changed or refer to a changed row."""
        df = after[t.name]
        referring = [df.join(ids[fk.parent].withColumnRenamed("id", fk.column), fk.column, "left_semi").select(*df.columns)
                     for fk in t.foreign_keys]
        return C.union_all([touched[t.name].select(*df.columns), *referring])

    children = [(dependants(t).checkpoint(eager=True), t) for t in tables if t.foreign_keys]
    # Of the parents only those are needed that these rows name.
    named = {p: C.union_all(df.select(F.col(fk.column).alias("id")) for df, t in children for fk in t.foreign_keys if fk.parent == p)
             for p in {fk.parent for t in tables for fk in t.foreign_keys}}
    found.append(C.dangling_references({p: after[p].select("id").join(ids_, "id", "left_semi") for p, ids_ in named.items()}, children))
    referring = C.union_all(df.select(F.lit(t.stored).alias("table_name"), F.col("id").alias("row_id")) for df, t in children).distinct()

    known = C.union_all([
        stored.join(changed, ["table_name", "row_id"], "left_semi").select(*VIOLATION),
        stored.where("rule = 'unique'").join(partners, ["table_name", "column_name", "row_id"], "left_semi").select(*VIOLATION),
        stored.where("rule = 'foreign_key'").join(referring, ["table_name", "row_id"], "left_semi").select(*VIOLATION),
    ]).distinct()
    return (C.union_all(f.select(*VIOLATION) for f in found).distinct().withColumn("n", F.lit(1))
            .union(known.withColumn("n", F.lit(-1))).groupBy(*VIOLATION).agg(F.sum("n").alias("n")).where("n != 0")
            .select(*VIOLATION, F.when(F.col("n") > 0, "added").otherwise("resolved").alias("change")))


def stored_violations(spark: SparkSession, path: str) -> DataFrame:
    """The violations of the audit kept at ``path``: those whose last change added them."""
    if not path_exists(spark, path):
        return C.empty_violations(spark)
    return (spark.read.schema(CHANGE_SCHEMA).parquet(path).groupBy(*VIOLATION).agg(F.max_by("change", "_run").alias("change"))
            .where("change = 'added'").select(*VIOLATION))


def record_changes(changes: DataFrame, path: str) -> DataFrame:
    """Append violation changes to the audit kept at ``path`` and return them as written."""
    spark = changes.sparkSession
    last = spark.read.schema(CHANGE_SCHEMA).parquet(path).agg(F.max("_run")).first()[0] if path_exists(spark, path) else 0
    run = (last or 0) + 1
    changes.select(*VIOLATION, "change").withColumn("_run", F.lit(run)).write.mode("append").partitionBy("_run").parquet(path)
    return spark.read.schema(CHANGE_SCHEMA).parquet(path).where(F.col("_run") == run).drop("_run")


def refresh_integrity_audit(path: str, before: Mapping[str, DataFrame], after: Mapping[str, DataFrame],
                            changed: DataFrame | None = None) -> DataFrame:
    """Bring the audit kept at ``path`` from the store ``before`` to the store ``after``; return what changed.

    ``changed`` names the rows (table_name, row_id) that were inserted, updated
    or deleted.  Without it both stores are compared.  One job writes at a time.
    """
    before, after = audited_store(before), audited_store(after)
    spark = next(iter(after.values())).sparkSession
    changed = (changed if changed is not None else changed_rows(before, after)).checkpoint(eager=True)
    return record_changes(violation_changes(stored_violations(spark, path), before, after, changed), path)
