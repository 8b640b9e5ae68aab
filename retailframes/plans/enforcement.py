"""Splitting a store into rows that satisfy every declared rule and a quarantine of the others.

A database that enforces its rules refuses a load at the first bad row.  These
jobs take bad rows out beforehand, with everything that depends on them.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.text import fold, sql_string
from ..operators import constraints as C
from ..session import run_concurrently, run_folder
from ..store import load_store
from .maintenance import cleaned_tables

ROW_RULES = ("not_null", "check", "enum", "bounds")
BROKEN = "_rule"


def own_faults(df: DataFrame, t: S.Table) -> DataFrame:
    """``df`` with the first rule that each row breaks by itself, or null."""
    cases = [f"WHEN {cond} THEN {sql_string(r)}" for rule in ROW_RULES for r, _, cond in C.row_flags(df, t, [rule])]
    return df.withColumn(BROKEN, F.expr(f"CASE {' '.join(cases)} END") if cases else F.lit(None).cast("string"))


def lost_parents(df: DataFrame, t: S.Table, kept: Mapping[str, DataFrame]) -> DataFrame:
    """``df`` with sound rows marked ``foreign_key`` where a reference names no row of its ``kept`` parent table."""
    for fk in t.foreign_keys:
        parents = kept[fk.parent].select(F.col("id").alias("_parent")).distinct()
        missing = F.col(BROKEN).isNull() & F.col(fk.column).isNotNull() & F.col("_parent").isNull()
        df = (df.join(parents, F.col(fk.column) == F.col("_parent"), "left")
              .withColumn(BROKEN, F.when(missing, "foreign_key").otherwise(F.col(BROKEN))).drop("_parent"))
    return df


def repeated_keys(df: DataFrame, t: S.Table) -> DataFrame:
    """``df`` with sound rows marked ``unique`` where one with a smaller id has the same unique key."""
    for key in t.unique:
        parts = [fold(c) if t.col(c).dtype.typeName() == "string" else F.col(c).cast("string") for c in key]
        # An array with a null part compares like a value, so keys that are not whole become null.
        whole = F.when(~F.exists(F.array(*parts), lambda p: p.isNull()), F.array(*parts))
        df = df.withColumn("_key", whole)
        first = (df.where(F.col(BROKEN).isNull() & F.col("_key").isNotNull())
                 .groupBy("_key").agg(F.min("id").alias("_first")))
        later = F.col(BROKEN).isNull() & (F.col("id") > F.col("_first"))
        df = (df.join(first, "_key", "left").withColumn(BROKEN, F.when(later, "unique").otherwise(F.col(BROKEN)))
              .drop("_key", "_first"))
    return df


def enforce_rules(store: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Write the rows of ``store`` that keep every rule to ``<out>/kept`` and the others to ``<out>/quarantine``.

    Tables are settled after those they refer to, so whatever depends on a
    quarantined row is quarantined too.  Of rows with an equal unique key the
    one with the smallest id stays.  Quarantined rows keep all their columns and
    name the rule, the first that applies.  No value is changed.  Returns
    (table_name, row_id, rule) of the quarantined rows.
    """
    spark = next(iter(store.values())).sparkSession
    kept: dict[str, DataFrame] = {}
    quarantined: dict[str, DataFrame] = {}

    def settle(t: S.Table) -> None:
        df = store[t.name]
        judged = repeated_keys(lost_parents(own_faults(df, t), t, kept), t).checkpoint(eager=True)
        good, bad = os.path.join(out, "kept", t.stored), os.path.join(out, "quarantine", t.stored)
        judged.where(F.col(BROKEN).isNull()).select(*df.columns).write.parquet(good)
        held = judged.where(F.col(BROKEN).isNotNull()).select(*df.columns, F.col(BROKEN).alias("rule"))
        held.write.parquet(bad)
        kept[t.name] = spark.read.schema(df.schema).parquet(good)
        quarantined[t.name] = spark.read.schema(held.schema).parquet(bad)

    waiting = [t for t in S.TABLES.values() if t.name in store]
    while waiting:
        ready = [t for t in waiting if all(fk.parent in kept for fk in t.foreign_keys)]
        if not ready:
            raise ValueError("the store lacks a table that others refer to")
        run_concurrently([lambda t=t: settle(t) for t in ready])
        waiting = [t for t in waiting if t.name not in kept]
    return C.union_all(df.select(F.lit(S.table(name).stored).alias("table_name"), F.col("id").cast("bigint").alias("row_id"), "rule")
                       for name, df in quarantined.items())


def enforce_store_rules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the cleaned store under ``root``; see ``enforce_rules``."""
    return enforce_rules(cleaned_tables(load_store(spark, root)), out or run_folder(spark, "enforce_store_rules"))
