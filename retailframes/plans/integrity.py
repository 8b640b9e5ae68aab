"""Integrity audits of the whole store.

Each audit reads the ten tables as stored, except ``orders``, which is read at
its current versions, and lists one distinct row per
(table_name, rule, column_name, row_id).  ``audit_store_integrity`` runs every
rule and writes the violations as a table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S
from ..operators import constraints as C
from ..session import run_folder
from ..store import current_orders, load_store


def audited_store(store: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The reading the audits use: every table as stored, orders at current versions."""
    out = dict(store)
    if "orders" in out:
        out["orders"] = current_orders(store)
    return out


def _row_rule(rule: str):
    def run(store: Mapping[str, DataFrame]) -> DataFrame:
        st = audited_store(store)
        frames = [v for t in S.TABLES.values() if t.name in st
                  for v in [C.row_violations(st[t.name], t, [rule])] if v is not None]
        spark = next(iter(st.values())).sparkSession
        return (C.union_all(frames) if frames else C.empty_violations(spark)).distinct()
    run.__name__ = f"check_{rule}"
    return run


check_not_null = _row_rule("not_null")
check_predicates = _row_rule("check")
check_enums = _row_rule("enum")
check_bounds = _row_rule("bounds")


def check_unique(store: Mapping[str, DataFrame]) -> DataFrame:
    st = audited_store(store)
    keyed = C.keyed_rows((st[t.name], t) for t in S.TABLES.values() if t.name in st)
    return C.duplicate_keys(keyed).distinct()


def check_foreign_keys(store: Mapping[str, DataFrame]) -> DataFrame:
    st = audited_store(store)
    # Every version of an order has its id, so as parents they need no reduction to the current ones.
    out = C.dangling_references(store, [(st[t.name], t) for t in S.TABLES.values() if t.name in st])
    return (out if out is not None else C.empty_violations(next(iter(st.values())).sparkSession)).distinct()


def store_violations(store: Mapping[str, DataFrame]) -> DataFrame:
    """Every violation of every declared rule, one row per (table, rule, column, row).

    Row-level rules take one scan per table, all keys share one counting
    aggregation, and each reference meets its parent's ids in an anti-join.
    """
    st = audited_store(store)
    tables = [(st[t.name], t) for t in S.TABLES.values() if t.name in st]
    frames = [v for df, t in tables for v in [C.row_violations(df, t)] if v is not None]
    keyed = C.keyed_rows(tables)
    if keyed is not None:
        frames.append(C.duplicate_keys(keyed))
    refs = C.dangling_references(store, tables)
    if refs is not None:
        frames.append(refs)
    return C.union_all(frames).distinct()


def audit_store_integrity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit the store under ``root`` and write the violations as a Parquet table.

    Returns the written table, so the audit runs once and later reads are cheap.
    """
    out = out or run_folder(spark, "audit_store_integrity")
    store_violations(load_store(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.schema(C.VIOLATION_SCHEMA).parquet(out)


def _job(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(load_store(spark, root))
    run.__name__ = fn.__name__ + "_job"
    run.__doc__ = f"Run ``{fn.__name__}`` over the store tables under ``root``."
    return run


check_not_null_job = _job(check_not_null)
check_unique_job = _job(check_unique)
check_predicates_job = _job(check_predicates)
check_enums_job = _job(check_enums)
check_foreign_keys_job = _job(check_foreign_keys)
check_bounds_job = _job(check_bounds)
