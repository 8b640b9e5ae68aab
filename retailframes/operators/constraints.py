"""Whole-table integrity audits.

The store enforces its rules row by row on every write; here each rule is a
bulk audit over a table.  Every check returns one row per violation with the
columns of ``VIOLATION_SCHEMA``: the stored table name, the rule, the column
(or comma-joined key columns) and the offending row's id.  Checks of one kind
scan a table once, whatever the number of columns they cover.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..functions.text import fold, fold_literal, fold_sql, ident, sql_string

VIOLATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("row_id", T.LongType()),
])

RULES = ("not_null", "unique", "check", "enum", "foreign_key", "bounds")


def empty_violations(spark) -> DataFrame:
    """A typed empty violation table, planned without any driver-side data."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in VIOLATION_SCHEMA.fields])


def row_flags(df: DataFrame, t: S.Table, rules: Iterable[str] = ("not_null", "check", "enum", "bounds")
              ) -> list[tuple[str, str, str]]:
    """(rule, column, SQL condition) for every row-level rule of ``t`` that applies to ``df``.

    A condition is true when the row breaks the rule; null values pass every
    rule except not_null.
    """
    rules = set(rules)
    have = set(df.columns)
    out = []
    for c in t.columns:
        if c.name not in have:
            continue
        v = ident(c.name)
        if "not_null" in rules and c.required:
            out.append(("not_null", c.name, f"{v} IS NULL"))
        if "check" in rules and c.check:
            out.append(("check", c.name, f"coalesce(NOT ({v} {c.check}), false)"))
        if "enum" in rules and c.enum:
            allowed = ", ".join(sql_string(fold_literal(x)) for x in c.enum)
            out.append(("enum", c.name, f"{v} IS NOT NULL AND NOT ({fold_sql(v)} IN ({allowed}))"))
        if "bounds" in rules and c.max_len:
            out.append(("bounds", c.name, f"coalesce(char_length({v}) > {c.max_len}, false)"))
    if "bounds" in rules:
        for g in t.generated:
            if g.name == "subtotal" and {"quantity", "unit_price"} <= have:
                amount = "(CAST(`quantity` AS decimal(10,0)) * `unit_price`)"
                out.append(("bounds", g.name,
                            f"{amount} IS NOT NULL AND try_cast({amount} AS {g.dtype.simpleString()}) IS NULL"))
    return out


def row_violations(df: DataFrame, t: S.Table, rules: Iterable[str] = ("not_null", "check", "enum", "bounds"),
                   id_col: str = "id", keep: Sequence[str] = ()) -> DataFrame | None:
    """Row-level violations of ``t`` in one scan: every flagged (rule, column) of a row, exploded.

    Columns named in ``keep`` come along.  Returns None when no rule applies to the table.
    """
    flags = row_flags(df, t, rules)
    if not flags:
        return None
    hit = "array_compact(array(" + ", ".join(
        f"CASE WHEN {cond} THEN named_struct('rule', {sql_string(rule)}, 'column_name', {sql_string(col)}) END"
        for rule, col, cond in flags) + "))"
    return (df.select(F.col(id_col).cast("bigint").alias("row_id"), *keep, F.expr(hit).alias("_hit"))
              .where(F.size("_hit") > 0)
              .select(F.lit(t.stored).alias("table_name"), F.explode("_hit").alias("_h"), "row_id", *keep)
              .select("table_name", "_h.rule", "_h.column_name", "row_id", *keep))


def check_not_null(df: DataFrame, t: S.Table) -> DataFrame:
    """Required columns left null (empty strings are not null)."""
    return row_violations(df, t, ["not_null"]) or empty_violations(df.sparkSession)


def check_predicates(df: DataFrame, t: S.Table) -> DataFrame:
    """Declared value checks such as ``price >= 0``; a null value passes."""
    return row_violations(df, t, ["check"]) or empty_violations(df.sparkSession)


def check_enums(df: DataFrame, t: S.Table) -> DataFrame:
    """Enumerated columns holding a value outside the declared list (store collation); null passes."""
    return row_violations(df, t, ["enum"]) or empty_violations(df.sparkSession)


def check_bounds(df: DataFrame, t: S.Table) -> DataFrame:
    """Text longer than its VARCHAR length; generated numbers that do not fit their precision."""
    return row_violations(df, t, ["bounds"]) or empty_violations(df.sparkSession)


def _key_column(df: DataFrame, t: S.Table, name: str) -> Column:
    c = t.col(name)
    return fold(name) if isinstance(c.dtype, T.StringType) else F.col(name)


def key_values(df: DataFrame, t: S.Table, key: tuple[str, ...], keep: Sequence[str] = ()) -> DataFrame:
    """(row id, kept columns, comparable key parts) for rows whose key has no null part."""
    parts = [_key_column(df, t, k).alias(f"_k{i}") for i, k in enumerate(key)]
    out = df.select(F.col("id").cast("bigint").alias("row_id"), *keep, *parts)
    for i in range(len(key)):
        out = out.where(F.col(f"_k{i}").isNotNull())
    return out


def keyed_rows(tables: Iterable[tuple[DataFrame, S.Table]], keep: Sequence[str] = ()) -> DataFrame | None:
    """(table_name, column_name, key, row_id, kept columns) for every primary and unique key of every table.

    Keys of any shape become one comparable array of text parts (numbers as
    digits, text collation-folded), so all keys of all tables are counted by
    one aggregation.
    """
    frames = []
    for df, t in tables:
        for key in t.keys:
            if not set(key) <= set(df.columns):
                continue
            kv = key_values(df, t, key, keep)
            frames.append(kv.select(F.lit(t.stored).alias("table_name"), F.lit(",".join(key)).alias("column_name"),
                                    F.array(*[F.col(f"_k{i}").cast("string") for i in range(len(key))])
                                    .alias("_key"),
                                    "row_id", *keep))
    return union_all(frames) if frames else None


def duplicate_keys(keyed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose key is shared with another row, both rows included.

    Duplicate keys are found with a counting aggregation (combined map-side, so
    a hot key costs one row per partition), then matched back to their rows.
    """
    dup = (keyed.groupBy("table_name", "column_name", "_key").count()
                .where(F.col("count") > 1).drop("count"))
    return (keyed.join(dup, ["table_name", "column_name", "_key"], "left_semi")
                 .select("table_name", F.lit("unique").alias("rule"), "column_name", "row_id", *keep))


def check_unique(df: DataFrame, t: S.Table) -> DataFrame:
    """Rows sharing a primary or unique key with another row (both rows, exact copies too)."""
    keyed = keyed_rows([(df, t)])
    return duplicate_keys(keyed) if keyed is not None else empty_violations(df.sparkSession)


def dangling_references(store: Mapping[str, DataFrame], children: Iterable[tuple[DataFrame, S.Table]]
                        ) -> DataFrame | None:
    """Non-null references that match no parent id, for every foreign key of the given tables.

    Parents count whatever their own faults.  Each join keeps only the parent
    ids of a partition in memory and streams the references past them, so
    neither their number nor a parent with very many of them takes more.
    """
    found = []
    for df, t in children:
        for fk in t.foreign_keys:
            if fk.parent not in store or fk.column not in df.columns:
                continue
            parents = store[fk.parent].select(F.col("id").alias("_ref")).hint("shuffle_hash")
            found.append(df.where(F.col(fk.column).isNotNull())
                         .select(F.col("id").cast("bigint").alias("row_id"), F.col(fk.column).alias("_ref"))
                         .join(parents, "_ref", "left_anti")
                         .select(F.lit(t.stored).alias("table_name"), F.lit("foreign_key").alias("rule"),
                                 F.lit(fk.column).alias("column_name"), "row_id"))
    return union_all(found) if found else None


def check_foreign_keys(store: Mapping[str, DataFrame], t: S.Table, df: DataFrame | None = None) -> DataFrame:
    """Non-null references of ``t`` that match no parent id (the parent counts whatever its faults)."""
    df = df if df is not None else store[t.name]
    out = dangling_references(store, [(df, t)])
    return out if out is not None else empty_violations(df.sparkSession)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out
