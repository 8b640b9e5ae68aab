"""Constrained writes to store tables: ids, defaults, validated batches, updates and deletes.

Parquet tables have no identity columns, defaults, triggers or foreign keys,
so these operators do what the relational store does on write, in bulk:
consecutive ids, column defaults, generated columns, rule checks, cascading
deletes and restrict checks.  Each returns new DataFrames; writing them as a
new version of the table is the caller's step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .. import schema as S
from ..functions.values import subtotal
from . import constraints as C

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record index in its low 33 bits


def assign_ids(new: DataFrame, order_by: Sequence[str], start: int | Column = 1,
               name: str = "new_id", partitions: int | None = None) -> DataFrame:
    """Number rows consecutively in ``order_by`` order, starting at ``start``.

    Rows are range-partitioned on the order and sorted within partitions, so
    partition p holds a contiguous run of the order.  Each row's index within
    its partition comes from ``monotonically_increasing_id``; per-partition
    counts (one row per partition) give each partition's offset.  No step puts
    all rows in one task.  The numbered rows are checkpointed so counts and
    indexes come from the same materialisation, even if an executor is lost.
    """
    order_by = list(order_by)
    n = partitions or new.sparkSession.sparkContext.defaultParallelism
    ranged = new.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
                    .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "_pid", "inner")
                  .withColumn(name, (start_col + F.col("_off") + F.col("_idx")).cast("bigint"))
                  .drop("_pid", "_idx", "_off"))


def next_id(existing: DataFrame, column: str = "id") -> Column:
    """1 + the highest id in use (1 for an empty table), as a scalar subquery-free literal."""
    m = existing.agg(F.max(column).alias("m")).first()["m"]
    return F.lit((m or 0) + 1).cast("bigint")


def apply_defaults(df: DataFrame, t: S.Table, now: datetime, present: Column | None = None) -> DataFrame:
    """Give every declared column of ``t``: omitted columns take their default.

    A column missing from ``df`` is omitted everywhere.  When ``present`` is a
    map column of the supplied field names (as exported rows carry), a field
    absent from a row's map is omitted for that row only.  An explicit null
    stays null.
    """
    cols = []
    for c in t.columns:
        default = None
        if c.default is not None:
            default = F.lit(now).cast(c.dtype) if c.default == S.NOW else F.lit(c.default).cast(c.dtype)
        if c.name not in df.columns:
            cols.append((default if default is not None else F.lit(None).cast(c.dtype)).alias(c.name))
        elif present is not None and default is not None:
            cols.append(F.when(F.map_contains_key(present, F.lit(c.name)), F.col(c.name))
                        .otherwise(default).alias(c.name))
        else:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
    keep = [x for x in df.columns if x not in t.column_names]
    return df.select(*keep, *cols)


def with_generated(df: DataFrame, t: S.Table) -> DataFrame:
    """Add the table's stored generated columns (``subtotal = quantity * unit_price``)."""
    for g in t.generated:
        if g.name == "subtotal":
            df = df.withColumn("subtotal", subtotal("quantity", "unit_price"))
    return df


def batch_violations(batch: DataFrame, t: S.Table, store: Mapping[str, DataFrame],
                     parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Every rule a new batch of ``t`` breaks, as violation rows.

    Keys must be unique within the batch and absent from the stored table (text
    keys under the store collation); references must resolve in the stored
    parent or in ``parents`` (rows accepted earlier in the same load).  Faults
    already in the store do not count.
    """
    out = [C.check_not_null(batch, t), C.check_unique(batch, t), C.check_predicates(batch, t),
           C.check_enums(batch, t), C.check_bounds(batch, t)]
    if t.name in store:
        for key in t.keys:
            nb = C.key_values(batch, t, key)
            ns = C.key_values(store[t.name], t, key).drop("row_id")
            kcols = [f"_k{i}" for i in range(len(key))]
            out.append(nb.join(ns, kcols, "left_semi")
                         .select(F.lit(t.stored).alias("table_name"), F.lit("unique").alias("rule"),
                                 F.lit(",".join(key)).alias("column_name"), "row_id"))
    targets = {}
    for fk in t.foreign_keys:
        frames = [d.select("id") for d in (store.get(fk.parent), (parents or {}).get(fk.parent)) if d is not None]
        if frames:
            targets[fk.parent] = C.union_all(frames)
    out.append(C.check_foreign_keys(targets, t, batch))
    return C.union_all(out)


class BatchRejected(ValueError):
    """A batch broke a table rule; ``violations`` lists what it broke."""

    def __init__(self, table: str, violations: DataFrame):
        super().__init__(f"batch for {table} breaks the table rules")
        self.violations = violations


def insert_rows(store: Mapping[str, DataFrame], table: str, new: DataFrame, now: datetime) -> DataFrame:
    """Append a batch of typed rows to ``table`` the way the store inserts, or reject it whole.

    Omitted columns take their defaults; without an ``id`` column the rows get
    consecutive ids after the highest one in use, in ``_pos`` order when the
    batch carries that position column; generated columns are computed.  Any violation — including a reference to a missing
    parent or a key already stored — raises ``BatchRejected`` and nothing is
    appended.  Returns the table with the batch appended.
    """
    t = S.table(table)
    unchecked = sorted({fk.parent for fk in t.foreign_keys} - set(store) - {t.name})
    if unchecked:
        raise ValueError(f"references of {table} cannot be checked without {', '.join(unchecked)}")
    if "id" not in new.columns:
        order = ["_pos"] if "_pos" in new.columns else new.columns[:1]
        start = next_id(store[table]) if table in store else F.lit(1)
        new = assign_ids(new, order, start=start, name="id")
    batch = with_generated(apply_defaults(new.drop("_pos") if "_pos" in new.columns else new, t, now), t)
    batch = batch.checkpoint(eager=True)
    violations = batch_violations(batch, t, store)
    if violations.limit(1).count():
        raise BatchRejected(table, violations)
    rows = batch.select(*t.column_names, *[g.name for g in t.generated])
    return store[table].unionByName(rows, allowMissingColumns=True) if table in store else rows


def update_rows(df: DataFrame, t: S.Table, where: Column, values: Mapping[str, object],
                now: datetime) -> DataFrame:
    """Set ``values`` on matching rows, refreshing ``ON UPDATE`` timestamps only where a value changes.

    Generated columns that ``df`` holds are computed again from the new values.
    """
    hit = F.coalesce(where, F.lit(False))
    new = {k: (v if isinstance(v, Column) else F.lit(v)).cast(df.schema[k].dataType) for k, v in values.items()}
    changed = F.lit(False)
    for k, v in new.items():
        changed = changed | ~F.col(k).eqNullSafe(v)
    changed = hit & changed
    cols = {k: F.when(changed, v).otherwise(F.col(k)) for k, v in new.items()}
    for c in t.columns:
        if c.refresh_on_update and c.name not in values:
            cols[c.name] = F.when(changed, F.lit(now).cast(c.dtype)).otherwise(F.col(c.name))
    out = df.withColumn("_changed", changed).withColumns(cols)
    return with_generated(out, t) if {g.name for g in t.generated} & set(df.columns) else out


def _cascade(store: Mapping[str, DataFrame], table: str, ids: DataFrame) -> dict[str, DataFrame]:
    """Ids of every row a delete of ``ids`` in ``table`` removes, following cascade edges.

    The foreign-key graph is acyclic, so each table is reached along finite paths.
    """
    hit = {table: ids}
    frontier = [table]
    while frontier:
        parent = frontier.pop()
        for child, fk in S.children_of(parent):
            if fk.on_delete != "cascade" or child.name not in store:
                continue
            rows = (store[child.name].join(hit[parent].select(F.col("id").alias("_p")),
                                           F.col(fk.column) == F.col("_p"), "left_semi").select("id"))
            hit[child.name] = hit[child.name].unionByName(rows) if child.name in hit else rows
            frontier.append(child.name)
    return hit


def delete_blockers(store: Mapping[str, DataFrame], table: str, where: Column) -> DataFrame:
    """Rows that forbid deleting the matching rows of ``table``: restrict edges, cascades followed.

    Returns (table_name, row_id, parent_table, parent_id).  Restricted rows are
    not deleted, so nothing beyond them is followed.
    """
    ids = store[table].where(F.coalesce(where, F.lit(False))).select("id")
    hit = _cascade(store, table, ids)
    out = []
    for parent, pids in hit.items():
        for child, fk in S.children_of(parent):
            if fk.on_delete != "restrict" or child.name not in store:
                continue
            p = pids.select(F.col("id").alias("parent_id")).distinct()
            out.append(store[child.name].join(p, F.col(fk.column) == F.col("parent_id"), "inner")
                       .select(F.lit(child.stored).alias("table_name"), F.col("id").cast("bigint").alias("row_id"),
                               F.lit(S.table(parent).stored).alias("parent_table"),
                               F.col("parent_id").cast("bigint")))
    schema = "table_name string, row_id bigint, parent_table string, parent_id bigint"
    spark = store[table].sparkSession
    return C.union_all(out).distinct() if out else spark.createDataFrame([], schema)


def delete_cascade(store: Mapping[str, DataFrame], table: str, where: Column) -> dict[str, DataFrame]:
    """Per affected table, the ids a cascading delete of the matching rows removes."""
    ids = store[table].where(F.coalesce(where, F.lit(False))).select("id")
    return {k: v.distinct() for k, v in _cascade(store, table, ids).items()}


class DeleteBlocked(ValueError):
    """Rows that may not be deleted refer to what a delete would remove; ``blockers`` lists them."""

    def __init__(self, table: str, blockers: DataFrame):
        super().__init__(f"rows still refer to what the delete from {table} would remove")
        self.blockers = blockers


def delete_rows(store: Mapping[str, DataFrame], table: str, where: Column) -> dict[str, DataFrame]:
    """Every table that a delete of the matching rows changes, without the rows that go.

    Dependent rows go along where the store cascades.  If a restricting
    reference remains, ``DeleteBlocked`` is raised and nothing is deleted.
    """
    blockers = delete_blockers(store, table, where)
    if not blockers.isEmpty():
        raise DeleteBlocked(table, blockers)
    return {name: without(store[name], ids) for name, ids in delete_cascade(store, table, where).items()}


def without(df: DataFrame, ids: DataFrame) -> DataFrame:
    """``df`` minus the rows whose id is in ``ids``."""
    return df.join(ids.select(F.col("id").alias("_gone")), F.col("id") == F.col("_gone"), "left_anti")

