"""Loading the store tables and the two readings every report shares.

A *store* is a mapping from short table name (``orders``) to DataFrame.  Stored
tables may carry exact repeated rows, and ``orders`` is a change feed with
several versions per id; ``current`` gives the reading the
reports use.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schema as S
from .functions.text import folded_isin

Store = Mapping[str, DataFrame]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, S.table(name).stored + ".parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table with its declared schema (types come from the spec, not the files)."""
    t = S.table(name)
    return spark.read.schema(t.schema).parquet(table_path(root, name))


def load_store(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Lazily open the store tables kept as ``<root>/shop_<name>.parquet``."""
    names = list(names) if names is not None else list(S.TABLES)
    return {n: read_table(spark, root, n) for n in names}


def latest_versions(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """Per key, the row with the greatest version; exact copies collapse to one.

    Planned as one aggregation with a map-side partial step, so a key with many
    versions is combined before the shuffle instead of landing whole in one task.
    Rows whose version ties are exact copies, so the choice is deterministic.
    The key comes out as the grouping key itself: filters on it reach the scan,
    and later joins on it keep its partitioning.
    """
    cols = df.columns
    return (df.groupBy(key)
              .agg(F.max_by(F.struct(*cols), F.col(version)).alias("_row"))
              .select(*[F.col(c) if c == key else F.col("_row")[c].alias(c) for c in cols]))


def current(store: Store, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The reading of a table that reports use: current versions, exact copies once.

    ``columns`` prunes the table before the deduplicating shuffle.  Rows that
    agree on id (and version) are copies, so deduplicating the pruned rows keeps
    exactly the values the full rows would give, while moving fewer bytes.
    """
    t = S.table(name)
    df = store[t.name]
    if columns is not None:
        keep = ["id"] + [c for c in columns if c != "id"]
        if t.version_column and t.version_column not in keep:
            keep.append(t.version_column)
        df = df.select(*keep)
    out = latest_versions(df, "id", t.version_column) if t.version_column else df.distinct()
    return out.select(*columns) if columns is not None else out


def current_orders(store: Store, columns: Sequence[str] | None = None) -> DataFrame:
    return current(store, "orders", columns)


def placed(orders: DataFrame) -> DataFrame:
    """Orders that count as sales: neither a cart nor cancelled (store collation)."""
    return orders.where(~folded_isin("status", S.NOT_PLACED))


def placed_orders(store: Store, columns: Sequence[str] | None = None) -> DataFrame:
    cols = None if columns is None else list(dict.fromkeys([*columns, "status"]))
    out = placed(current_orders(store, cols))
    return out.select(*columns) if columns is not None else out
