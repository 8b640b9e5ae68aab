"""Document mutations as batch transformations.

A document collection is a DataFrame; each operation returns the new
collection, which ``replace_collection`` stores as a new version.  Filters are
either a Column or a mapping of top-level field to value, compared exactly
(case-sensitive; a null field never matches).  The ``one`` forms act on the
first match in ``order_by`` order, found with a single aggregate instead of a
sort of the whole collection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Filter = Column | Mapping[str, object]


def match(where: Filter) -> Column:
    """A filter as a Column; an empty mapping matches every document."""
    if isinstance(where, Column):
        return where
    cond = F.lit(True)
    for k, v in where.items():
        cond = cond & (F.col(k) == F.lit(v))
    return cond


def find(df: DataFrame, where: Filter) -> DataFrame:
    """Whole documents matching the filter."""
    return df.where(F.coalesce(match(where), F.lit(False)))


def insert_documents(df: DataFrame, new: DataFrame) -> DataFrame:
    """Append documents; fields may be missing (null) or new, and ids may repeat."""
    return df.unionByName(new, allowMissingColumns=True)


def _first_match(df: DataFrame, where: Filter, order_by: Sequence[str]) -> DataFrame:
    """The ``order_by`` key of the first matching document, as a one-row DataFrame (or none)."""
    key = F.struct(*[F.col(c) for c in order_by])
    return (find(df, where).agg(F.min(key).alias("_first"))
            .where(F.col("_first").isNotNull())
            .select(*[F.col("_first")[c].alias(f"_f_{c}") for c in order_by]))


def _is_first(df: DataFrame, where: Filter, order_by: Sequence[str]) -> tuple[DataFrame, Column]:
    """``df`` with a mark on exactly one row: the first match, whatever ids repeat."""
    first = _first_match(df, where, order_by)
    joined = df.join(F.broadcast(first), [df[c] == first[f"_f_{c}"] for c in order_by], "left")
    hit = F.col(f"_f_{order_by[0]}").isNotNull() & F.coalesce(match(where), F.lit(False))
    # Only the matches that share the first key are numbered.
    place = Window.partitionBy(*order_by).orderBy(F.to_json(F.struct(*df.columns)))
    marked = (joined.where(hit).withColumn("_place", F.row_number().over(place))
              .unionByName(joined.where(~hit).withColumn("_place", F.lit(0))))
    return marked, F.col("_place") == 1


def _set(df: DataFrame, hit: Column, values: Mapping[str, object]) -> DataFrame:
    cols = {}
    for k, v in values.items():
        new = v if isinstance(v, Column) else F.lit(v)
        if k in df.columns:
            new = new.cast(df.schema[k].dataType)
            cols[k] = F.when(hit, new).otherwise(F.col(k))
        else:
            cols[k] = F.when(hit, new)
    return df.withColumns(cols)


def update_many(df: DataFrame, where: Filter, values: Mapping[str, object]) -> DataFrame:
    """``$set`` on every matching document; a field that does not exist yet is added."""
    return _set(df, F.coalesce(match(where), F.lit(False)), values)


def update_one(df: DataFrame, where: Filter, values: Mapping[str, object],
               order_by: Sequence[str] = ("id",)) -> DataFrame:
    """``$set`` on the first matching document only; no match changes nothing."""
    order_by = list(order_by)
    joined, hit = _is_first(df, where, order_by)
    out = _set(joined, hit, values)
    return out.select(*df.columns, *[k for k in values if k not in df.columns])


def delete_many(df: DataFrame, where: Filter) -> DataFrame:
    """Remove every matching document; an empty filter removes all."""
    return df.where(~F.coalesce(match(where), F.lit(False)))


def delete_one(df: DataFrame, where: Filter, order_by: Sequence[str] = ("id",)) -> DataFrame:
    """Remove the first matching document only; no match removes nothing."""
    order_by = list(order_by)
    joined, hit = _is_first(df, where, order_by)
    return joined.where(~hit).select(*df.columns)
