"""Reading corpus tables, keeping intermediate results in the shared folder, and slicing Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailframes.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    Later steps then start from files that every executor can reach, so the
    loss of an executor never repeats the work above.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose ``column`` holds about ``limit`` bytes at most.

    A single longer value is a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = pc.cumulative_sum(pc.cast(sizes, pa.int64())).to_numpy()
        start, before = 0, 0
        while start < len(ends):
            stop = max(start + 1, int(ends.searchsorted(before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start, before = stop, int(ends[stop - 1])


def row_key(*columns: str) -> list[Column]:
    """Two hashes over ``columns`` that together tell rows apart where ids may be null or repeat.

    Rows that are equal in all of the columns share their key and are treated alike.
    """
    return [F.xxhash64(F.lit(1), *columns).alias("_key1"), F.xxhash64(F.lit(2), *reversed(columns)).alias("_key2")]


KEY = ["_key1", "_key2"]
