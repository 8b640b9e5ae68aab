"""Structured Streaming jobs: the orders change feed and arriving export files.

Each job reads a folder as a file stream, and Spark's checkpoint records which
files each batch took.  Order versions are appended as they arrive, and current
orders and daily revenue are read from them.  Export files are parsed batch by
batch; their rows and counts are published as a version folder per batch, which
a replayed batch finds and keeps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schema as S
from ..functions.text import folded_isin
from ..session import run_id
from ..sources.collections import SUCCESS, _fs, path_exists
from ..sources.export import number_lines, read_export_tables
from ..store import latest_versions

REVENUE = "decimal(22,2)"
COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def _version_path(root: str, name: str, batch_id: int) -> str:
    return os.path.join(root, name, f"v={batch_id:012d}")


def _finished(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, os.path.join(path, SUCCESS))
    return fs.exists(p)


def _version_before(spark: SparkSession, root: str, name: str, batch_id: int) -> str | None:
    """The newest finished version written by a batch before ``batch_id``."""
    fs, p = _fs(spark, os.path.join(root, name))
    if not fs.exists(p):
        return None
    best = None
    for st in fs.listStatus(p):
        n = st.getPath().getName()
        if st.isDirectory() and n.startswith("v=") and "-staging-" not in n and int(n[2:]) < batch_id:
            path = st.getPath().toString()
            if _finished(spark, path) and (best is None or n > best[0]):
                best = (n, path)
    return best[1] if best else None


def _publish(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as the version folder ``path``, unless a finished one is there already.

    The rows go to a staging folder of this attempt and are published by
    renaming it, so a replayed batch never overwrites or deletes earlier
    output; a staging folder that loses the race is removed again (this
    attempt made it).
    """
    spark = df.sparkSession
    if _finished(spark, path):
        return
    staging = f"{path.rstrip('/')}-staging-{run_id()}"
    w = df.write.mode("errorifexists")
    (w.partitionBy(partition_by) if partition_by else w).parquet(staging)
    fs, sp = _fs(spark, staging)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if fs.exists(target) or not fs.rename(sp, target):
        fs.delete(sp, True)


def latest_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The newest finished version of a streamed table (empty before the first batch)."""
    v = _version_before(spark, root, name, 1 << 62)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(v)


def _read(spark: SparkSession, root: str, name: str, batch_id: int, schema: T.StructType) -> DataFrame | None:
    v = _version_before(spark, root, name, batch_id)
    return spark.read.schema(schema).parquet(v) if v else None


ORDERS = S.table("orders")


def order_versions(spark: SparkSession, out: str) -> DataFrame:
    """All order versions that the streams have appended under ``out`` (none before the first batch)."""
    path = os.path.join(out, "order_versions")
    if not path_exists(spark, path):
        return spark.createDataFrame([], ORDERS.schema)
    return spark.read.schema(ORDERS.schema).parquet(path)


def append_order_versions(spark: SparkSession, source: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None, wait: bool = True) -> StreamingQuery:
    """Append the order versions that land in ``source``, a folder of Parquet files, to ``<out>/order_versions``.

    Spark's file sink lists the files of finished batches, so a stop, a lost
    executor or a replayed batch leaves every version there once.
    """
    stream = spark.readStream.schema(ORDERS.schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    sink = (stream.parquet(source).writeStream.format("parquet").option("path", os.path.join(out, "order_versions"))
            .option("checkpointLocation", checkpoint))
    query = (sink.trigger(availableNow=True) if wait else sink).start()
    if wait:
        query.awaitTermination()
    return query


def daily_revenue(orders: DataFrame) -> DataFrame:
    """(day, orders, revenue) of placed orders."""
    return (orders.where(~folded_isin("status", S.NOT_PLACED)).groupBy(F.to_date("order_date").alias("day"))
            .agg(F.count("*").alias("orders"), F.sum("total").cast(REVENUE).alias("revenue")))


def stream_current_orders(spark: SparkSession, source: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None, wait: bool = True) -> DataFrame | StreamingQuery:
    """The latest version of every order that has landed in ``source``.

    A version that arrives after a newer one never replaces it.  With ``wait``,
    processes what is available, stops, and returns the orders; otherwise
    returns the running query, and ``latest_versions(order_versions(...))``
    gives the orders at any time.
    """
    query = append_order_versions(spark, source, out, checkpoint, files_per_batch, wait)
    return latest_versions(order_versions(spark, out)) if wait else query


def stream_daily_revenue(spark: SparkSession, source: str, out: str, checkpoint: str,
                         files_per_batch: int | None = None, wait: bool = True) -> DataFrame | StreamingQuery:
    """Placed orders and revenue per day over all order versions that have landed in ``source``.

    Late versions correct past days.  ``wait`` works as in ``stream_current_orders``.
    """
    query = append_order_versions(spark, source, out, checkpoint, files_per_batch, wait)
    orders = order_versions(spark, out).select("id", "order_date", "status", "total", "updated_at")
    return daily_revenue(latest_versions(orders)) if wait else query


def stream_export_table_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                               files_per_batch: int | None = None, wait: bool = True):
    """Parse export files as they land in ``source`` and keep the data rows per table.

    A file stream hands each file whole to one micro-batch, so its lines are
    numbered and split into table rows inside that batch.  Parsed rows are
    written per table under ``<out>/rows/v=<batch id>``; ``<out>/table_counts``
    keeps (table_name, rows).
    """
    schema = T.StructType([T.StructField("value", T.StringType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        path = _version_path(out, "table_counts", batch_id)
        if _finished(spark, path):
            return
        lines = number_lines(batch.select(F.col("value").alias("line"), "file_path", "file_name", "_block"))
        rows = read_export_tables(lines).checkpoint(eager=True)
        _publish(rows, os.path.join(out, "rows", f"v={batch_id:012d}"), partition_by="table_name")
        counts = rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
        prev = _read(spark, out, "table_counts", batch_id, COUNT_SCHEMA)
        if prev is not None:
            counts = counts.unionByName(prev).groupBy("table_name").agg(F.sum("rows").cast("bigint").alias("rows"))
        _publish(counts, path)

    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    stream = (r.text(source)
              .select("value", F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_path").alias("file_name"),
                      F.col("_metadata.file_block_start").alias("_block")))
    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if wait:
        w = w.trigger(availableNow=True)
    q = w.start()
    if not wait:
        return q
    q.awaitTermination()
    return latest_table(spark, out, "table_counts", COUNT_SCHEMA)
