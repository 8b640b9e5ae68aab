"""Document collections on files: JSON Lines export, versioned Parquet snapshots, reads.

A collection lives under ``<root>/<name>/`` as numbered version folders.  A
write never touches the current version: it writes the next one and readers
take the newest version that finished (has ``_SUCCESS``).  A failed or empty
write therefore never empties a collection.  A single writer per collection is
assumed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import run_id

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Finished versions of a collection, oldest first."""
    base = os.path.join(root, name)
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if st.isDirectory() and st.getPath().getName().startswith("v="):
            v = st.getPath().toString()
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(v, SUCCESS)):
                out.append(v)
    return sorted(out)


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    vs = versions(spark, root, name)
    return vs[-1] if vs else None


def _write_version(df: DataFrame, root: str, name: str, fmt: str, keep_empty: bool = False) -> tuple[str | None, int]:
    """Write ``df`` to a staging folder, then publish it as the next version if it has rows.

    The row count is observed while writing, so the input is computed once.  An
    empty result is removed again (it was made by this call) and the current
    version stays in place, unless ``keep_empty`` publishes it as a version without rows.
    """
    spark = df.sparkSession
    rid = run_id()
    staging = os.path.join(root, name, "_staging-" + rid)
    final = os.path.join(root, name, "v=" + rid)
    obs = Observation("rows_" + rid.replace("-", "_"))
    w = df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists")
    if fmt == "json":
        w.option("ignoreNullFields", False).json(staging)
    else:
        w.option("compression", "zstd").parquet(staging)
    n = int(obs.get["n"])
    fs, sp = _fs(spark, staging)
    if n == 0 and not keep_empty:
        fs.delete(sp, True)
        return None, 0
    if not fs.rename(sp, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(final)):
        raise IOError(f"could not publish {staging} as {final}")
    return final, n


def replace_collection(df: DataFrame, root: str, name: str, keep_empty: bool = False) -> int:
    """Store ``df`` as the new Parquet version of collection ``name``; return its document count.

    An empty ``df`` publishes nothing and leaves the current version in place (returns 0);
    an edit that may remove the last document passes ``keep_empty``.
    """
    return _write_version(df, root, name, "parquet", keep_empty)[1]


def read_collection(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest finished version of a stored collection (absent fields read as null)."""
    v = latest_version(spark, root, name)
    if v is None:
        raise FileNotFoundError(f"collection {name} has no finished version under {root}")
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(v)


def read_documents(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Scan documents kept as Parquet, JSON Lines or one JSON array per file."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "jsonl":
        return spark.read.schema(schema).json(path)
    if fmt == "json_array":
        return spark.read.schema(schema).option("multiLine", True).json(path)
    raise ValueError(fmt)


def sync_collection(docs: DataFrame, path: str, key: str = "id") -> DataFrame:
    """Bring the collection stored at ``path`` up to date with ``docs``, writing only documents that changed.

    Every stored document carries a digest of its whole content, so a run reads
    ids and digests of what is there, appends the documents that are new or
    differ in any field, and leaves all files in place; a run without a
    difference writes none.  Returns (key, action) of the documents written:
    ``inserted`` or ``replaced``.  Documents that ``docs`` lacks stay stored.
    Keys are unique and not null, and one job writes at a time.
    """
    spark = docs.sparkSession
    schema = T.StructType([*docs.schema.fields, T.StructField("_digest", T.BinaryType()),
                           T.StructField("_action", T.StringType()), T.StructField("_run", T.IntegerType())])
    held = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    run = (held.agg(F.max("_run")).first()[0] or 0) + 1
    known = held.groupBy(F.col(key).alias("_key")).agg(F.max_by("_digest", "_run").alias("_known"))
    content = F.to_json(F.struct(*docs.columns), {"ignoreNullFields": "false"})
    (docs.withColumn("_digest", F.unhex(F.sha2(content, 256))).join(known, docs[key] == F.col("_key"), "left")
         .where(~F.col("_known").eqNullSafe(F.col("_digest")))
         .select(*docs.columns, "_digest", F.when(F.col("_known").isNull(), "inserted").otherwise("replaced").alias("_action"),
                 F.lit(run).alias("_run"))
         .write.mode("append").partitionBy("_run").parquet(path))  # a folder per run, none for a run without changes
    return (spark.read.schema(schema).parquet(path).where(F.col("_run") == run)
            .select(key, F.col("_action").alias("action")))


def read_synced(spark: SparkSession, path: str, key: str = "id") -> DataFrame:
    """The documents of a collection kept by ``sync_collection``, each as last written."""
    held = spark.read.parquet(path)
    columns = [c for c in held.columns if c not in ("_digest", "_action", "_run")]
    return held.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*columns), "_run").alias("_doc")).select("_doc.*")


def export_json(df: DataFrame, root: str, name: str) -> tuple[str | None, int]:
    """Write a collection as a JSON Lines version folder under ``<root>/<name>/``, nulls written out.

    An empty collection publishes nothing, so earlier output survives.  Returns
    (folder written or None, documents).
    """
    return _write_version(df, root, name, "json")
