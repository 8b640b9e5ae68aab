"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.retailframes.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def builder(master: str | None = None, app: str = "retailframes",
            initial_partitions: int | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are planned for.

    Adaptive execution re-plans joins and partition counts from runtime sizes
    (broadcasting a side only when its measured size is under the threshold, and
    splitting skewed shuffle partitions); the session time zone is pinned so
    timestamp text is stable; checkpoint files are removed once nothing refers
    to them; a JSON object that repeats a key keeps its last value.  For large stores pass ``initial_partitions``
    (about the largest shuffle's bytes / 256 MB): shuffles start that wide and
    adaptive execution coalesces them toward 256 MB partitions.
    """
    b = (SparkSession.builder.appName(app)
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
         .config("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
         .config("spark.ui.enabled", "false"))
    if initial_partitions:
        b = (b.config("spark.sql.shuffle.partitions", str(initial_partitions))
              .config("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(initial_partitions))
              .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m"))
    if master:
        b = b.master(master)
    return b


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    conf = spark.sparkContext.getConf()
    d = spark.conf.get(CHECKPOINT_DIR_CONF, None) or conf.get(CHECKPOINT_DIR_CONF, None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} (a folder every executor can reach) or {OUTPUT_DIR_CONF}")
    if spark.sparkContext.getCheckpointDir() is None:
        # The folder named in the session's settings also takes Spark's own checkpoints.
        spark.sparkContext.setCheckpointDir(d)
    return d


def output_root(spark: SparkSession) -> str:
    """Where jobs write tables: ``spark.retailframes.outputDir``, else under the checkpoint folder."""
    d = spark.conf.get(OUTPUT_DIR_CONF, None)
    if d:
        return d
    return os.path.join(checkpoint_dir(spark), "retailframes")


def run_id() -> str:
    """A sortable, unique name for one run's output."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return os.path.join(output_root(spark), job, run_id())


def job_folder(spark: SparkSession, job: str) -> str:
    """The stable folder of ``job``; versioned outputs inside it outlive single runs."""
    return os.path.join(output_root(spark), job)


def run_concurrently(tasks, workers: int = 4) -> list:
    """Run independent Spark actions from a few threads, so small jobs share the cluster's cores.

    ``tasks`` are zero-argument callables; results come back in task order and
    the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor
    tasks = list(tasks)
    if len(tasks) <= 1 or workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]
