"""Session settings the warehouse jobs are designed for, and the shared work folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on or benefit from; applied by ``configure`` only where a value is not set yet.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Applies the recommended settings that the session does not set already."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Gives a session setting another value for a while."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def adaptive_batch(spark: SparkSession) -> AbstractContextManager[None]:
    """Lets Spark fit the partitions of a micro-batch's own queries to their size.

    A stream switches adaptive execution off for its session, so every shuffle in a ``foreachBatch`` handler would
    otherwise give as many tasks and files as spark.sql.shuffle.partitions, however few the rows.
    """
    return setting(spark, "spark.sql.adaptive.enabled", "true")


def checkpoint_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Makes it the SparkContext's checkpoint folder too, so ``DataFrame.checkpoint``
    writes there. Raises when ``required`` and the session names none.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if required:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return None


def work_folder(spark: SparkSession, name: str) -> str | None:
    """A new folder path (not yet created) under the shared checkpoint folder, or None when there is none."""
    base = checkpoint_dir(spark, required=False)
    if base is None:
        return None
    return os.path.join(base, "shoplake", f"{name}-{uuid.uuid4().hex}")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet in the shared checkpoint folder and returns a reader of it.

    Used for intermediate layers that several branches of one job read: each
    branch then scans the columnar copy (with column pruning) instead of
    recomputing it. Without a shared folder the plan is returned unchanged.
    """
    path = work_folder(df.sparkSession, name)
    if path is None or df.isStreaming:
        return df
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
