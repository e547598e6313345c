"""Order-dependent logic per key that stays balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; with
one device holding a tenth of the log, that task would hold a tenth of the
data. These operators instead window over (key, bucket), where ``bucket`` is a
coarse, order-preserving slice of the ordering (e.g. the minute of the event
time). Work that crosses a bucket boundary goes through a per-bucket summary
table (one row per key and bucket, tiny next to the data) with its own window
by key, and is joined back on (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 60_000


def time_bucket(ts: Column, bucket_ms: int = DEFAULT_BUCKET_MS) -> Column:
    """Order-preserving bucket of a timestamp: whole ``bucket_ms`` slices since the epoch."""
    return F.floor(F.unix_millis(ts) / bucket_ms)


def with_next(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    name: str = "next",
) -> DataFrame:
    """Adds ``name``: a struct of the ``carry`` columns of the following row of the same key.

    Rows are ordered by ``order`` within each key; ``bucket`` must be
    non-decreasing in that order. The last row of a key gets null.
    """
    key, order, carry = list(key), list(order), list(carry)
    b = df.withColumn("_bucket", bucket)
    w_in = Window.partitionBy(*key, "_bucket").orderBy(*order)
    b = b.withColumn("_lead", F.lead(F.struct(*carry)).over(w_in))
    extra = [c for c in carry if c not in order]
    firsts = b.groupBy(*key, "_bucket").agg(F.min(F.struct(*order, *extra)).alias("_first"))
    w_b = Window.partitionBy(*key).orderBy("_bucket")
    nxt_bucket = firsts.select(
        *key,
        "_bucket",
        F.lead(F.struct(*[F.col(f"_first.{c}").alias(c) for c in carry])).over(w_b).alias("_next_bucket"),
    )
    return (
        b.join(nxt_bucket, [*key, "_bucket"], "left")
        .withColumn(name, F.coalesce(F.col("_lead"), F.col("_next_bucket")))
        .drop("_lead", "_next_bucket", "_bucket")
    )


def carry_forward(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str | Sequence[str],
    bucket: Column,
    name: str | Sequence[str] | None = None,
) -> DataFrame:
    """Adds, per value column, the last non-null value at or before each row of its key (in ``order``).

    ``value`` is one column name or several; ``name`` the matching output name(s)
    (default ``<value>_so_far``). Each column is carried independently. To carry
    a value that may itself be null, wrap it in a struct first.
    """
    key, order = list(key), list(order)
    values = [value] if isinstance(value, str) else list(value)
    if name is None:
        names = [f"{v}_so_far" for v in values]
    else:
        names = [name] if isinstance(name, str) else list(name)
    b = df.withColumn("_bucket", bucket)
    w_in = Window.partitionBy(*key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for i, v in enumerate(values):
        b = b.withColumn(f"_in_{i}", F.last(v, ignorenulls=True).over(w_in))
    lasts = b.groupBy(*key, "_bucket").agg(
        *[
            F.max(F.when(F.col(v).isNotNull(), F.struct(*order, F.col(v).alias("_v")))).alias(f"_last_{i}")
            for i, v in enumerate(values)
        ]
    )
    w_b = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = lasts.select(
        *key,
        "_bucket",
        *[F.last(F.col(f"_last_{i}._v"), ignorenulls=True).over(w_b).alias(f"_before_{i}") for i in range(len(values))],
    )
    out = b.join(before, [*key, "_bucket"], "left")
    for i, n in enumerate(names):
        out = out.withColumn(n, F.coalesce(F.col(f"_in_{i}"), F.col(f"_before_{i}")))
    drop = ["_bucket"] + [f"_in_{i}" for i in range(len(values))] + [f"_before_{i}" for i in range(len(values))]
    return out.drop(*drop)
