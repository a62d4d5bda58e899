"""Order-dependent computations over very long queues without one giant task.

A window partitioned only by queue would put a whole queue into one task.
Instead the order column is cut into fixed-width buckets: window functions run
per (queue, bucket), each bucket contributes one summary row, and a prefix over
the (small) summary table carries the state across buckets.  Bucket summaries
are joined back on (queue, bucket), which is the partitioning the per-bucket
window already has, so the large side is shuffled exactly once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of an offset bucket.  A bucket holds at most this many distinct
# offsets, which bounds the rows any single window task sorts.
DEFAULT_BUCKET_WIDTH = 1 << 16

BUCKET = "_bucket"


def _bucket(order: str, width: int) -> Column:
    return F.floor(F.col(order) / F.lit(width)).cast("long")


def rank_in_order(
    df: DataFrame,
    by: Sequence[str] = ("stream",),
    order: str = "offset",
    out: str = "rank",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` within ``by``.

    ``df`` must hold each (by, order) value once (see ``distinct_messages``), and
    ``order`` must be an integer column such as an offset.
    """
    by = list(by)
    local_w = Window.partitionBy(*by, BUCKET).orderBy(order)
    local = df.withColumn(BUCKET, _bucket(order, bucket_width)).withColumn(
        "_local", F.row_number().over(local_w)
    )
    counts = local.groupBy(*by, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    prior_w = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix = counts.select(*by, BUCKET, F.coalesce(F.sum("_n").over(prior_w), F.lit(0)).alias("_before"))
    return (
        local.join(prefix, [*by, BUCKET])
        .withColumn(out, (F.col("_before") + F.col("_local")).cast("long"))
        .drop(BUCKET, "_local", "_before")
    )


def running_max_before(
    df: DataFrame,
    value: str,
    by: Sequence[str] = ("stream",),
    order: str = "offset",
    out: str = "max_before",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a lower ``order`` in ``by``.

    NULL values are ignored; ``out`` is NULL when no lower row has a value.
    """
    by = list(by)
    w_local = Window.partitionBy(*by, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn(BUCKET, _bucket(order, bucket_width)).withColumn(
        "_local_max", F.max(value).over(w_local)
    )
    totals = local.groupBy(*by, BUCKET).agg(F.max(value).alias("_bmax"))
    prior_w = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*by, BUCKET, F.max("_bmax").over(prior_w).alias("_prior_max"))
    return (
        local.join(prefix, [*by, BUCKET])
        .withColumn(out, F.greatest("_local_max", "_prior_max"))
        .drop(BUCKET, "_local_max", "_prior_max")
    )


def previous_in_order(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: str,
    out: str,
    bucket_width: int,
) -> DataFrame:
    """Add ``out``: ``value`` of the row just before in ``order`` within ``by``.

    Works like ``lag(value)`` over ``partitionBy(by).orderBy(order)`` but with the
    per-bucket technique, so a hot key never lands in a single task.  ``order``
    must be numeric and unique within ``by``; ties are broken by ``value``.
    """
    by = list(by)
    w_local = Window.partitionBy(*by, BUCKET).orderBy(order, value)
    local = (
        df.withColumn(BUCKET, _bucket(order, bucket_width))
        .withColumn("_local_prev", F.lag(value).over(w_local))
        .withColumn("_local_rn", F.row_number().over(w_local))
    )
    lasts = local.groupBy(*by, BUCKET).agg(F.max_by(value, F.struct(order, value)).alias("_blast"))
    prior_w = Window.partitionBy(*by).orderBy(BUCKET)
    prefix = lasts.select(*by, BUCKET, F.lag("_blast").over(prior_w).alias("_prior_last"))
    return (
        local.join(prefix, [*by, BUCKET])
        .withColumn(out, F.when(F.col("_local_rn") == 1, F.col("_prior_last")).otherwise(F.col("_local_prev")))
        .drop(BUCKET, "_local_prev", "_local_rn", "_prior_last")
    )


def cumulative_sum(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: str,
    out: str = "cum",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows with ``order`` at or below this row's.

    ``order`` must be numeric and unique within ``by`` (for example a value
    column after grouping by it), so the frame is exactly the rows up to here.
    """
    by = list(by)
    w_local = Window.partitionBy(*by, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn(BUCKET, _bucket(order, bucket_width)).withColumn(
        "_local_sum", F.sum(value).over(w_local)
    )
    totals = local.groupBy(*by, BUCKET).agg(F.sum(value).alias("_bsum"))
    prior_w = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*by, BUCKET, F.coalesce(F.sum("_bsum").over(prior_w), F.lit(0)).alias("_prior"))
    return (
        local.join(prefix, [*by, BUCKET])
        .withColumn(out, F.col("_local_sum") + F.col("_prior"))
        .drop(BUCKET, "_local_sum", "_prior")
    )


def running_max_upto(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: str,
    out: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows whose ``order`` is at or below this row's.

    Rows tied on ``order`` see each other (a range frame), so ties never split.
    """
    by = list(by)
    w_local = Window.partitionBy(*by, BUCKET).orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    local = df.withColumn(BUCKET, _bucket(order, bucket_width)).withColumn(
        "_local_max", F.max(value).over(w_local)
    )
    totals = local.groupBy(*by, BUCKET).agg(F.max(value).alias("_bmax"))
    prior_w = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*by, BUCKET, F.max("_bmax").over(prior_w).alias("_prior_max"))
    return (
        local.join(prefix, [*by, BUCKET])
        .withColumn(out, F.greatest("_local_max", "_prior_max"))
        .drop(BUCKET, "_local_max", "_prior_max")
    )
