"""Capped micro-batches: cutting a queue's offsets into batches of at most N.

A stream reader with cap N takes, on each trigger, the next N distinct offsets
after its position (fewer at the tail, none when idle).  Over an archived log
the whole sequence of batches is therefore determined by the offsets alone:
batch ``b`` holds the offsets ranked ``b*N + 1 .. (b+1)*N`` after the start.
These functions compute that plan in one distributed pass, without a window
over the whole queue.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglog.operators.ordering import DEFAULT_BUCKET_WIDTH, rank_in_order


def assign_batches(
    offsets: DataFrame,
    cap: Optional[int],
    by: Sequence[str] = ("stream",),
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``batch_id`` (from 0) and ``rank`` to rows holding distinct offsets.

    With no cap (``None`` or ``<= 0``) every offset falls into batch 0.
    """
    ranked = rank_in_order(offsets, by=by, order="offset", out="rank", bucket_width=bucket_width)
    if cap is None or cap <= 0:
        return ranked.withColumn("batch_id", F.lit(0).cast("long"))
    return ranked.withColumn("batch_id", F.floor((F.col("rank") - 1) / F.lit(cap)).cast("long"))


def batch_plan(
    offsets: DataFrame,
    cap: Optional[int],
    by: Sequence[str] = ("stream",),
    start_after: int = -1,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """One row per batch: ``by``, batch_id, start_after, end_offset, n_messages.

    ``offsets`` holds distinct (by, offset) rows; only offsets above
    ``start_after`` are planned.  The previous batch's end is found with an
    equi-join on ``batch_id - 1`` over the small per-batch table, never with a
    window over the queue.
    """
    by = list(by)
    pending = offsets.select(*by, "offset").where(F.col("offset") > F.lit(start_after))
    batched = assign_batches(pending, cap, by=by, bucket_width=bucket_width)
    per_batch = batched.groupBy(*by, "batch_id").agg(
        F.max("offset").alias("end_offset"), F.count(F.lit(1)).alias("n_messages")
    )
    prev = per_batch.select(
        *by, (F.col("batch_id") + 1).alias("batch_id"), F.col("end_offset").alias("start_after")
    )
    return (
        per_batch.join(prev, [*by, "batch_id"], "left")
        .select(
            *by,
            "batch_id",
            F.coalesce("start_after", F.lit(start_after)).cast("long").alias("start_after"),
            "end_offset",
            "n_messages",
        )
    )
