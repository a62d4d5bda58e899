"""Seeking by message count: the N-th distinct offset above a position.

A capped reader positioned after offset ``p`` takes, as its next batch, the
``N`` smallest offsets above ``p``.  Finding the end of that batch for many
positions at once would naively rank a whole queue's tail per position.
Instead offsets are counted per fixed-width bucket (a small histogram), a
running sum over the histogram finds the one bucket holding the N-th offset,
and only that bucket is ranked exactly.  The work per position is one bucket
plus the histogram, however long the queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msglog.operators.ordering import cumulative_sum

SEEK_BUCKET_WIDTH = 1 << 16


def _bucket(c, width: int):
    return F.floor(F.col(c) / F.lit(width)).cast("long")


def batch_end_after(
    offsets: DataFrame,
    starts: DataFrame,
    id_col: str,
    start: str = "start_after",
    n: str = "n",
    key: str = "stream",
    width: int = SEEK_BUCKET_WIDTH,
) -> DataFrame:
    """For each row of ``starts`` add ``end_offset`` and ``n_messages``.

    ``offsets`` holds distinct (key, offset) rows.  ``starts`` holds one row per
    ``id_col`` with its ``key``, a position ``start`` and a count ``n``.
    ``end_offset`` is the ``n``-th smallest offset above ``start`` in the key,
    or the largest one when fewer exist or ``n`` is NULL; NULL when there is
    none.  ``n_messages`` counts the offsets in ``(start, end_offset]``.
    """
    pts = offsets.select(key, "offset").withColumn("_b", _bucket("offset", width))
    hist = pts.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_cnt"), F.max("offset").alias("_bmax"))
    s = starts.select(id_col, key, F.col(start).alias("_start"), F.col(n).alias("_n")).withColumn(
        "_sb", F.floor((F.col("_start") + 1) / F.lit(width)).cast("long")
    )
    # Offsets above the start inside the start's own bucket.
    partial = (
        s.join(pts.withColumnRenamed("_b", "_sb"), [key, "_sb"])
        .where(F.col("offset") > F.col("_start"))
        .groupBy(id_col, "_sb")
        .agg(F.count(F.lit(1)).alias("_cnt"), F.max("offset").alias("_bmax"))
        .withColumnRenamed("_sb", "_b")
    )
    full = s.join(hist, key).where(F.col("_b") > F.col("_sb")).select(id_col, "_b", "_cnt", "_bmax")
    per_bucket = cumulative_sum(partial.unionByName(full), "_cnt", by=[id_col], order="_b", out="_cum")
    need = s.select(id_col, key, "_start", "_n")
    reached = (
        per_bucket.join(need, id_col)
        .where(F.col("_n").isNotNull() & (F.col("_cum") >= F.col("_n")))
        .groupBy(id_col)
        .agg(F.min_by(F.struct("_b", (F.col("_cum") - F.col("_cnt")).alias("_before")), F.col("_b")).alias("_t"))
        .select(id_col, F.col("_t._b").alias("_tb"), F.col("_t._before").alias("_before"))
    )
    totals = per_bucket.groupBy(id_col).agg(F.sum("_cnt").alias("_total"), F.max("_bmax").alias("_tail"))
    # Exact rank inside the one bucket that holds the n-th offset.
    target = need.join(reached, id_col)
    w = Window.partitionBy(id_col).orderBy("offset")
    exact = (
        target.join(pts.withColumnRenamed("_b", "_tb"), [key, "_tb"])
        .where(F.col("offset") > F.col("_start"))
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == F.col("_n") - F.col("_before"))
        .select(id_col, F.col("offset").alias("_nth"))
    )
    return (
        starts.join(totals, id_col, "left")
        .join(exact, id_col, "left")
        .withColumn("end_offset", F.coalesce("_nth", "_tail").cast("long"))
        .withColumn(
            "n_messages",
            F.when(F.col("_nth").isNotNull(), F.col(n)).otherwise(F.coalesce("_total", F.lit(0))).cast("long"),
        )
        .drop("_total", "_tail", "_nth")
    )
