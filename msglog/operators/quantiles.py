"""Exact order statistics per group without gathering a group into one task.

``percentile`` and ``median`` keep every value of a group in one buffer, so a
queue holding a third of the log would have to fit in one executor.  Here the
values are first counted per (group, value) with a partial aggregation, the
counts are accumulated in value order with the bucketed prefix of
:mod:`msglog.operators.ordering`, and the answer is the smallest value whose
running count reaches the wanted rank.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglog.operators.ordering import cumulative_sum


def lower_quantile(df: DataFrame, value: str, by: Sequence[str], q: float, out: str) -> DataFrame:
    """One row per group: the smallest ``value`` with at least ``q`` of the group's values at or below it.

    NULL values are ignored; a group with no value gets no row.  With
    ``q = 0.5`` this is the lower median.
    """
    if not 0 < q <= 1:
        raise ValueError("q must be in (0, 1]")
    by = list(by)
    values = df.select(*by, F.col(value).cast("long").alias("_v")).where(F.col("_v").isNotNull())
    counts = values.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy(*by).agg(F.sum("_n").alias("_total"))
    running = cumulative_sum(counts, "_n", by=by, order="_v", out="_cum")
    need = F.ceil(F.col("_total") * F.lit(q))
    return (
        running.join(totals, by)
        .where(F.col("_cum") >= need)
        .groupBy(*by)
        .agg(F.min("_v").alias(out))
    )
