"""Presence changes: items seen for the first time, and items no longer seen.

Drift reports (new routing keys on a queue, body fields that appear or vanish)
share one shape: daily counts of an item within a group, compared with the
days on which the group was observed at all.  An item *appeared* on its first
day when the group was already observed before; it *vanished* after its last
day when the group was still observed later.  Items present on the group's
first and last days are the steady set and produce no rows.

The input is an aggregate (one row per group, item and day), so its size is
bounded by the number of distinct items times days, not by the messages.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

APPEARED = "appeared"
VANISHED = "vanished"


def presence_changes(
    item_days: DataFrame,
    keys: Sequence[str],
    item: str,
    day: str = "day",
    count: str = "messages",
) -> DataFrame:
    """Rows (keys..., item, change, day, count) for every appearance and disappearance.

    ``item_days`` holds (keys..., item, day, count) with one row per group,
    item and day on which the item was seen; a row whose item is NULL only
    marks the group as observed that day.  For ``appeared`` the day is the
    item's first day and the count its count that day; for ``vanished`` the
    day is its last day and the count its count then.

    The group's first and last observed days come from a window over the
    daily rows, so the messages are read once; the per-item grouping that
    follows keeps the window's partitioning and adds no shuffle.
    """
    keys = list(keys)
    group = Window.partitionBy(*keys)
    spans = (
        item_days.select(
            *keys,
            item,
            day,
            count,
            F.min(day).over(group).alias("_group_first"),
            F.max(day).over(group).alias("_group_last"),
        )
        .where(F.col(item).isNotNull())
        .groupBy(*keys, item)
        .agg(
            F.min(day).alias("_first_seen"),
            F.max(day).alias("_last_seen"),
            F.min_by(count, day).alias("_first_count"),
            F.max_by(count, day).alias("_last_count"),
            F.min("_group_first").alias("_group_first"),
            F.max("_group_last").alias("_group_last"),
        )
    )
    change = F.array(
        F.when(
            F.col("_first_seen") > F.col("_group_first"),
            F.struct(
                F.lit(APPEARED).alias("change"),
                F.col("_first_seen").alias(day),
                F.col("_first_count").alias(count),
            ),
        ),
        F.when(
            F.col("_last_seen") < F.col("_group_last"),
            F.struct(
                F.lit(VANISHED).alias("change"),
                F.col("_last_seen").alias(day),
                F.col("_last_count").alias(count),
            ),
        ),
    )
    return (
        spans.select(*keys, item, F.explode(change).alias("_c"))
        .where(F.col("_c").isNotNull())
        .select(*keys, item, "_c.change", f"_c.{day}", f"_c.{count}")
    )
