"""Approximate answers in bounded memory: quantiles, distinct counts and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.functions import decode as D
from msglog.operators.dedupe import distinct_values
from msglog.plans.common import envelopes, messages


def body_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of raw body size per queue.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with
    accuracy 10,000 the rank error is at most 0.01% of the queue's messages.
    """
    msgs = distinct_values(envelopes(spark, folder).where(F.col("body").isNotNull()), D.body_bytes().cast("long").alias("size"))
    q = msgs.groupBy("stream").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("size", [0.5, 0.9, 0.99], 10_000).alias("q"),
    )
    return q.select(
        "stream", "messages",
        F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"),
    )


def approx_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: messages with a correlation id and the approximate distinct order count."""
    msgs = messages(spark, folder, ["timestamp_ms", "properties"]).select(
        D.utc_day().alias("day"), D.header("correlation_id").alias("order")
    ).where(F.col("order").isNotNull())
    return msgs.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("order", 0.005).alias("approx_orders"),
    )


APPROX_DAILY_ORDERS_SQL = """
SELECT CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, count(*) AS messages,
       count(DISTINCT json_extract_string(properties, '$.correlation_id')) AS approx_orders
FROM (SELECT DISTINCT stream, "offset", timestamp_ms, properties FROM envelopes)
WHERE json_extract_string(properties, '$.correlation_id') IS NOT NULL
GROUP BY 1
"""

_TWO_63 = float(2**63)


def keep_with_probability(fraction: float, seed: int):
    """A per-message coin flip from a hash of (stream, offset, seed).

    Copies of an offset hash alike, so they are kept or dropped together, and
    the same seed and input always give the same sample.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    h = F.xxhash64(F.col("stream"), F.col("offset"), F.lit(seed))
    u = (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")) / F.lit(_TWO_63)
    return u < F.lit(fraction)


def sample_messages(envelope: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Uniform Bernoulli sample of distinct messages, as decoded public rows."""
    from msglog.operators.dedupe import distinct_messages

    picked = distinct_messages(envelope.where(keep_with_probability(fraction, seed)))
    return D.to_rows(picked, include_offset=True, include_stream=True, on_bad_body="null")


def sampled_messages(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible 10% sample of messages for inspection."""
    from msglog.plans.common import envelopes

    return sample_messages(envelopes(spark, folder), fraction, seed)
