"""Publisher-centred jobs: enrichment, daily activity, sessions and heavy hitters.

The ``publisher_id`` header identifies the producing application.  Publisher
ids are skewed (a few send most messages), so nothing here groups a single
publisher's messages into one task: joins use the small publisher table,
counts aggregate partially, and sessions are found with bucketed windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.functions import decode as D
from msglog.operators.dedupe import distinct_values
from msglog.operators.ordering import previous_in_order, running_max_upto
from msglog.plans.common import DECODED_SQL, envelopes, messages, publisher_text
from msglog.tables import load


def n_rows():
    return F.count(F.lit(1))


def _with_publisher_id(msgs: DataFrame) -> DataFrame:
    text = publisher_text()
    return msgs.withColumn("__pub", text).withColumn(
        "publisher_id", F.when(F.col("__pub").rlike(r"^[+-]?[0-9]+$"), F.col("__pub").try_cast("bigint"))
    ).drop("__pub")


def enrich_with_publishers(msgs: DataFrame, publishers: DataFrame) -> DataFrame:
    """Left-join messages to the publisher named by their ``publisher_id`` header."""
    pubs = publishers.select("publisher_id", "app", "team", "region")
    return _with_publisher_id(msgs).join(pubs, "publisher_id", "left")


def publisher_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Each message with the app, team and region of its publisher (NULL if unknown)."""
    joined = enrich_with_publishers(messages(spark, folder, ["properties"]), load(spark, folder, "publishers"))
    return joined.select("stream", "offset", "publisher_id", "app", "team", "region")


_PUBLISHER_ID_SQL = (
    "CASE WHEN regexp_full_match(json_extract_string(properties, '$.publisher_id'), '[+-]?[0-9]+') "
    "THEN TRY_CAST(json_extract_string(properties, '$.publisher_id') AS BIGINT) END"
)

PUBLISHER_ENRICHMENT_SQL = f"""
SELECT m.stream, m."offset", m.publisher_id, p.app, p.team, p.region
FROM (SELECT stream, "offset", {_PUBLISHER_ID_SQL} AS publisher_id
      FROM (SELECT DISTINCT stream, "offset", properties FROM envelopes)) m
LEFT JOIN publishers p ON m.publisher_id = p.publisher_id
"""


def publisher_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, distinct publishers and raw body bytes per team and UTC day."""
    msgs = distinct_values(
        envelopes(spark, folder), F.col("timestamp_ms"), F.col("properties"), D.body_bytes().alias("size")
    )
    pubs = load(spark, folder, "publishers").select(
        "publisher_id", F.lower(F.trim("team")).alias("team_norm")
    )
    joined = _with_publisher_id(msgs).join(pubs.withColumn("matched", F.lit(True)), "publisher_id", "left")
    return joined.groupBy(F.col("team_norm").alias("team"), D.utc_day().alias("day")).agg(
        n_rows().alias("messages"),
        F.countDistinct(F.when(F.col("matched"), F.col("publisher_id"))).alias("publishers"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("body_bytes"),
    )


PUBLISHER_DAILY_ACTIVITY_SQL = f"""
SELECT lower(trim(p.team)) AS team, CAST(make_timestamp(m.timestamp_ms * 1000) AS DATE) AS day,
       count(*) AS messages, count(DISTINCT p.publisher_id) AS publishers,
       coalesce(sum(octet_length(m.body)), 0) AS body_bytes
FROM (SELECT timestamp_ms, body, {_PUBLISHER_ID_SQL} AS publisher_id
      FROM (SELECT DISTINCT stream, "offset", timestamp_ms, properties, body FROM envelopes)) m
LEFT JOIN publishers p ON m.publisher_id = p.publisher_id
GROUP BY 1, 2
"""

SESSION_GAP_MS = 5 * 60 * 1000
# Receive-time bucket for the bucketed windows: one hour.
_TIME_BUCKET_MS = 3_600_000


def sessions(events: DataFrame, key: str, ts_ms: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Activity sessions per ``key``: a gap of ``gap_ms`` or more starts a new one.

    Returns key, session_start_ms, session_end_ms, messages.  The previous
    message time and the running session start are computed per time bucket
    plus a prefix over bucket summaries, so a busy key is spread over many
    tasks; the final count per session aggregates partially.
    """
    prev = previous_in_order(
        events.select(key, ts_ms), ts_ms, by=[key], order=ts_ms, out="_prev", bucket_width=_TIME_BUCKET_MS
    )
    starts = prev.withColumn(
        "_start",
        F.when(F.col("_prev").isNull() | (F.col(ts_ms) - F.col("_prev") >= F.lit(gap_ms)), F.col(ts_ms)),
    )
    tagged = running_max_upto(starts, "_start", by=[key], order=ts_ms, out="session_start_ms", bucket_width=_TIME_BUCKET_MS)
    return tagged.groupBy(key, "session_start_ms").agg(
        F.max(ts_ms).alias("session_end_ms"), n_rows().alias("messages")
    )


def publisher_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each publisher's activity sessions, split by five idle minutes of receive time."""
    msgs = messages(spark, folder, ["timestamp_ms", "properties"]).select(
        publisher_text().alias("publisher"), "timestamp_ms"
    ).where(F.col("publisher").isNotNull())
    s = sessions(msgs, "publisher", "timestamp_ms")
    return s.select(
        "publisher",
        D.receive_timestamp("session_start_ms").alias("session_start"),
        D.receive_timestamp("session_end_ms").alias("session_end"),
        "messages",
    )


PUBLISHER_SESSIONS_SQL = """
WITH m AS (SELECT json_extract_string(properties, '$.publisher_id') AS publisher, timestamp_ms
           FROM (SELECT DISTINCT stream, "offset", timestamp_ms, properties FROM envelopes)
           WHERE json_extract_string(properties, '$.publisher_id') IS NOT NULL),
g AS (SELECT publisher, timestamp_ms,
             CASE WHEN lag(timestamp_ms) OVER w IS NULL OR timestamp_ms - lag(timestamp_ms) OVER w >= 300000 THEN 1 ELSE 0 END AS s
      FROM m WINDOW w AS (PARTITION BY publisher ORDER BY timestamp_ms)),
n AS (SELECT publisher, timestamp_ms, sum(s) OVER (PARTITION BY publisher ORDER BY timestamp_ms, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT publisher, make_timestamp(min(timestamp_ms) * 1000) AS session_start, make_timestamp(max(timestamp_ms) * 1000) AS session_end,
       count(*) AS messages
FROM n GROUP BY publisher, sid
"""

HEAVY_HITTER_SHARE = 0.05
# Reported when the estimate reaches 4.5% of messages: halfway between the
# share that must be reported (5%) and the share that must not (4%), far
# beyond the sketch's error.
_REPORT_SHARE = 0.045
# Items the frequent-items sketch tracks; its count error is at most about
# 3.5 / 10,000 of the messages.
_SKETCH_ITEMS = 10_000


def heavy_hitters(values: DataFrame, column: str) -> DataFrame:
    """Values carrying at least 5% of the non-NULL rows, with approximate counts.

    One aggregation pass: a frequent-items sketch per task, merged, next to
    the exact row count.
    """
    agg = values.where(F.col(column).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(`{column}`, 100, {_SKETCH_ITEMS})").alias("top"),
    )
    return (
        agg.select("n", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.col("n") * F.lit(_REPORT_SHARE))
        .select(F.col("t.item").alias(column), F.col("t.count").cast("long").alias("approx_messages"))
    )


def heavy_hitter_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Publishers sending at least 5% of all messages, found in one bounded-memory pass."""
    msgs = messages(spark, folder, ["properties"]).select(publisher_text().alias("publisher"))
    return heavy_hitters(msgs, "publisher")


def approx_distinct_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct publishers per routing key (HyperLogLog++, 1% error)."""
    msgs = messages(spark, folder, ["annotations", "properties"])
    return msgs.groupBy(D.routing_key().alias("routingKey")).agg(
        n_rows().alias("messages"),
        F.approx_count_distinct(publisher_text(), 0.01).alias("approx_publishers"),
    )


APPROX_DISTINCT_PUBLISHERS_SQL = f"""
SELECT routingKey, count(*) AS messages, count(DISTINCT headers['publisher_id']) AS approx_publishers
FROM ({DECODED_SQL}) GROUP BY routingKey
"""
