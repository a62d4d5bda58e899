"""Describing the archived log: queues, routing keys, headers and bodies.

Every job works over distinct (stream, offset) messages and aggregates with
built-in functions, so each is one scan, one shuffle to drop copies and one
partially-aggregated shuffle for the grouping.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglog.functions import decode as D
from msglog.functions.bodies import is_json_object
from msglog.functions.text import EDGE_SPACE_PATTERN, simple_lower, trim_space
from msglog.operators.dedupe import distinct_messages, distinct_values
from msglog.operators.drift import presence_changes
from msglog.operators.ordering import previous_in_order
from msglog.operators.ranges import select_queue
from msglog.plans.common import (
    BODY_TEXT_SQL,
    DECODED_SQL,
    HEADERS_MAP_SQL,
    ROUTING_KEY_SQL,
    envelopes,
    messages,
    publisher_text,
)

def n_rows():
    return F.count(F.lit(1))


def routing_key_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per routing key: messages, distinct publishers and decoded body bytes."""
    msgs = distinct_values(
        envelopes(spark, folder), D.routing_key().alias("routingKey"), publisher_text().alias("publisher"),
        F.octet_length(D.body_text(on_bad_body="null")).alias("bytes"),
    )
    return msgs.groupBy("routingKey").agg(
        n_rows().alias("messages"),
        F.countDistinct("publisher").alias("distinct_publishers"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("body_bytes"),
    )


ROUTING_KEY_SUMMARY_SQL = f"""
SELECT routingKey, count(*) AS messages,
       count(DISTINCT headers['publisher_id']) AS distinct_publishers,
       coalesce(sum(strlen(body_text)), 0) AS body_bytes
FROM ({DECODED_SQL})
GROUP BY routingKey
"""


def queue_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue: offset range, messages, receive-time span and distinct routing keys."""
    msgs = messages(spark, folder, ["timestamp_ms", "annotations"])
    return msgs.groupBy("stream").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        n_rows().alias("messages"),
        D.receive_timestamp(F.min("timestamp_ms")).alias("first_received"),
        D.receive_timestamp(F.max("timestamp_ms")).alias("last_received"),
        F.countDistinct(D.routing_key()).alias("routing_keys"),
    )


QUEUE_CATALOG_SQL = f"""
SELECT stream, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       make_timestamp(min(timestamp_ms) * 1000) AS first_received,
       make_timestamp(max(timestamp_ms) * 1000) AS last_received,
       count(DISTINCT {ROUTING_KEY_SQL}) AS routing_keys
FROM (SELECT DISTINCT stream, "offset", timestamp_ms, annotations FROM envelopes)
GROUP BY stream
"""

DEFAULT_SELECTED_QUEUE = "notificações"


def select_messages(envelope: DataFrame, queue: str, on_bad_body: str = "fail") -> DataFrame:
    """Decoded messages of one queue (exact name match; the name is required)."""
    rows = distinct_messages(select_queue(envelope, queue))
    return D.to_rows(rows, include_offset=True, on_bad_body=on_bad_body)


def queue_selection(spark: SparkSession, folder: str, queue: str = DEFAULT_SELECTED_QUEUE) -> DataFrame:
    """The messages of one named queue, decoded."""
    return select_messages(envelopes(spark, folder), queue, on_bad_body="null")


QUEUE_SELECTION_SQL = f"""
SELECT "offset", routingKey, headers, body_text AS body, receiveTimestamp
FROM ({DECODED_SQL}) WHERE stream = '{DEFAULT_SELECTED_QUEUE}'
"""


def offset_gaps(offsets: DataFrame, stride: int = 1) -> DataFrame:
    """Runs of missing offsets between consecutive present ones, per stream."""
    with_prev = previous_in_order(
        offsets.select("stream", "offset"), "offset", by=["stream"], order="offset",
        out="gap_after", bucket_width=1 << 16,
    )
    return with_prev.where(F.col("offset") - F.col("gap_after") > F.lit(stride)).select(
        "stream",
        "gap_after",
        F.col("offset").alias("gap_before"),
        (F.floor((F.col("offset") - F.col("gap_after")) / F.lit(stride)) - 1).cast("long").alias("missing"),
    )


def offset_gap_report(spark: SparkSession, folder: str, stride: int = 1) -> DataFrame:
    """Missing offset runs in each queue's archive."""
    return offset_gaps(messages(spark, folder, []), stride)


OFFSET_GAP_REPORT_SQL = """
SELECT stream, gap_after, gap_before, (gap_before - gap_after) // 1 - 1 AS missing FROM (
  SELECT stream, lag("offset") OVER (PARTITION BY stream ORDER BY "offset") AS gap_after, "offset" AS gap_before
  FROM (SELECT DISTINCT stream, "offset" FROM envelopes))
WHERE gap_before - gap_after > 1
"""


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue: rows, distinct offsets, redelivered offsets and producer-retried messages."""
    env = envelopes(spark, folder)
    per_offset = env.groupBy("stream", "offset").agg(n_rows().alias("copies"))
    copies = per_offset.groupBy("stream").agg(
        F.sum("copies").cast("long").alias("rows"),
        n_rows().alias("distinct_offsets"),
        F.count(F.when(F.col("copies") > 1, True)).alias("redelivered_offsets"),
    )
    ids = (
        messages(spark, folder, ["properties"])
        .select("stream", "offset", D.header("message_id").alias("message_id"))
        .where(F.col("message_id").isNotNull())
    )
    retried = (
        ids.groupBy("stream", "message_id")
        .agg(F.countDistinct("offset").alias("n"))
        .where(F.col("n") > 1)
        .groupBy("stream")
        .agg(n_rows().alias("retried_messages"))
    )
    return copies.join(retried, "stream", "left").select(
        "stream", "rows", "distinct_offsets", "redelivered_offsets",
        F.coalesce("retried_messages", F.lit(0)).cast("long").alias("retried_messages"),
    )


REDELIVERY_REPORT_SQL = """
WITH c AS (SELECT stream, "offset", count(*) AS copies FROM envelopes GROUP BY 1, 2),
     r AS (SELECT stream, count(*) AS retried_messages FROM (
             SELECT stream, json_extract_string(properties, '$.message_id') AS mid, count(DISTINCT "offset") AS n
             FROM (SELECT DISTINCT stream, "offset", properties FROM envelopes)
             WHERE json_extract_string(properties, '$.message_id') IS NOT NULL GROUP BY 1, 2) WHERE n > 1 GROUP BY 1)
SELECT c.stream, sum(copies) AS rows, count(*) AS distinct_offsets,
       count(*) FILTER (WHERE copies > 1) AS redelivered_offsets, coalesce(any_value(r.retried_messages), 0) AS retried_messages
FROM c LEFT JOIN r ON c.stream = r.stream GROUP BY c.stream
"""

_EDGE_SPACE = EDGE_SPACE_PATTERN


def normal_routing_key(rk):
    """Trimmed of edge white space, then lower-cased by simple case mapping."""
    return simple_lower(trim_space(rk))


def routing_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Routing keys that differ from another key only by case or edge white space."""
    keys = (
        messages(spark, folder, ["annotations"])
        .select(D.routing_key().alias("routingKey"))
        .where(F.col("routingKey").isNotNull())
        .groupBy("routingKey")
        .agg(n_rows().alias("messages"))
        .withColumn("normal", normal_routing_key(F.col("routingKey")))
    )
    shared = keys.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("normal")))
    return shared.where(F.col("_n") > 1).select("normal", "routingKey", "messages")


ROUTING_KEY_VARIANTS_SQL = f"""
WITH k AS (SELECT rk AS routingKey, lower(regexp_replace(rk, '{_EDGE_SPACE}', '', 'g')) AS normal, count(*) AS messages
           FROM (SELECT {ROUTING_KEY_SQL} AS rk FROM (SELECT DISTINCT stream, "offset", annotations FROM envelopes))
           WHERE rk IS NOT NULL GROUP BY rk)
SELECT normal, routingKey, messages FROM k
WHERE normal IN (SELECT normal FROM k GROUP BY normal HAVING count(*) > 1)
"""


def header_key_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue and header key: messages carrying it, NULL values and distinct values."""
    entries = messages(spark, folder, ["properties"]).select(
        "stream", F.explode(D.headers_map()).alias("key", "value")
    )
    return entries.groupBy("stream", "key").agg(
        n_rows().alias("messages"),
        F.count(F.when(F.col("value").isNull(), True)).alias("null_values"),
        F.countDistinct("value").alias("distinct_values"),
    )


HEADER_KEY_INVENTORY_SQL = f"""
SELECT stream, e.key AS key, count(*) AS messages, count(*) FILTER (WHERE e.value IS NULL) AS null_values,
       count(DISTINCT e.value) AS distinct_values
FROM (SELECT stream, unnest(map_entries({HEADERS_MAP_SQL})) AS e
      FROM (SELECT DISTINCT stream, "offset", properties FROM envelopes))
GROUP BY stream, e.key
"""


def top_routing_keys(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` busiest routing keys of each queue (ties by key, ascending)."""
    counts = (
        messages(spark, folder, ["annotations"])
        .select("stream", D.routing_key().alias("routingKey"))
        .where(F.col("routingKey").isNotNull())
        .groupBy("stream", "routingKey")
        .agg(n_rows().alias("messages"))
    )
    w = Window.partitionBy("stream").orderBy(F.desc("messages"), F.asc("routingKey"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("stream", F.col("rank").cast("int"), "routingKey", "messages")
    )


TOP_ROUTING_KEYS_SQL = f"""
SELECT stream, CAST(rank AS INTEGER) AS rank, routingKey, messages FROM (
  SELECT stream, routingKey, messages, row_number() OVER (PARTITION BY stream ORDER BY messages DESC, routingKey ASC) AS rank
  FROM (SELECT stream, rk AS routingKey, count(*) AS messages
        FROM (SELECT stream, {ROUTING_KEY_SQL} AS rk FROM (SELECT DISTINCT stream, "offset", annotations FROM envelopes))
        WHERE rk IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""


def body_size_by_routing_key(spark: SparkSession, folder: str) -> DataFrame:
    """Raw body size statistics per queue and routing key."""
    msgs = distinct_values(
        envelopes(spark, folder).where(F.col("body").isNotNull()), D.routing_key().alias("routingKey"), D.body_bytes().cast("long").alias("size")
    )
    size = F.col("size")
    return msgs.groupBy("stream", "routingKey").agg(
        n_rows().alias("messages"),
        F.min(size).alias("min_bytes"),
        F.max(size).alias("max_bytes"),
        F.sum(size).alias("total_bytes"),
        (F.sum(size) / n_rows()).alias("mean_bytes"),
        F.count(F.when(size > 4096, True)).alias("over_4k"),
    )


BODY_SIZE_BY_ROUTING_KEY_SQL = f"""
SELECT stream, {ROUTING_KEY_SQL} AS routingKey, count(*) AS messages, min(octet_length(body)) AS min_bytes,
       max(octet_length(body)) AS max_bytes, sum(octet_length(body)) AS total_bytes,
       sum(octet_length(body)) / count(*) AS mean_bytes, count(*) FILTER (WHERE octet_length(body) > 4096) AS over_4k
FROM (SELECT DISTINCT stream, "offset", annotations, body FROM envelopes)
WHERE body IS NOT NULL
GROUP BY 1, 2
"""


def body_json_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue and content type: messages, bodies that are JSON objects, and the rest."""
    msgs = distinct_values(
        envelopes(spark, folder), D.header("content_type").alias("content_type"), is_json_object(D.body_text(on_bad_body="null")).alias("valid")
    )
    valid = F.col("valid")
    return msgs.groupBy("stream", "content_type").agg(
        n_rows().alias("messages"),
        F.count(F.when(valid, True)).alias("json_objects"),
        F.count(F.when(~valid, True)).alias("invalid"),
    )


BODY_JSON_VALIDITY_SQL = f"""
SELECT stream, content_type, count(*) AS messages, count(*) FILTER (WHERE ok) AS json_objects,
       count(*) FILTER (WHERE NOT ok) AS invalid
FROM (SELECT stream, headers['content_type'] AS content_type,
             coalesce(body_text IS NOT NULL AND json_valid(body_text) AND try(json_type(body_text)) = 'OBJECT', false) AS ok
      FROM ({DECODED_SQL}))
GROUP BY 1, 2
"""

DEFAULT_SEARCH_TERM = "Grün"


def search_bodies(envelope: DataFrame, term: str) -> DataFrame:
    """Messages whose lower-cased body contains the lower-cased ``term``."""
    if not term:
        raise ValueError("search term must not be empty")
    pos = F.instr(simple_lower(D.body_text(on_bad_body="null")), simple_lower(F.lit(term))).cast("int")
    return distinct_values(envelope.where(pos > 0), D.routing_key().alias("routingKey"), pos.alias("position"))


def body_search(spark: SparkSession, folder: str, term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    """Case-insensitive search of all bodies for a term."""
    return search_bodies(envelopes(spark, folder), term)


BODY_SEARCH_SQL = f"""
SELECT stream, "offset", routingKey, CAST(strpos(lower(body_text), lower('{DEFAULT_SEARCH_TERM}')) AS INTEGER) AS position
FROM ({DECODED_SQL})
WHERE strpos(lower(body_text), lower('{DEFAULT_SEARCH_TERM}')) > 0
"""

DEFAULT_SEEK_INSTANT = dt.datetime(2025, 3, 8, 12, 0, 0, tzinfo=dt.timezone.utc)


def first_offset_at(envelope: DataFrame, instant: dt.datetime) -> DataFrame:
    """Per queue, the smallest offset received at or after ``instant``."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    ms = int(instant.timestamp() * 1000)
    hits = envelope.select("stream", "offset", "timestamp_ms").where(F.col("timestamp_ms") >= F.lit(ms))
    first = hits.groupBy("stream").agg(F.min(F.struct("offset", "timestamp_ms")).alias("m"))
    return first.select("stream", F.col("m.offset").alias("offset"), D.receive_timestamp("m.timestamp_ms").alias("receiveTimestamp"))


def offset_for_time(spark: SparkSession, folder: str, instant: dt.datetime = DEFAULT_SEEK_INSTANT) -> DataFrame:
    """Seek by time: first offset of each queue received at or after an instant."""
    return first_offset_at(envelopes(spark, folder), instant)


OFFSET_FOR_TIME_SQL = f"""
SELECT stream, min("offset") AS "offset", make_timestamp(arg_min(timestamp_ms, "offset") * 1000) AS receiveTimestamp
FROM envelopes WHERE timestamp_ms >= {int(DEFAULT_SEEK_INSTANT.timestamp() * 1000)}
GROUP BY stream
"""


def routing_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue, routing keys seen for the first time and keys no longer seen.

    A key *appeared* on its first UTC day when the queue already had messages
    on an earlier day; it *vanished* after its last day when the queue still
    had messages on a later day.  New keys point at producer releases or
    mistakes (a case or white-space variant), vanished ones at retired
    producers.  Messages without a string routing key still count as the
    queue being observed that day.
    """
    msgs = messages(spark, folder, ["timestamp_ms", "annotations"])
    daily = msgs.groupBy("stream", D.routing_key().alias("routingKey"), D.utc_day().alias("day")).agg(
        n_rows().alias("messages")
    )
    return presence_changes(daily, ["stream"], "routingKey")


def _drift_sql(daily: str, keys: str, item: str, observed: str) -> str:
    """DuckDB: appearances and disappearances of ``item`` within groups ``keys``."""
    on = " AND ".join(f"s.{k} IS NOT DISTINCT FROM e.{k}" for k in keys.split(", "))
    cols = ", ".join(f"s.{k}" for k in keys.split(", "))
    return f"""
WITH daily AS ({daily}),
ext AS (SELECT {keys}, min(day) AS g_first, max(day) AS g_last FROM ({observed}) GROUP BY ALL),
spans AS (SELECT {keys}, {item}, min(day) AS first_seen, max(day) AS last_seen,
                 arg_min(messages, day) AS first_count, arg_max(messages, day) AS last_count
          FROM daily WHERE {item} IS NOT NULL GROUP BY ALL)
SELECT {cols}, s.{item}, 'appeared' AS change, s.first_seen AS day, s.first_count AS messages
FROM spans s JOIN ext e ON {on} WHERE s.first_seen > e.g_first
UNION ALL
SELECT {cols}, s.{item}, 'vanished' AS change, s.last_seen AS day, s.last_count AS messages
FROM spans s JOIN ext e ON {on} WHERE s.last_seen < e.g_last
"""


ROUTING_KEY_DRIFT_SQL = _drift_sql(
    f"""SELECT stream, {ROUTING_KEY_SQL} AS routingKey,
           CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, count(*) AS messages
    FROM (SELECT DISTINCT stream, "offset", timestamp_ms, annotations FROM envelopes)
    GROUP BY ALL""",
    "stream",
    "routingKey",
    "SELECT stream, day FROM daily",
)


def body_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue and routing key, top-level body fields that appear or vanish.

    Only bodies that are one JSON object count.  A field *appeared* on its
    first UTC day when the (queue, routing key) already had JSON bodies on an
    earlier day, and *vanished* after its last day when such bodies kept
    arriving later: a producer's schema change, caught before consumers start
    rejecting its messages.  ``messages`` is how many bodies carried the field
    on that day.  Messages without a string routing key form their own group.
    """
    text = D.body_text(on_bad_body="null")
    bodies = distinct_values(
        envelopes(spark, folder),
        D.routing_key().alias("routingKey"),
        D.utc_day().alias("day"),
        F.when(is_json_object(text), F.array_distinct(F.json_object_keys(text))).alias("fields"),
    ).where(F.col("fields").isNotNull())
    keys = ["stream", "routingKey"]
    # An empty object still marks its group as observed: it yields one NULL field.
    daily = (
        bodies.select(*keys, "day", F.explode_outer("fields").alias("field"))
        .groupBy(*keys, "field", "day")
        .agg(n_rows().alias("messages"))
    )
    return presence_changes(daily, keys, "field")


BODY_SCHEMA_DRIFT_SQL = f"""
WITH bodies AS (
    SELECT stream, routingKey, CAST(receiveTimestamp AS DATE) AS day, body_text
    FROM ({DECODED_SQL})
    WHERE body_text IS NOT NULL AND json_valid(body_text) AND try(json_type(body_text)) = 'OBJECT')
""" + _drift_sql(
    """SELECT stream, routingKey, field, day, count(*) AS messages
    FROM (SELECT stream, routingKey, day, unnest(list_distinct(json_keys(body_text))) AS field FROM bodies)
    GROUP BY ALL""",
    "stream, routingKey",
    "field",
    "SELECT stream, routingKey, day FROM bodies",
).replace("WITH daily AS", ", daily AS", 1)
