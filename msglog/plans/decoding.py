"""Decoding jobs: public rows and each of their columns, over the whole log.

All jobs first keep one copy per (stream, offset) and then decode with the
column functions of :mod:`msglog.functions.decode`; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from msglog.functions import decode as D
from msglog.operators.dedupe import distinct_messages
from msglog.plans.common import (
    BODY_TEXT_SQL,
    DECODED_SQL,
    DISTINCT_ENVELOPES_SQL,
    HEADERS_MAP_SQL,
    ROUTING_KEY_SQL,
    envelopes,
    messages,
)
from msglog.schema import ENVELOPE_SCHEMA
from msglog.session import work_dir


def decode_messages(envelope: DataFrame, on_bad_body: str = "fail") -> DataFrame:
    """One public row per distinct (stream, offset), keeping stream and offset."""
    return D.to_rows(distinct_messages(envelope), include_offset=True, include_stream=True, on_bad_body=on_bad_body)


def message_rows(spark: SparkSession, folder: str, on_bad_body: str = "null") -> DataFrame:
    """Every archived message as a public row with its queue and offset."""
    return decode_messages(envelopes(spark, folder), on_bad_body=on_bad_body)


MESSAGE_ROWS_SQL = f"""
SELECT stream, "offset", routingKey, headers, body_text AS body, receiveTimestamp
FROM ({DECODED_SQL})
"""


def routing_key(spark: SparkSession, folder: str) -> DataFrame:
    """The routing key of every message; NULL for anything but a JSON string."""
    return messages(spark, folder, ["annotations"]).select(
        "stream", "offset", D.routing_key().alias("routingKey")
    )


ROUTING_KEY_ONLY_SQL = f"""
SELECT stream, "offset", {ROUTING_KEY_SQL} AS routingKey
FROM (SELECT DISTINCT stream, "offset", annotations FROM envelopes)
"""


def headers_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every application property of every message as (key, text value)."""
    return messages(spark, folder, ["properties"]).select(
        "stream", "offset", F.explode(D.headers_map()).alias("key", "value")
    )


HEADERS_ENTRIES_SQL = f"""
SELECT stream, "offset", e.key AS key, e.value AS value
FROM (SELECT stream, "offset", unnest(map_entries({HEADERS_MAP_SQL})) AS e
      FROM (SELECT DISTINCT stream, "offset", properties FROM envelopes))
"""


def headers_json(spark: SparkSession, folder: str) -> DataFrame:
    """Headers as one compact JSON text column with sorted keys."""
    return messages(spark, folder, ["properties"]).select(
        "stream", "offset", D.headers_json(D.headers_map()).alias("header")
    )


# Keys sorted by code point; values as JSON strings or null; compact form.
HEADERS_JSON_SQL = f"""
SELECT stream, "offset",
  CASE WHEN h IS NULL THEN NULL
       WHEN cardinality(h) = 0 THEN '{{}}'
       ELSE '{{' || array_to_string(list_transform(list_sort(map_keys(h)),
              lambda k: to_json(k) || ':' || CASE WHEN h[k] IS NULL THEN 'null' ELSE to_json(h[k]) END), ',') || '}}'
  END AS header
FROM (SELECT stream, "offset", {HEADERS_MAP_SQL} AS h
      FROM (SELECT DISTINCT stream, "offset", properties FROM envelopes))
"""


def body_text_frame(envelope: DataFrame, on_bad_body: str = "fail") -> DataFrame:
    good = D.is_data_body()
    return distinct_messages(envelope, ["body_kind", "body"]).select(
        "stream",
        "offset",
        D.body_text(on_bad_body=on_bad_body).alias("body"),
        F.when(good, D.body_bytes()).cast("long").alias("body_bytes"),
        F.when(good, D.body_repaired()).alias("repaired"),
    )


def body_text(spark: SparkSession, folder: str, on_bad_body: str = "null") -> DataFrame:
    """Each body decoded to text, with its byte length and whether bytes were repaired."""
    return body_text_frame(envelopes(spark, folder), on_bad_body=on_bad_body)


BODY_TEXT_JOB_SQL = f"""
SELECT stream, "offset", {BODY_TEXT_SQL} AS body,
       CASE WHEN body_kind = 'data' AND body IS NOT NULL THEN octet_length(body) END AS body_bytes,
       CASE WHEN body_kind = 'data' AND body IS NOT NULL THEN try(decode(body)) IS NULL END AS repaired
FROM (SELECT DISTINCT stream, "offset", body_kind, body FROM envelopes)
"""


def receive_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Broker receive time of each message as a timestamp."""
    return messages(spark, folder, ["timestamp_ms"]).select(
        "stream", "offset", "timestamp_ms", D.receive_timestamp().alias("receiveTimestamp")
    )


RECEIVE_TIMESTAMP_SQL = """
SELECT DISTINCT stream, "offset", timestamp_ms, make_timestamp(timestamp_ms * 1000) AS receiveTimestamp
FROM envelopes
"""


def quarantine_reason():
    """Why a message cannot be decoded: ``not_data``, ``invalid_utf8`` or NULL."""
    return (
        F.when(~F.coalesce(D.is_data_body(), F.lit(False)), F.lit("not_data"))
        .when(~F.is_valid_utf8(F.col("body").cast("string")), F.lit("invalid_utf8"))
    )


def write_validated(envelope: DataFrame, path: str) -> None:
    """Write passing messages decoded and quarantined ones raw, in one pass and without failing on bad bodies.

    They lie below ``outcome=passed`` and ``outcome=quarantined``, by stream.
    """
    checked = distinct_messages(envelope).withColumn("reason", quarantine_reason())
    passed = F.col("reason").isNull()
    message = F.struct(D.routing_key().alias("routingKey"), D.headers_map().alias("headers"), D.body_text(on_bad_body="null").alias("text"),
                       D.receive_timestamp().alias("receiveTimestamp"))
    raw = [F.when(~passed, F.col(c)).alias(c) for c in envelope.columns if c not in ("stream", "offset")]
    outcome = F.when(passed, "passed").otherwise("quarantined").alias("outcome")
    rows = checked.select(outcome, "stream", "offset", F.when(passed, message).alias("message"), *raw, "reason")
    rows.write.mode("overwrite").partitionBy("outcome", "stream").parquet(path)


def envelope_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Write the log split into decoded rows and a raw quarantine; return the quarantine with its reasons."""
    path = f"{work_dir(spark, 'validated')}/rows"
    write_validated(envelopes(spark, folder), path)
    schema = StructType([*ENVELOPE_SCHEMA.fields, StructField("reason", StringType()), StructField("outcome", StringType())])
    return spark.read.schema(schema).parquet(path).where("outcome = 'quarantined'").select(
        "stream", "offset", "reason", "body_kind", D.body_bytes().cast("long").alias("body_bytes")
    )


ENVELOPE_VALIDATION_SQL = """
SELECT stream, "offset", reason, body_kind, octet_length(body) AS body_bytes
FROM (SELECT *, CASE WHEN body_kind IS NULL OR body_kind <> 'data' OR body IS NULL THEN 'not_data'
                     WHEN try(decode(body)) IS NULL THEN 'invalid_utf8' END AS reason
      FROM (SELECT DISTINCT stream, "offset", body_kind, body FROM envelopes))
WHERE reason IS NOT NULL
"""


def annotation_forms(spark: SparkSession, folder: str) -> DataFrame:
    """How often each queue writes its routing-key annotation in each form."""
    return (
        messages(spark, folder, ["annotations"])
        .groupBy("stream", D.annotation_form().alias("form"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


ANNOTATION_FORMS_SQL = """
SELECT stream, form, count(*) AS messages FROM (
  SELECT stream,
    CASE WHEN annotations IS NULL OR NOT json_valid(annotations) OR json_type(annotations) <> 'OBJECT' THEN 'no_annotations'
         WHEN json_type(annotations, '$."x-routing-key"') IS NULL THEN 'absent'
         WHEN json_type(annotations, '$."x-routing-key"') = 'NULL' THEN 'null'
         WHEN json_type(annotations, '$."x-routing-key"') = 'VARCHAR' AND json_extract_string(annotations, '$."x-routing-key"') = '' THEN 'empty'
         WHEN json_type(annotations, '$."x-routing-key"') = 'VARCHAR' THEN 'string'
         ELSE 'other' END AS form
  FROM (SELECT DISTINCT stream, "offset", annotations FROM envelopes))
GROUP BY 1, 2
"""
