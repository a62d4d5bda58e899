"""Dead letters: messages consumers rejected, their rates, reasons and redrive."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.functions import decode as D
from msglog.functions.text import trim_space
from msglog.operators.lookup import MESSAGE_ID, ORDER_ID, read_lookup, with_id, with_ids, write_lookup
from msglog.plans.common import BODY_TEXT_SQL, DECODED_SQL, ROUTING_KEY_SQL, envelopes, messages
from msglog.session import work_dir
from msglog.tables import load


def n_rows():
    return F.count(F.lit(1))


def rejected_keys(dead_letters: DataFrame) -> DataFrame:
    """Distinct (stream, offset) pairs named by any rejection."""
    return dead_letters.select("stream", "offset").distinct().withColumn("rejected", F.lit(True))


def dead_letter_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each queue's and routing key's messages that any consumer rejected."""
    msgs = messages(spark, folder, ["annotations"])
    flagged = msgs.join(rejected_keys(load(spark, folder, "dead_letters")), ["stream", "offset"], "left")
    return (
        flagged.groupBy("stream", D.routing_key().alias("routingKey"))
        .agg(n_rows().alias("messages"), F.count("rejected").alias("rejected"))
        .withColumn("rate", F.col("rejected") / F.col("messages"))
    )


DEAD_LETTER_RATES_SQL = f"""
SELECT stream, routingKey, count(*) AS messages, count(d.s) AS rejected, count(d.s) / count(*) AS rate
FROM (SELECT stream, "offset", {ROUTING_KEY_SQL} AS routingKey FROM (SELECT DISTINCT stream, "offset", annotations FROM envelopes)) m
LEFT JOIN (SELECT DISTINCT stream AS s, "offset" AS o FROM dead_letters) d ON m.stream = d.s AND m."offset" = d.o
GROUP BY 1, 2
"""


def normal_reason(reason="reason"):
    """Reason code trimmed of white space and lower-cased; NULL stays NULL."""
    return F.lower(trim_space(F.col(reason)))


def dead_letter_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer and normalised reason: rows, distinct messages, mean attempts, last rejection."""
    dl = load(spark, folder, "dead_letters")
    return dl.groupBy("consumer", normal_reason().alias("reason")).agg(
        n_rows().alias("rows"),
        F.countDistinct("stream", "offset").alias("distinct_messages"),
        F.avg("attempts").alias("mean_attempts"),
        F.max("rejected_at").alias("last_rejected_at"),
    )


DEAD_LETTER_REASONS_SQL = """
SELECT consumer, lower(trim(reason)) AS reason, count(*) AS rows, count(DISTINCT (stream, "offset")) AS distinct_messages,
       avg(attempts) AS mean_attempts, max(rejected_at) AS last_rejected_at
FROM dead_letters GROUP BY 1, 2
"""


def redrive(dead_letters: DataFrame, envelope: DataFrame) -> DataFrame:
    """Re-read each rejected message from the log, once per message.

    A batch read keyed by (stream, offset): no consumer position is read or
    moved.  Rejections of offsets absent from the log are dropped.
    """
    rejections = dead_letters.groupBy("stream", "offset").agg(
        n_rows().alias("rejections"),
        F.max("attempts").cast("int").alias("max_attempts"),
        F.array_sort(F.collect_set("consumer")).alias("consumers"),
    )
    # Join first: only the bodies of rejected messages have copies to drop.
    found = envelope.select("stream", "offset", "annotations", "body_kind", "body").join(rejections, ["stream", "offset"])
    return found.dropDuplicates(["stream", "offset"]).select(
        "stream", "offset", "rejections", "max_attempts", "consumers",
        D.routing_key().alias("routingKey"), D.body_text(on_bad_body="null").alias("body"),
    )


def dead_letter_redrive(spark: SparkSession, folder: str) -> DataFrame:
    """Every dead-lettered message re-read from the log for reprocessing."""
    return redrive(load(spark, folder, "dead_letters"), envelopes(spark, folder))


DEAD_LETTER_REDRIVE_SQL = f"""
SELECT m.stream, m."offset", d.rejections, d.max_attempts, d.consumers, {ROUTING_KEY_SQL} AS routingKey, {BODY_TEXT_SQL} AS body
FROM (SELECT DISTINCT stream, "offset", annotations, body_kind, body FROM envelopes) m
JOIN (SELECT stream, "offset", count(*) AS rejections, CAST(max(attempts) AS INTEGER) AS max_attempts,
             list_sort(list_distinct(list(consumer))) AS consumers
      FROM dead_letters GROUP BY 1, 2) d ON m.stream = d.stream AND m."offset" = d."offset"
"""


def redrive_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """For every dead-lettered message that was redriven: what became of the first and the last redrive.

    A redrive counts from the message's earliest rejection on; its copies count once.
    """
    key = ["stream", "offset", "consumer"]
    letters = load(spark, folder, "dead_letters").groupBy(*key).agg(F.min("rejected_at").alias("rejected_at"))
    redrives = load(spark, folder, "redrives").groupBy(*key, "redrive_id").agg(
        F.min_by(F.struct("redriven_at", F.lower(trim_space(F.col("outcome"))).alias("outcome")), "redriven_at").alias("r"))
    after = redrives.join(letters, key).where(F.col("r.redriven_at") >= F.col("rejected_at"))
    order = F.struct("r.redriven_at", "redrive_id")
    return after.groupBy(*key, "rejected_at").agg(
        F.min_by("r", order).alias("first"), n_rows().alias("redrives"), F.max_by("r", order).alias("last"),
    ).select(*key, "rejected_at", "first.redriven_at", "first.outcome", "redrives", F.col("last.outcome").alias("last_outcome"))


REDRIVE_OUTCOMES_SQL = """
WITH l AS (SELECT stream, "offset", consumer, min(rejected_at) AS rejected_at FROM dead_letters GROUP BY ALL),
r AS (SELECT DISTINCT redrive_id, stream, "offset", consumer, redriven_at, {'o': lower(trim(outcome))} AS outcome FROM redrives)
SELECT stream, "offset", consumer, rejected_at, min(redriven_at) AS redriven_at, arg_min(outcome, (redriven_at, redrive_id)).o AS outcome,
       count(DISTINCT redrive_id) AS redrives, arg_max(outcome, (redriven_at, redrive_id)).o AS last_outcome
FROM l JOIN r USING (stream, "offset", consumer) WHERE redriven_at >= rejected_at GROUP BY ALL
"""


def message_lookup(spark: SparkSession, folder: str, wanted: Optional[str] = None) -> DataFrame:
    """For every rejected message, all messages of its order or else with its message id; or those of one id."""
    path = f"{work_dir(spark, 'lookup')}/rows"
    write_lookup(envelopes(spark, folder), path)
    lookup, rejected = read_lookup(spark, path), rejected_keys(load(spark, folder, "dead_letters"))
    if wanted is None:
        ids = lookup.join(rejected, ["stream", "offset"]).select(F.coalesce(ORDER_ID, MESSAGE_ID).alias("id")).where("id IS NOT NULL")
        found = with_ids(lookup, ids)
    else:
        found = with_id(lookup, wanted).withColumn("id", F.lit(wanted))
    return found.join(rejected, ["stream", "offset"], "left").select(
        "id", "stream", "offset", "routingKey", "receiveTimestamp", F.coalesce("rejected", F.lit(False)).alias("rejected"))


MESSAGE_LOOKUP_SQL = f"""
WITH m AS (SELECT stream, "offset", routingKey, receiveTimestamp, headers['correlation_id'] AS o, headers['message_id'] AS i FROM ({DECODED_SQL})),
d AS (SELECT DISTINCT stream, "offset" FROM dead_letters),
ids AS (SELECT DISTINCT coalesce(o, i) AS id FROM m JOIN d USING (stream, "offset") WHERE coalesce(o, i) IS NOT NULL)
SELECT id, m.stream, m."offset", routingKey, receiveTimestamp, d.stream IS NOT NULL AS rejected
FROM (SELECT o AS id, * FROM m UNION SELECT i AS id, * FROM m) m JOIN ids USING (id)
LEFT JOIN d ON d.stream = m.stream AND d."offset" = m."offset"
"""
