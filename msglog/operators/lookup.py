"""Finding all messages of an order or with a message id, without reading the whole log.

A lookup table holds the two ids of every message in the order of the log.  Ids are spread
over all of it, so the smallest and largest id of a row group exclude nothing; Parquet's
Bloom filters, or the dictionary of a column that has one, do: a search for one id opens
the few row groups that can hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.functions import decode as D
from msglog.operators.dedupe import distinct_values

ORDER_ID, MESSAGE_ID = "correlation_id", "message_id"

# Small row groups, so that a hit reads little besides the messages sought.
ROW_GROUP_BYTES = 8 << 20
# Distinct ids that the filter of a row group is made for; about as many fit into one.
ROW_GROUP_IDS = 150_000

LOOKUP_SCHEMA = f"stream string, offset bigint, routingKey string, receiveTimestamp timestamp, {ORDER_ID} string, {MESSAGE_ID} string"


def write_lookup(envelope: DataFrame, path: str) -> None:
    """Write the ids of every distinct message, in offset order, with Bloom filters on both."""
    rows = distinct_values(
        envelope, D.routing_key().alias("routingKey"), D.receive_timestamp().alias("receiveTimestamp"),
        D.header(ORDER_ID).alias(ORDER_ID), D.header(MESSAGE_ID).alias(MESSAGE_ID))
    writer = rows.repartitionByRange("stream", "offset").sortWithinPartitions("stream", "offset").write.mode("overwrite")
    for column in (ORDER_ID, MESSAGE_ID):
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true").option(f"parquet.bloom.filter.expected.ndv#{column}", ROW_GROUP_IDS)
    writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOOKUP_SCHEMA).parquet(path)


def with_id(lookup: DataFrame, wanted: str) -> DataFrame:
    """The messages of the order ``wanted``, or with that message id.

    Each id is searched on its own: one condition on both would skip no row group.
    """
    other = ~F.col(ORDER_ID).eqNullSafe(F.lit(wanted))
    return lookup.where(F.col(ORDER_ID) == wanted).unionByName(lookup.where((F.col(MESSAGE_ID) == wanted) & other))


def with_ids(lookup: DataFrame, ids: DataFrame) -> DataFrame:
    """For each distinct ``id``, the messages that :func:`with_id` finds."""
    own = F.explode(F.array_distinct(F.array_compact(F.array(ORDER_ID, MESSAGE_ID))))
    return lookup.withColumn("id", own).join(ids.select("id").distinct(), "id")
