"""Landing raw envelopes in the archive layout: one copy per offset, per queue, in offset order.

The archive is a Parquet table partitioned by ``stream`` whose files each
hold rows sorted by offset, so a reader of an offset range skips row groups
by their min/max statistics.  Rows are cut into tasks by offset range
(``repartitionByRange`` on stream and offset), not by queue alone: a queue
holding a third of the log is still spread over many tasks and files.  The
same range exchange also clusters the copies of an offset together, so the
copy removal after it needs no second shuffle.

Every write adds its files to the archive's offset index, from which readers
find the files of a range, and writers a queue's largest offset.  A write
leaves a note before it starts and takes it back once its files are indexed;
the next write indexes the files of one that was cut off.
"""

from __future__ import annotations

import uuid
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.functions import decode as D
from msglog.operators.dedupe import distinct_messages
from msglog.operators.ordering import rank_in_order
from msglog.schema import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from msglog.session import written
from msglog.sources.offsets import INDEX_FOLDER, INDEX_SCHEMA, PART

KEY = ["stream", "offset"]

COMPACTED_SCHEMA = (
    "stream string, file_no bigint, first_offset bigint, last_offset bigint, n_messages bigint, first_received timestamp, last_received timestamp"
)

# A reader of a few offsets decodes whole row groups, so these stay small.
ROW_GROUP_BYTES = 4 << 20
# Below the index: a note for every write that has begun.
STARTED = "_started"
# The annotations as a variant column.
VALUES = "annotation_values"
# Below an archive: messages that came after later ones of their queue.
LATE = "_late"


def one_copy_in_offset_order(envelope: DataFrame, partitions: Optional[int] = None) -> DataFrame:
    """One row per (stream, offset), range-partitioned and sorted by (stream, offset)."""
    rows = envelope.select(*ENVELOPE_COLUMNS)
    ranged = rows.repartitionByRange(partitions, *KEY) if partitions else rows.repartitionByRange(*KEY)
    return ranged.dropDuplicates(KEY).sortWithinPartitions(*KEY)


def write_archive(rows: DataFrame, path: str, mode: str) -> None:
    """Write envelope rows partitioned by stream, each file sorted by offset, and index their offsets."""
    spark, part = rows.sparkSession, uuid.uuid4().hex
    note = f"{path}/{INDEX_FOLDER}/{STARTED}/{part}"
    add = mode == "append" and archive_exists(spark, path)
    if add:
        index_cut_off_writes(spark, path)
        _create(spark, note)
    _write_part(_with_values(one_copy_in_offset_order(rows)), path, mode, part)
    if add:
        _delete(spark, note)


def _write_part(ranged: DataFrame, path: str, mode: str, part: str) -> None:
    """Write rows that are dealt out by offset range as one part, and index its files."""
    ordered = ranged.withColumn(PART, F.lit(part)).sortWithinPartitions("stream", PART, "offset")
    ordered.write.mode(mode).option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("stream", PART).parquet(path)
    index_files(ranged.sparkSession, path, part)


def lay_out(rows: DataFrame, path: str) -> None:
    """Write an unordered table of envelopes, copies included, in offset order and with an index.

    A stream opens only the files of a batch then; in an unordered table it would read all of it for each.
    """
    there = rows.select(*ENVELOPE_COLUMNS).where("stream IS NOT NULL AND offset IS NOT NULL")
    _write_part(there.repartitionByRange(*KEY), path, "overwrite", uuid.uuid4().hex)


def _with_values(rows: DataFrame) -> DataFrame:
    """Add the annotations field by field, beside their exact text, for jobs that need only one of them."""
    return rows.withColumn(VALUES, D.annotation_values())


def routing_keys(spark: SparkSession, path: str) -> DataFrame:
    """(stream, offset, routingKey) of the archive at ``path``, without reading its annotations as text."""
    stored = spark.read.schema(f"stream string, offset bigint, {VALUES} variant").parquet(path)
    return stored.select("stream", "offset", D.stored_routing_key(VALUES).alias("routingKey"))


def index_files(spark: SparkSession, path: str, part: str = "*") -> None:
    """Add the files of one write, by default of all, to the archive's offset index."""
    written = f"{path}/stream=*/{PART}={part}"
    fs, jvm_path = _hadoop_path(spark, written)
    if not fs.globStatus(jvm_path):
        return
    rows = spark.read.schema(ENVELOPE_SCHEMA).option("basePath", path).parquet(written)
    received = F.timestamp_millis("timestamp_ms")
    files = rows.groupBy("stream", PART, F.col("_metadata.file_name").alias("file")).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("n_messages"),
        F.min(received).alias("first_received"), F.max(received).alias("last_received"))
    files = files.withColumn(PART, F.col(PART).cast("string"))
    files.coalesce(1).sortWithinPartitions("stream", "first_offset").write.mode("append").partitionBy("stream").parquet(f"{path}/{INDEX_FOLDER}")


def index_cut_off_writes(spark: SparkSession, path: str) -> None:
    """Index the files that a write left behind without an entry because it was cut off."""
    if not archive_exists(spark, f"{path}/{INDEX_FOLDER}"):
        index_files(spark, path)
        return
    fs, notes = _hadoop_path(spark, f"{path}/{INDEX_FOLDER}/{STARTED}/*")
    names = {found.getPath().getName() for found in fs.globStatus(notes)}
    for part in names:
        if "." not in part and f"{part}.indexed" not in names:
            index_files(spark, path, part)
            _create(spark, f"{path}/{INDEX_FOLDER}/{STARTED}/{part}.indexed")


def offset_index(spark: SparkSession, path: str) -> DataFrame:
    """The archive's offset index: one row per file."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/{INDEX_FOLDER}").dropDuplicates(["stream", PART, "file"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive with the envelope columns in their usual order; the queue stays text."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path).select(*ENVELOPE_COLUMNS)


def _hadoop_path(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def _create(spark: SparkSession, path: str) -> None:
    fs, jvm_path = _hadoop_path(spark, path)
    fs.create(jvm_path).close()


def _delete(spark: SparkSession, path: str) -> None:
    """Delete a file that this run has made."""
    fs, jvm_path = _hadoop_path(spark, path)
    fs.delete(jvm_path, False)


def archive_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = _hadoop_path(spark, path)
    return fs.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = _hadoop_path(spark, path)
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile()


def high_water_marks(spark: SparkSession, path: str) -> DataFrame:
    """The largest archived offset of every queue (one row per queue), from the index alone."""
    return offset_index(spark, path).groupBy("stream").agg(F.max("last_offset").alias("archived_to"))


def append_to_log(spark: SparkSession, incoming: DataFrame, path: str) -> None:
    """Append the ``incoming`` envelopes above each queue's largest archived offset.

    A rerun after a crash or a delivery seen twice therefore writes nothing twice.  Streams
    read a queue upwards and would never come back for a lower offset: such late messages
    are kept beside the log until :func:`merge_late_messages` adds them.
    """
    if not archive_exists(spark, path):
        write_archive(incoming, path, "overwrite")
        return
    index_cut_off_writes(spark, path)
    if not archive_exists(spark, f"{path}/{INDEX_FOLDER}"):
        write_archive(incoming, path, "append")
        return
    new = F.col("archived_to").isNull() | (F.col("offset") > F.col("archived_to"))
    marked = incoming.join(high_water_marks(spark, path), "stream", "left")
    below = marked.where(~new).select(*ENVELOPE_COLUMNS)
    if not below.isEmpty():
        late = missing_from_archive(read_archive(spark, path), below)
        one_copy_in_offset_order(late).write.mode("append").partitionBy("stream").parquet(f"{path}/{LATE}")
    write_archive(marked.where(new), path, "append")


def merge_late_messages(spark: SparkSession, path: str) -> None:
    """Add the late messages kept beside the log at ``path``; doing so again adds nothing."""
    if archive_exists(spark, f"{path}/{LATE}"):
        merge_into_archive(spark, read_archive(spark, f"{path}/{LATE}"), path)


def compact_archive(envelope: DataFrame, path: str, per_file: int = 10_000) -> DataFrame:
    """Write a log anew with ``per_file`` messages in each file, and return its offset index.

    Places are found from the offsets alone; then the messages are dealt to their files.
    ``file_no`` counts a queue's files by offset.
    """
    spark = envelope.sparkSession
    ranked = rank_in_order(distinct_messages(envelope, KEY), out="rank")
    places = ranked.select(*KEY, F.lpad(F.floor((F.col("rank") - 1) / F.lit(per_file)).cast("string"), 12, "0").alias(PART))
    rows = distinct_messages(envelope.select(*ENVELOPE_COLUMNS)).join(places, KEY)
    files = _with_values(rows.repartition("stream", PART)).sortWithinPartitions("stream", PART, "offset")
    files.write.mode("overwrite").option("maxRecordsPerFile", 0).partitionBy("stream", PART).parquet(path)
    index_files(spark, path)
    if not archive_exists(spark, f"{path}/{INDEX_FOLDER}"):
        return spark.createDataFrame([], COMPACTED_SCHEMA)
    return offset_index(spark, path).select(
        "stream", F.col(PART).cast("long").alias("file_no"), "first_offset", "last_offset", "n_messages", "first_received", "last_received")


def offset_bounds(rows: DataFrame) -> DataFrame:
    """Per queue, the smallest and largest offset of ``rows``."""
    return rows.groupBy("stream").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))


def missing_from_archive(archive: DataFrame, incoming: DataFrame) -> DataFrame:
    """Rows of ``incoming`` whose (stream, offset) the archive lacks, one copy each.

    Only the part of the archive inside the incoming slice's offset bounds
    takes part in the anti join, so merging a small slice into a large
    archive shuffles the slice and that overlap, not the whole archive.
    """
    # Written, so that Spark sees how small it is and joins without gathering whole queues.
    bounds = written(offset_bounds(incoming), "offset-bounds")
    overlap = (
        archive.select(*KEY)
        .join(bounds, "stream")
        .where(F.col("offset").between(F.col("lo"), F.col("hi")))
        .select(*KEY)
    )
    return incoming.select(*ENVELOPE_COLUMNS).join(overlap, KEY, "left_anti")


def merge_into_archive(spark: SparkSession, incoming: DataFrame, path: str) -> None:
    """Merge a fetched slice into the archive keyed by (stream, offset); archived rows win.

    Existing files are never rewritten: the merge appends only the offsets the
    archive lacks, each file sorted by offset, so merging the same slice again
    appends nothing.
    """
    if not archive_exists(spark, path):
        write_archive(incoming, path, "overwrite")
        return
    write_archive(missing_from_archive(read_archive(spark, path), incoming), path, "append")


def expired_below(envelope: DataFrame, readers: DataFrame, days: int) -> DataFrame:
    """Per queue, the smallest offset that must stay, as ``first_kept``.

    A message may go once it is more than ``days`` older than its queue's latest one and
    every consumer in ``readers`` (stream, position) has read it.  Messages go from the
    oldest offset up to the first that may not.
    """
    latest = envelope.groupBy("stream").agg(F.max("timestamp_ms").alias("latest"))
    read_to = readers.groupBy("stream").agg(F.min("position").alias("read_to"))
    limits = written(latest.join(read_to, "stream", "left").withColumn("oldest", F.col("latest") - F.lit(days * 86_400_000)), "retention-limits")
    stays = (F.col("timestamp_ms") >= F.col("oldest")) | F.coalesce(F.col("offset") > F.col("read_to"), F.lit(False))
    kept = envelope.select(*KEY, "timestamp_ms").join(limits, "stream").where(stays).groupBy("stream").agg(F.min("offset").alias("first_kept"))
    return written(kept, "first-kept")
