"""The position table: one row per finished batch of a consumer.

A sink appends ``(consumer, checkpoint, batch_id, end_offset, committed_at, stream)``
only after the batch's output is written, so the largest stored end offset is
always a position whose data is safe.  Reading or writing the table never
fails silently: a table that exists but cannot be read, or lacks a column,
raises :class:`PositionStoreError`; only a table that does not exist at all
means "no positions yet".
"""

from __future__ import annotations

import datetime as dt
from typing import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

POSITION_SCHEMA = StructType(
    [
        StructField("consumer", StringType(), False),
        StructField("checkpoint", StringType(), False),
        StructField("batch_id", LongType(), False),
        StructField("end_offset", LongType(), False),
        StructField("committed_at", TimestampType(), False),
    ]
)

POSITION_COLUMNS = [f.name for f in POSITION_SCHEMA.fields]

# The queue that a position belongs to; tables written without it stay readable.
QUEUE_COLUMN = "stream"


class PositionStoreError(RuntimeError):
    """The position table could not be read or written."""


def _missing(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def check_schema(df: DataFrame, path: str) -> DataFrame:
    """Keep the position columns, or raise if one is missing or has another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for field in POSITION_SCHEMA.fields:
        if field.name not in have:
            raise PositionStoreError(f"position table {path} has no column {field.name}")
        if have[field.name] != field.dataType:
            raise PositionStoreError(
                f"position table {path}: column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df.select(*POSITION_COLUMNS)


def read_positions(spark: SparkSession, path: str, must_exist: bool = False, with_queue: bool = False) -> DataFrame:
    """The stored positions at ``path``, with their queue if asked for; empty when no table exists there yet."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        if _missing(err) and not must_exist:
            empty = spark.createDataFrame([], POSITION_SCHEMA)
            return empty.withColumn(QUEUE_COLUMN, F.lit(None).cast("string")) if with_queue else empty
        raise PositionStoreError(f"cannot read position table {path}: {err}") from err
    except Exception as err:
        raise PositionStoreError(f"cannot read position table {path}: {err}") from err
    checked = check_schema(df, path)
    if not with_queue:
        return checked
    return df.select(*POSITION_COLUMNS, (F.col(QUEUE_COLUMN) if QUEUE_COLUMN in df.columns else F.lit(None).cast("string")).alias(QUEUE_COLUMN))


def append_positions(rows: DataFrame, path: str) -> None:
    """Append finished batches' positions; any write failure is raised."""
    queue = F.col(QUEUE_COLUMN) if QUEUE_COLUMN in rows.columns else F.lit(None)
    out = rows.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in POSITION_SCHEMA.fields], queue.cast("string").alias(QUEUE_COLUMN)
    )
    try:
        out.write.mode("append").parquet(path)
    except Exception as err:
        raise PositionStoreError(f"cannot write position table {path}: {err}") from err


def record_position(spark: SparkSession, path: str, consumer: str, checkpoint: str,
                    batch_id: int, ends: Mapping[str, int]) -> None:
    """Append one finished batch's last offset in each queue it read."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(consumer, checkpoint, int(batch_id), int(end), now, queue) for queue, end in ends.items()]
    append_positions(spark.createDataFrame(rows, StructType([*POSITION_SCHEMA.fields, StructField(QUEUE_COLUMN, StringType())])), path)


def queue_positions(spark: SparkSession, path: str, consumer: str) -> dict:
    """The last offset that ``consumer`` has finished in each queue; empty when no table exists yet."""
    stored = read_positions(spark, path, with_queue=True).where((F.col("consumer") == consumer) & F.col(QUEUE_COLUMN).isNotNull())
    return {r[0]: r[1] for r in stored.groupBy(QUEUE_COLUMN).agg(F.max("end_offset")).collect()}


def latest_positions(positions: DataFrame) -> DataFrame:
    """Per consumer: the largest end offset over all checkpoints, batches and last commit time.

    Batch ids restart with every checkpoint, so they never order rows across
    checkpoints; the position is the largest end offset, not the last batch's.
    A row written twice counts once.
    """
    per_batch = positions.groupBy("consumer", "checkpoint", "batch_id").agg(
        F.max("end_offset").alias("end_offset"), F.max("committed_at").alias("committed_at")
    )
    return per_batch.groupBy("consumer").agg(
        F.max("end_offset").alias("position"),
        F.count(F.lit(1)).alias("n_batches"),
        F.max("committed_at").alias("last_committed_at"),
    )
