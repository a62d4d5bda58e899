"""One row per (stream, offset): dropping redelivered copies.

A broker may deliver the same offset more than once; every copy is the same
message, so the log is keyed by (stream, offset) and content is never
compared.  Two equal messages at different offsets (producer retries) stay.
"""

from __future__ import annotations

from typing import Iterable, Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msglog.session import work_dir

KEY = ("stream", "offset")


def distinct_messages(envelope: DataFrame, columns: Optional[Iterable[str]] = None) -> DataFrame:
    """Keep one copy of each (stream, offset), projected to ``columns``.

    Copies of an offset are identical rows, so a plain ``distinct`` over the
    projected columns is exact and plans as a hash aggregate.  The rows are
    first hash-partitioned on (stream, offset) alone: copies are rare, so a
    map-side combine would save little, while this partitioning is reused by
    any later join or aggregation keyed by (stream, offset).  Only the columns
    the caller asked for are read from Parquet.
    """
    cols = list(KEY) + [c for c in (envelope.columns if columns is None else columns) if c not in KEY]
    return envelope.select(*cols).repartition(*KEY).distinct()


def distinct_values(envelope: DataFrame, *values: Column) -> DataFrame:
    """One row per (stream, offset) with ``values``, computed before copies are dropped.

    A length, a flag or a key taken from a body is shuffled instead of the body.
    """
    return envelope.select(*KEY, *values).repartition(*KEY).distinct()


def without_surplus_copies(stored: DataFrame) -> DataFrame:
    """One row per (stream, offset) of a table read from files, without a shuffle of its messages.

    The offsets alone, with the file and place of each row, tell which have copies.  These
    are few, so Spark joins them to the table where its rows are read and leaves out all
    copies but one; if they are many, it shuffles as :func:`distinct_messages` does.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    repeated = stored.select(*KEY, place.alias("place")).groupBy(*KEY).agg(F.min("place").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Written, so that Spark knows their size before it plans the join.
    path = f"{work_dir(stored.sparkSession, 'copies')}/rows"
    repeated.select(*KEY, "kept").write.parquet(path)
    copies = stored.sparkSession.read.schema("stream string, offset bigint, kept struct<file: bigint, row: bigint>").parquet(path)
    rows = stored.select("*", place.alias("_place")).join(copies, list(KEY), "left")
    return rows.where(F.col("kept").isNull() | (F.col("kept") == F.col("_place"))).select(*stored.columns)
