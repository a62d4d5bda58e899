"""Shared inputs of the jobs: the envelope table, deduplicated and decoded."""

from __future__ import annotations

from typing import Iterable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.functions import decode as D
from msglog.operators.dedupe import distinct_messages
from msglog.operators.landing import archive_exists, lay_out
from msglog.session import work_dir
from msglog.sources.offsets import INDEX_FOLDER
from msglog.tables import load, table_path


def envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "envelopes")


def stream_archive(spark: SparkSession, folder: str, queues: Optional[Iterable[str]] = None) -> str:
    """Where streams read the envelope table: itself if it has an offset index, else an ordered copy of these queues."""
    table = table_path(folder, "envelopes")
    if archive_exists(spark, f"{table}/{INDEX_FOLDER}"):
        return table
    rows = envelopes(spark, folder)
    path = f"{work_dir(spark, 'ordered-log')}/log"
    lay_out(rows if queues is None else rows.where(F.col("stream").isin(list(queues))), path)
    return path if archive_exists(spark, f"{path}/{INDEX_FOLDER}") else table


def messages(spark: SparkSession, folder: str, columns: Optional[Iterable[str]] = None) -> DataFrame:
    """Distinct (stream, offset) envelopes, projected to ``columns``."""
    return distinct_messages(envelopes(spark, folder), columns)


def decoded(envelope: DataFrame, on_bad_body: str = "null") -> DataFrame:
    """Distinct envelopes decoded into stream, offset and the public columns."""
    return D.to_rows(
        distinct_messages(envelope), include_offset=True, include_stream=True, on_bad_body=on_bad_body
    )


def publisher_text(properties="properties"):
    """The ``publisher_id`` header as text (a number 17 and a string "17" agree)."""
    return D.header("publisher_id", properties)


# DuckDB building blocks for the reference SQL of the jobs.  ``offset`` is a
# reserved word in DuckDB and is always quoted.
DISTINCT_ENVELOPES_SQL = (
    'SELECT DISTINCT stream, "offset", timestamp_ms, annotations, properties, body_kind, body FROM envelopes'
)

ROUTING_KEY_SQL = (
    "CASE WHEN json_type(annotations, '$.\"x-routing-key\"') = 'VARCHAR' "
    "THEN json_extract_string(annotations, '$.\"x-routing-key\"') END"
)

# A JSON scalar as the JVM prints it: strings as they are, integers in
# decimal, booleans, and doubles in Double.toString form (1.0, 1.0E7).
_JVM_DOUBLE_SQL = (
    "CASE WHEN abs(CAST({v} AS DOUBLE)) >= 1e-3 AND abs(CAST({v} AS DOUBLE)) < 1e7 "
    "THEN CASE WHEN CAST({v} AS DOUBLE) = trunc(CAST({v} AS DOUBLE)) "
    "THEN printf('%.1f', CAST({v} AS DOUBLE)) ELSE CAST(CAST({v} AS DOUBLE) AS VARCHAR) END "
    "WHEN CAST({v} AS DOUBLE) = 0 THEN '0.0' "
    "ELSE regexp_replace(CAST(round(CAST({v} AS DOUBLE) / pow(10, floor(log10(abs(CAST({v} AS DOUBLE))))), 12) AS VARCHAR), '^(-?[0-9]+)$', '\\1.0') "
    "|| 'E' || CAST(CAST(floor(log10(abs(CAST({v} AS DOUBLE)))) AS BIGINT) AS VARCHAR) END"
)


def json_text_sql(v: str) -> str:
    """DuckDB expression: JSON value ``v`` stringified as the decoder does."""
    return (
        f"CASE json_type({v}) WHEN 'VARCHAR' THEN json_extract_string({v}, '$') "
        f"WHEN 'NULL' THEN NULL WHEN 'DOUBLE' THEN {_JVM_DOUBLE_SQL.format(v=v)} "
        f"ELSE CAST({v} AS VARCHAR) END"
    )


HEADERS_MAP_SQL = (
    "CASE WHEN json_type(properties) = 'OBJECT' THEN map_from_entries(list_transform(json_keys(properties), "
    "lambda k: struct_pack(key := k, value := "
    + json_text_sql("json_extract(properties, '$.\"' || k || '\"')")
    + "))) END"
)

RECEIVE_TS_SQL = "make_timestamp(timestamp_ms * 1000)"


# UTF-8 repair in DuckDB, on the hex text of the body: split it into
# well-formed sequences, maximal ill-formed prefixes and single bytes, and
# replace every token that is not well-formed by U+FFFD (hex EFBFBD).
_B80_BF = "[89AB][0-9A-F]"
_UTF8_VALID = (
    "[0-7][0-9A-F]"
    f"|(C[2-9A-F]|D[0-9A-F]){_B80_BF}"
    f"|E0[AB][0-9A-F]{_B80_BF}"
    f"|(E[1-9A-C]|E[EF]){_B80_BF}{_B80_BF}"
    f"|ED[89][0-9A-F]{_B80_BF}"
    f"|F0(9[0-9A-F]|[AB][0-9A-F]){_B80_BF}{_B80_BF}"
    f"|F[1-3]{_B80_BF}{_B80_BF}{_B80_BF}"
    f"|F48[0-9A-F]{_B80_BF}{_B80_BF}"
)
_UTF8_PREFIX = (
    "E0[AB][0-9A-F]"
    f"|(E[1-9A-C]|E[EF]){_B80_BF}"
    "|ED[89][0-9A-F]"
    f"|F0(9[0-9A-F]|[AB][0-9A-F])({_B80_BF})?"
    f"|F[1-3]{_B80_BF}({_B80_BF})?"
    f"|F48[0-9A-F]({_B80_BF})?"
)
UTF8_TOKEN_PATTERN = f"({_UTF8_VALID})|({_UTF8_PREFIX})|[0-9A-F]{{2}}"
UTF8_VALID_PATTERN = f"({_UTF8_VALID})"

REPAIRED_BODY_SQL = (
    "coalesce(try(decode(body)), decode(unhex(array_to_string(list_transform("
    f"regexp_extract_all(hex(body), '{UTF8_TOKEN_PATTERN}'), "
    f"lambda t: CASE WHEN regexp_full_match(t, '{UTF8_VALID_PATTERN}') THEN t ELSE 'EFBFBD' END), ''))))"
)

BODY_TEXT_SQL = f"CASE WHEN body_kind = 'data' AND body IS NOT NULL THEN {REPAIRED_BODY_SQL} END"

DECODED_SQL = f"""
SELECT stream, "offset", timestamp_ms, annotations, properties, body_kind, body,
       {ROUTING_KEY_SQL} AS routingKey,
       {HEADERS_MAP_SQL} AS headers,
       {BODY_TEXT_SQL} AS body_text,
       {RECEIVE_TS_SQL} AS receiveTimestamp
FROM ({DISTINCT_ENVELOPES_SQL})
"""
