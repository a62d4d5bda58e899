"""Decoding a raw envelope into the public row.

Every function returns a :class:`Column` built only from Spark SQL built-ins,
so the decode runs inside whole-stage code generation, and Catalyst drops the
parts a query does not use.

* routing key: the ``x-routing-key`` annotation when it is a JSON string,
  else NULL (a number such as ``7`` gives NULL, not ``'7'``);
* headers: the application properties as ``map<string,string>``; strings as
  they are, numbers and booleans in the JVM's text form (``3``, ``1.0E7``,
  ``true``), JSON null as a NULL value; NULL when the properties are NULL or
  not a JSON object; of a key that is written twice, the last value counts;
* body: the data-section bytes as UTF-8 with ill-formed sequences replaced by
  U+FFFD; a body that is not a data section fails the query, or becomes NULL
  under ``on_bad_body="null"``;
* receive time: epoch milliseconds as a timestamp instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUTING_KEY_ANNOTATION = "x-routing-key"
DATA_BODY_KIND = "data"
HEADERS_TYPE = "map<string,string>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def annotation_values(annotations="annotations") -> Column:
    """The annotations as a variant, which Parquet stores field by field; NULL if they are no JSON."""
    return F.try_parse_json(_col(annotations))


def routing_key_variant(annotations="annotations") -> Column:
    """The raw ``x-routing-key`` annotation as a variant (NULL if absent)."""
    return F.variant_get(annotation_values(annotations), f"$['{ROUTING_KEY_ANNOTATION}']", "variant")


def _if_text(v: Column) -> Column:
    """A variant's text if it is a JSON string.

    A variant is a string exactly when its JSON text starts with a quote;
    testing that is cheaper than building the type name of every value.
    """
    return F.when(F.startswith(F.to_json(v), F.lit('"')), v.cast("string"))


def routing_key(annotations="annotations") -> Column:
    """Routing key: the annotation only when it is a JSON string."""
    return _if_text(routing_key_variant(annotations))


def stored_routing_key(values="annotation_values") -> Column:
    """The same from stored :func:`annotation_values`, of which only this one field is read."""
    return _if_text(F.variant_get(_col(values), f"$['{ROUTING_KEY_ANNOTATION}']", "variant"))


def annotation_form(annotations="annotations") -> Column:
    """How the routing-key annotation is written.

    ``no_annotations`` (NULL or not a JSON object), ``absent``, ``null``,
    ``empty``, ``string`` or ``other`` (number, boolean, array, object).
    """
    parsed = F.try_parse_json(_col(annotations))
    v = F.variant_get(parsed, f"$['{ROUTING_KEY_ANNOTATION}']", "variant")
    kind = F.schema_of_variant(v)
    return (
        F.when(parsed.isNull() | ~F.schema_of_variant(parsed).startswith("OBJECT"), "no_annotations")
        .when(v.isNull(), "absent")
        .when(kind == "VOID", "null")
        .when((kind == "STRING") & (v.cast("string") == ""), "empty")
        .when(kind == "STRING", "string")
        .otherwise("other")
    )


def headers_map(properties="properties") -> Column:
    """Application properties as a string map (see module docstring)."""
    read = F.from_json(_col(properties), HEADERS_TYPE)
    keys = F.array_distinct(F.map_keys(read))
    last = F.transform(keys, lambda k: F.element_at(F.filter(F.map_entries(read), lambda e: e["key"] == k), -1)["value"])
    return F.when(F.size(keys) < F.size(read), F.map_from_arrays(keys, last)).otherwise(read)


def header(name: str, properties="properties") -> Column:
    """One header value as text, taken from the decoded headers map."""
    return headers_map(properties).getItem(name)


def headers_json(headers="headers") -> Column:
    """Headers as compact JSON text with keys in ascending code-point order."""
    h = _col(headers)
    return F.when(h.isNotNull(), F.to_json(F.map_from_entries(F.array_sort(F.map_entries(h)))))


def raw_body_text(body="body") -> Column:
    """Body bytes as UTF-8 text with each ill-formed sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(body).cast("string"))


def is_data_body(body_kind="body_kind", body="body") -> Column:
    return (_col(body_kind) == F.lit(DATA_BODY_KIND)) & _col(body).isNotNull()


def body_text(body_kind="body_kind", body="body", on_bad_body: str = "fail") -> Column:
    """Body as text.  A non-data or NULL body fails the query unless ``on_bad_body='null'``."""
    good = is_data_body(body_kind, body)
    text = raw_body_text(body)
    if on_bad_body == "null":
        return F.when(good, text)
    if on_bad_body != "fail":
        raise ValueError("on_bad_body must be 'fail' or 'null'")
    return F.when(good, text).otherwise(
        F.raise_error(
            F.concat(
                F.lit("message body is not a data section (body_kind="),
                F.coalesce(_col(body_kind), F.lit("NULL")),
                F.lit(")"),
            )
        ).cast("string")
    )


def body_bytes(body="body") -> Column:
    """Byte length of the raw body; NULL for a NULL body."""
    return F.octet_length(_col(body))


def body_repaired(body="body") -> Column:
    """True when decoding replaced bytes with U+FFFD, NULL for a NULL body."""
    return ~F.is_valid_utf8(_col(body).cast("string"))


def receive_timestamp(timestamp_ms="timestamp_ms") -> Column:
    """Broker receive time: epoch milliseconds as a timestamp instant."""
    return F.timestamp_millis(_col(timestamp_ms))


def utc_day(timestamp_ms="timestamp_ms") -> Column:
    """UTC calendar date of an epoch-millisecond time, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_col(timestamp_ms) / F.lit(86_400_000)).cast("int"))


def integer_header(name: str, properties="properties") -> Column:
    """A header that must be a JSON integer (such as ``sent_at``); anything else gives NULL."""
    v = F.variant_get(F.try_parse_json(_col(properties)), f"$['{name}']", "variant")
    kind = F.schema_of_variant(v)
    return F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), v.cast("bigint"))


def to_rows(
    envelope: DataFrame,
    include_offset: bool = False,
    include_stream: bool = False,
    on_bad_body: str = "fail",
) -> DataFrame:
    """Decode envelopes into public rows, optionally keeping queue and offset.

    One output row per input row; deduplication of redelivered copies is the
    caller's choice (see :func:`msglog.operators.dedupe.distinct_messages`).
    """
    keep = []
    if include_stream:
        keep.append(F.col("stream"))
    if include_offset:
        keep.append(F.col("offset"))
    return envelope.select(
        *keep,
        routing_key().alias("routingKey"),
        headers_map().alias("headers"),
        body_text(on_bad_body=on_bad_body).alias("body"),
        receive_timestamp().alias("receiveTimestamp"),
    )
