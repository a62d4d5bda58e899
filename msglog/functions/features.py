"""Message features computed from the raw envelope alone, as Spark built-in expressions.

Used to learn which messages consumers reject.  Categorical facts become
``name=value`` tokens (hashed later into a sparse vector); sizes and counts
are numeric columns.  Nothing here looks at rejections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msglog.functions import decode as D

NUMERIC_FEATURES = ["log_body_bytes", "n_headers", "n_body_keys"]


def _token(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("<null>")))


def _prefixed(name: str, values: Column) -> Column:
    return F.coalesce(F.transform(values, lambda v: F.concat(F.lit(f"{name}="), v)), F.array().cast("array<string>"))


def message_features(envelope: DataFrame) -> DataFrame:
    """Add ``tokens`` (array of categorical facts) and the numeric feature columns.

    ``envelope`` holds the raw columns stream, annotations, properties,
    body_kind and body.
    """
    # Headers and body are parsed in steps of their own, as later expressions use each several times.
    rows = envelope.withColumns({"_headers": D.headers_map(), "_text": F.when(F.col("body").isNotNull(), D.raw_body_text())})
    rows = rows.withColumns({"_json": F.try_parse_json("_text"), "_keys": F.json_object_keys("_text")})
    rows = rows.withColumn(
        "_form",
        F.when(F.col("body").isNull(), "none").when(F.col("_json").isNull(), "invalid").otherwise(F.schema_of_variant("_json").substr(1, 6)),
    )
    headers, body_keys, json_form = F.col("_headers"), F.col("_keys"), F.col("_form")
    props_form = (
        F.when(F.col("properties").isNull(), "none").when(headers.isNull(), "invalid").otherwise("object")
    )
    q = F.col("stream")
    scalar = F.array(
        _token("q", q),
        _token("kind", F.col("body_kind")),
        _token("form", D.annotation_form()),
        _token("rk", D.routing_key()),
        _token("ct", headers.getItem("content_type")),
        _token("retry", headers.getItem("retry")),
        _token("props", props_form),
        _token("utf8", D.body_repaired()),
        _token("json", json_form),
        _token("q_kind", F.concat_ws("|", q, F.coalesce(F.col("body_kind"), F.lit("<null>")))),
        _token("q_json", F.concat_ws("|", q, json_form)),
    )
    tokens = F.concat(
        scalar,
        _prefixed("hk", F.map_keys(headers)),
        _prefixed("bk", body_keys),
        _prefixed("q_bk", F.transform(body_keys, lambda k: F.concat_ws("|", q, k))),
    )
    return rows.select(
        *envelope.columns,
        tokens.alias("tokens"),
        F.log1p(F.coalesce(D.body_bytes(), F.lit(0))).cast("double").alias("log_body_bytes"),
        F.coalesce(F.size(F.map_keys(headers)), F.lit(-1)).cast("double").alias("n_headers"),
        F.coalesce(F.size(body_keys), F.lit(-1)).cast("double").alias("n_body_keys"),
    )
