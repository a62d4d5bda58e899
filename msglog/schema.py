"""The two schemas of the library: the raw envelope and the public row."""

from pyspark.sql.types import (
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A delivered message as archived from the broker, before any decoding.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("stream", StringType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp_ms", LongType(), True),
        StructField("annotations", StringType(), True),
        StructField("properties", StringType(), True),
        StructField("body_kind", StringType(), True),
        StructField("body", BinaryType(), True),
    ]
)

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# The fixed four-column row a stream consumer sees.  The offset is not part of
# it; callers ask for it explicitly.
PUBLIC_SCHEMA = StructType(
    [
        StructField("routingKey", StringType(), True),
        StructField("headers", MapType(StringType(), StringType(), True), True),
        StructField("body", StringType(), True),
        StructField("receiveTimestamp", TimestampType(), True),
    ]
)

PUBLIC_COLUMNS = [f.name for f in PUBLIC_SCHEMA.fields]
