"""msglog: Spark-native access to append-only, offset-addressed message logs.

A message log is read either from an archived Parquet table of raw envelopes
(one row per delivered message, partitioned by queue) or as a capped
micro-batch stream.  Decoding into public rows (routing key, headers, body,
receive time) is expressed with built-in Spark SQL functions so Catalyst can
prune, push down and code-generate it.
"""

from msglog.schema import ENVELOPE_SCHEMA, PUBLIC_SCHEMA
from msglog.functions.decode import to_rows

__all__ = ["ENVELOPE_SCHEMA", "PUBLIC_SCHEMA", "to_rows"]
