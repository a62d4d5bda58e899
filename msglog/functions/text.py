"""Text helpers that stay inside Spark SQL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's lower() applies Unicode full case mapping (U+0130 becomes two code
# points, a word-final capital sigma becomes U+03C2).  Simple case mapping
# maps each code point to one code point; only these two letters differ, so
# mapping them first makes lower() simple.
_FULL_MAPPING_SOURCES = "İΣ"
_SIMPLE_MAPPING_TARGETS = "iσ"

# Leading and trailing white space, Unicode separators included.
EDGE_SPACE_PATTERN = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def simple_lower(text: Column) -> Column:
    """Lower-case by Unicode simple case mapping (one code point to one)."""
    return F.lower(F.translate(text, _FULL_MAPPING_SOURCES, _SIMPLE_MAPPING_TARGETS))


def trim_space(text: Column) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.regexp_replace(text, EDGE_SPACE_PATTERN, "")
