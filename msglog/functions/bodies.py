"""Reading typed values out of JSON message bodies, without coercion.

Spark's casts turn the text "12" into a number and a number into text.  A body
whose producer changed a field's type should be noticed instead, so the functions
here give NULL for a value of another JSON type.  Integers have no fraction or
exponent and fit 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON as RFC 8259 has it, without the parser's extensions.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

NUMBER_TYPES = "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one complete JSON object (white space around allowed, keys may repeat).

    Read both as the only element of an array and as the only value of an object: whatever
    follows the object is an error in at least one of them.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    held = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,map<string,string>>", STRICT_JSON)
    ends = F.rtrim(text, F.lit(" \t\r\n")).endswith("}")
    whole = ends & (F.size(listed) == 1) & F.try_element_at(listed, F.lit(1)).isNotNull() & (F.size(held) == 1) & F.map_values(held)[0].isNotNull()
    return F.coalesce(whole, F.lit(False))


def read_object(text: Column, fields: str) -> Column:
    """``text`` as a struct of ``fields``; NULL unless it is a complete JSON object.

    Declare text fields as ``variant`` and read them with :func:`text_value`; ``bigint``
    and ``double`` fields are NULL for values of another type.
    """
    return F.when(is_json_object(text), F.from_json(text, f"struct<{fields}>", STRICT_JSON))


def text_value(value: Column) -> Column:
    """A JSON string's text; NULL for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def integer_at(value: Column, path: str) -> Column:
    """The JSON integer at ``path`` of a variant; NULL for any other value."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found) == "BIGINT", F.try_variant_get(value, path, "bigint"))


def number_at(value: Column, path: str) -> Column:
    """The JSON number at ``path`` of a variant; NULL for any other value."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found).rlike(NUMBER_TYPES), F.try_variant_get(value, path, "double"))
