"""Scalar fields of JSON payloads.

A payload is parsed once into a VARIANT with ``try_parse_json`` (null for
invalid text), and fields are read from that.  A field yields text when its
value is a JSON string (unescaped), number or boolean; it is null for JSON
null, a missing key, an object, an array, invalid JSON or a null payload.
Of a key that an object repeats, the last value counts.  Note that
``get_json_object`` alone would return text for objects and would read a field
from the valid prefix of a truncated payload.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whatever comes before the next number of a JSON text, whole strings included, and that number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def parse_payload(c: Column | str) -> Column:
    """VARIANT of the JSON text, or null when the text is null or not valid JSON.

    The parser stops after the first value.  As the only element of a list, the
    text is valid only if nothing follows that value.
    """
    text = F.col(c) if isinstance(c, str) else c
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(F.try_variant_get(listed, "$[1]", "variant").isNull(), F.try_variant_get(listed, "$[0]", "variant"))


def json_valid(c: Column | str) -> Column:
    """True when the text is valid JSON, false for invalid text and for null."""
    return F.coalesce(parse_payload(c).isNotNull(), F.lit(False))


def json_field(payload: Column | str, field: str, parsed: Column | None = None) -> Column:
    """Top-level field of a payload as text, scalars only; numbers exactly as they are written (``12.50``).

    ``parsed`` is the payload's ``parse_payload``, for callers that have it.
    """
    text = F.col(payload) if isinstance(payload, str) else payload
    sub = F.try_variant_get(parse_payload(text) if parsed is None else parsed, f"$.{field}", "variant")
    kind = F.schema_of_variant(sub)
    # A variant holds a number's value, not its spelling, so that is read with all numbers put in quotes.
    quoted = F.try_parse_json(F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"'))
    return (F.when(kind.isin("STRING", "BOOLEAN"), F.try_variant_get(sub, "$", "string"))
            .when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(quoted, f"$.{field}", "string")))
