"""Text normalisation.

Spark's ``trim`` strips only the space character.  Free text in the lead data
carries tabs, no-break spaces and other separators, so ``trim_ws`` strips every
character with the Unicode White_Space property at both ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_EDGE_WHITE_SPACE = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip all Unicode white space at both ends; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_WHITE_SPACE, "")


def lower_trim(c: Column | str) -> Column:
    """``lower(trim(cast(x as string)))``: the normal form of a flag or tag."""
    return F.lower(trim_ws(_col(c).cast("string")))


def upper_trim(c: Column | str) -> Column:
    """``upper(trim(x))``: the lookup key of a free-text model name."""
    return F.upper(trim_ws(_col(c)))


def digits_only(c: Column | str) -> Column:
    """Keep only the ASCII digits of a phone number."""
    return F.regexp_replace(_col(c), "[^0-9]", "")
