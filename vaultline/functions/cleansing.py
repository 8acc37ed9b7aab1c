"""Column rules of the silver layer: each is a ``Column -> Column`` built from Spark's own functions.

They stay inside whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space separators removed from both ends of text: the ASCII space, no-break space,
# ogham space mark, the en quad to hair space block (U+2000-U+200A), narrow no-break space,
# medium mathematical space and ideographic space. Tabs and other controls are kept.
EDGE_SPACES = (
    "\u0020\u00a0\u1680"
    + "".join(chr(cp) for cp in range(0x2000, 0x200B))
    + "\u202f\u205f\u3000"
)

# Text that the number parser refuses although Java's parser would accept it:
# hexadecimal forms and a trailing float/double suffix such as "1d" or "2.5f".
_REFUSED_NUMBER_TEXT = r"(?i)x|[0-9.][df]\s*$"

# An underscore between two digits, which is a digit-group separator ("12_345").
_DIGIT_GROUP_UNDERSCORE = r"(?<=[0-9])_(?=[0-9])"

# Magnitudes at or beyond this are already whole at two decimal places; scaling them could overflow.
_ROUND_LIMIT = 1e15


def trim_spaces(c: Column) -> Column:
    """Strip Unicode space separators from both ends; keep tabs, inner text and case."""
    return F.btrim(c, F.lit(EDGE_SPACES))


def upper_trim(c: Column) -> Column:
    """Upper-case with Spark's full Unicode mapping, then strip edge spaces."""
    return trim_spaces(F.upper(c))


def strip_digits(c: Column) -> Column:
    """Remove every ASCII digit 0-9; other digit characters and surrounding spaces stay."""
    return F.regexp_replace(c, "[0-9]", "")


def region_rule(c: Column) -> Column:
    """Region cleansing: upper-case, trim, then drop digits (no second trim: 'asia 2' -> 'ASIA ')."""
    return strip_digits(upper_trim(c))


def to_text(c: Column) -> Column:
    """Keep a value as text whatever it looks like ('172.160' never becomes 172.16)."""
    return c.cast("string")


def parse_number(c: Column) -> Column:
    """Lenient decimal parse to double; text that is not a plain number becomes null.

    Accepts edge whitespace, exponents, NaN and infinity, and digit groups written with an
    underscore. Refuses hexadecimal, trailing 'd'/'f' suffixes, commas, units and words.
    """
    text = c.cast("string")
    refused = F.regexp_like(text, F.lit(_REFUSED_NUMBER_TEXT))
    cleaned = F.regexp_replace(text, _DIGIT_GROUP_UNDERSCORE, "")
    return F.when(refused, F.lit(None).cast("double")).otherwise(cleaned.try_cast("double"))


def round_half_away(x: Column, places: int = 2) -> Column:
    """Round half away from zero on the binary double value, as a scaled round.

    ``round(x * 100, 0) / 100`` judges 1.005 by its stored value (1.00499...), giving 1.0;
    Spark's ``round(x, 2)`` would round its decimal text up to 1.01. Values whose magnitude
    is 1e15 or more, and NaN or infinity, are returned unchanged.
    """
    scale = float(10**places)
    x = x.cast("double")
    return F.when(F.abs(x) < F.lit(_ROUND_LIMIT), F.round(x * scale, 0) / scale).otherwise(x)


def parse_rounded(c: Column) -> Column:
    """Parse a number leniently and round it to two places; unparsable text stays null."""
    return round_half_away(parse_number(c))


def fill_zero(x: Column) -> Column:
    """Replace a missing number with 0.0."""
    return F.coalesce(x, F.lit(0.0))


def epoch_to_timestamp(c: Column) -> Column:
    """Read whole epoch seconds as a UTC instant. Millisecond values are not detected."""
    return F.timestamp_seconds(c.cast("bigint"))


def label_blank(c: Column, label: str = "UNKNOWN") -> Column:
    """Show an exactly empty value as ``label``; null and all other values are unchanged."""
    return F.when(c == F.lit(""), F.lit(label)).otherwise(c)
