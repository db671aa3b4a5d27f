"""Lenient parsing of the text the raw files deliver.

Every parser returns null on bad input instead of raising, so a job behaves the
same with ANSI mode on or off.  All of them are native Catalyst expressions and
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type used for measured values; means are taken on it so that
# half-up rounding of a mean is exact.
VALUE_DECIMAL = "decimal(38,10)"

# yyyy-MM-dd HH:mm:ss with either a space or a 'T' between date and time.
_WALL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Optional sign, digits with at most one dot; no exponent, no spaces.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wall_time(col: Column | str) -> Column:
    """First 19 characters as ``yyyy-MM-dd'T'HH:mm:ss`` (or a space for 'T').

    Returns a zone-free ``timestamp_ntz``; anything else, including impossible
    dates such as 30 February, gives null.  Trailing fractions or offsets are
    ignored because only the first 19 characters are read.
    """
    head = F.substring(_c(col), 1, 19)
    return F.when(head.rlike(_WALL_TIME), head.try_cast("timestamp_ntz"))


def strict_wall_time(col: Column | str) -> Column:
    """Exactly ``yyyy-MM-dd'T'HH:mm:ss`` naming a real instant, else null."""
    c = _c(col)
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        c.try_cast("timestamp_ntz"),
    )


def plain_decimal(col: Column | str, dtype: str = VALUE_DECIMAL) -> Column:
    """Text that is a plain decimal number (optional sign, one dot), else null."""
    c = _c(col)
    return F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast(dtype))


def integer_text(col: Column | str, dtype: str = "bigint") -> Column:
    """Text of a whole number (optional sign), else null."""
    c = _c(col)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast(dtype))


def whole_number(col: Column | str, dtype: str = "int") -> Column:
    """Empty or non-numeric text gives null; digits with a sign are kept."""
    return integer_text(F.trim(_c(col)), dtype)


def repaired_number(col: Column | str) -> Column:
    """Repair a reading the way the trusted-zone cleaning does.

    Each comma becomes a dot, then every character other than a digit or a dot
    is deleted (signs and units vanish, so ``-5`` reads as 5 and ``23,5°C`` as
    23.5).  What is left must be a decimal number, else null.
    """
    digits = F.regexp_replace(F.translate(_c(col), ",", "."), r"[^0-9.]", "")
    return F.when(digits.rlike(r"^([0-9]+[.]?[0-9]*|[.][0-9]+)$"), digits.try_cast("double"))


def first_comma_to_dot(col: Column | str) -> Column:
    """Replace only the first comma by a dot."""
    return F.regexp_replace(_c(col), r"^([^,]*),", "$1.")


def sheet_number(col: Column | str) -> Column:
    """Leading signed decimal after turning the first comma into a dot, else null."""
    number = F.regexp_extract(first_comma_to_dot(col), r"^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+))", 1)
    return F.when(number != "", number.try_cast("double"))


def whole_json(text: Column | str) -> Column:
    """Text that is one JSON value and nothing else, as a variant; else null.

    Parsers stop after the first value, so the text is read as the first item
    of a list whose second item must follow it.
    """
    end = "\x01end of text\x01"
    listed = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(',"\\u0001end of text\\u0001"]')))
    ended = F.try_variant_get(listed, "$[1]", "string") == end
    return F.when(ended, F.variant_get(listed, "$[0]", "variant"))


def computed_once(df):
    """The same rows, with every column computed before any later filter.

    A filter on a parsed column is otherwise pushed below the parsing, which
    then runs once for the filter and again for each column.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def round_half_up(col: Column | str, places: int) -> Column:
    """Half-up rounding to ``places`` decimals, returned as a double."""
    return F.round(_c(col), places).cast("double")


def truncate_toward_zero(col: Column | str) -> Column:
    """Drop the fraction, keeping the sign (``-2.7`` gives -2)."""
    c = _c(col)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))
