"""Text and number cleaning for values typed by hand into a sheet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: tab to carriage return, space, next line and the
# separator categories (no-break space, en/em spaces, line and paragraph
# separators, ideographic space, ...). Spark's trim() strips only spaces.
WHITESPACE_CLASS = r"[\x{09}-\x{0D}\x{85}\p{Z}]"
_TRIM_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Latin letters with accents and the ASCII letter each one loses its accent to.
ACCENTED = "ÁÀÂÄÃÅáàâäãåÉÈÊËéèêëÍÌÎÏíìîïÓÒÔÖÕóòôöõÚÙÛÜúùûüÑñÇçÝýÿ"
UNACCENTED = "AAAAAAaaaaaaEEEEeeeeIIIIiiiiOOOOOoooooUUUUuuuuNnCcYyy"
# Combining diacritical marks, left behind when accents are typed decomposed.
_COMBINING_MARKS = r"[\x{0300}-\x{036F}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces too)."""
    return F.regexp_replace(_col(c), _TRIM_PATTERN, "")


def sentence_case(c) -> Column:
    """First character upper case, the rest lower case (not title case)."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def strip_accents(c) -> Column:
    """Replace accented Latin letters by their ASCII base letter."""
    return F.translate(F.regexp_replace(_col(c), _COMBINING_MARKS, ""), ACCENTED, UNACCENTED)


def null_if(c, sentinel: str) -> Column:
    """Null where the value equals a sentinel text such as 'NE'."""
    c = _col(c)
    return F.when(c == F.lit(sentinel), F.lit(None)).otherwise(c)


def to_decimal(c, precision: int = 38, scale: int = 10) -> Column:
    """Text read as a plain decimal number; any other text gives null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(f"decimal({precision},{scale})"))


def to_number(c) -> Column:
    """Text read as a plain decimal number, as a double; other text gives null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def to_int(c) -> Column:
    """Text read as a plain decimal number and truncated toward zero.

    '1200.7' gives 1200 and '-0.5' gives 0; text such as '1,200' or 'NE',
    and values outside the integer range, give null.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL),
                  F.regexp_extract(c, r"^[+-]?[0-9]+", 0).try_cast("int"))
