"""Padding and missing-value markers in exported text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# What the source system writes in place of an empty field.
MISSING_MARKER = "NaN"

# Every character with the Unicode White_Space property.
ASCII_WHITE_SPACE = "\t\n\v\f\r "
WHITE_SPACE = ASCII_WHITE_SPACE + (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove Unicode white space from both ends. ASCII text gets the shorter, faster list."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.btrim(text, F.when(is_ascii, ASCII_WHITE_SPACE).otherwise(WHITE_SPACE))


def null_if_marker(text: Column, marker: str = MISSING_MARKER) -> Column:
    """Null where the whole text is the marker; case matters."""
    return F.nullif(text, F.lit(marker))


def clean_text(text: Column) -> Column:
    """The text without padding, or null if it only marks a missing value."""
    return null_if_marker(strip(text))


def is_missing_marker(text: Column, marker: str = MISSING_MARKER) -> Column:
    """Whether the text is just the marker and padding."""
    return text.contains(marker) & (strip(text) == marker)


def quote_identifier(name: str) -> str:
    """A column name that is taken literally, even with dots in it."""
    return "`" + name.replace("`", "``") + "`"
