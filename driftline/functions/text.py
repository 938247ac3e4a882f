"""Column helpers for index text and NetCDF char data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex classes: \s is [ \t\n\x0B\f\r]; [\x00-\x20] is every character up
# to and including the blank, which is what Java's String.trim removes.
_TRAILING_WS = r"\s+\z"
_SURROUNDING_WS = r"^\s+|\s+\z"
_PADDING = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def rstrip_ws(col: Column) -> Column:
    """Remove trailing white space, including a carriage return."""
    return F.regexp_replace(col, _TRAILING_WS, "")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col, _SURROUNDING_WS, "")


def trim_chars(col: Column) -> Column:
    """Turn a padded char value into text: drop leading and trailing characters
    up to U+0020 (blank, NUL, tab, ...), keeping inner blanks, case and
    non-ASCII letters. Blank- and NUL-padded forms of one text become equal."""
    return F.regexp_replace(col, _PADDING, "")


def trim_chars_array(col: Column) -> Column:
    """``trim_chars`` applied to every element of an array of text."""
    return F.transform(col, trim_chars)


def empty_to_null(col: Column) -> Column:
    return F.when(col != "", col)
