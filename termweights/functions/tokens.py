"""Tokenization expressions.

A token is a maximal run of characters other than the five separators below.
Case, punctuation and Unicode are kept exactly; vertical tab and no-break
space are ordinary characters. Everything here is a JVM-side Column
expression, so tokenizing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token separators: space, tab, line feed, carriage return, form feed.
SEPARATORS = " \t\n\r\f"

# A run of one or more separators, as a Java regular expression.
SEPARATOR_RUN = r"[ \t\n\r\f]+"

BYTE_ORDER_MARK = "\ufeff"


def token_array(text: Column | str) -> Column:
    """Array of the tokens of `text`; empty for null, empty or blank text."""
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.coalesce(text, F.lit("")), SEPARATOR_RUN)
    return F.filter(parts, lambda t: t != F.lit(""))


def split_parts(text: Column | str) -> Column:
    """The text split at separator runs; may hold empty strings at the ends.

    Exploding these parts and dropping empty ones gives the tokens with a
    plain filter, which stays inside generated code, unlike a lambda filter.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.split(F.coalesce(text, F.lit("")), SEPARATOR_RUN)


def token_count(text: Column | str) -> Column:
    """Number of token occurrences in `text` (0 for null or blank text)."""
    return F.size(token_array(text))


def drop_leading_bom(line: Column | str, is_first_line: Column) -> Column:
    """Remove one leading U+FEFF from the first line of a file."""
    line = F.col(line) if isinstance(line, str) else line
    return F.when(is_first_line & line.startswith(BYTE_ORDER_MARK), line.substr(F.lit(2), F.length(line))).otherwise(line)
