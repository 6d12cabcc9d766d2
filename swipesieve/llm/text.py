"""Text column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(col_name: str) -> Column:
    """Replace nulls with empty strings, preserving the column name."""
    return F.coalesce(col_name, F.lit("")).alias(col_name)


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``: by default, words delimited by ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lines(text: Column) -> Column:
    """Split the text on line feeds. An empty string yields one empty line."""
    return F.split(text, "\n")


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. ``lower`` is much faster than ``translate``, but only equivalent on ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def sliding(items: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` items. Pass ``items`` through ``bind_once``."""
    last_start = F.size(items) - width
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )
    # Avoid ``slice``: inside a lambda it copies the whole array on every call.
    return F.transform(
        starts,
        lambda start: combine(*(items[start + offset] for offset in range(width))),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    A separate column is not enough: the optimizer may inline it into a lambda, where it would be
    re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]
