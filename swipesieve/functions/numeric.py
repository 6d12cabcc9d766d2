"""Numeric expressions that safely handle nulls, NaN, infinities and empty groups."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. Spark orders NaN above infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def is_binary(label_column: str) -> Column:
    """Return true if the label is 0 or 1. As a filter, this drops nulls and all other values."""
    return F.col(label_column).isin(0, 1)


def spend_amount(amount_column: str) -> Column:
    """Return the amount if finite and positive, otherwise 0, so refunds and invalid values don't count as spend."""
    return F.when(
        is_finite(amount_column) & (F.col(amount_column) > 0), F.col(amount_column)
    ).otherwise(0.0)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def logistic(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + F.exp(-margin))


def exceeds(value: Column, threshold: float) -> Column:
    """Return 1.0 if the value is above the threshold, or 0.0 if it is at or below it."""
    return (value > threshold).cast("double")
