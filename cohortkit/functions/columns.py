"""Scalar column expressions.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO calendar date: four digits, dash, two digits, dash, two digits and
# nothing else (``\z`` is the very end of the text, so a trailing newline
# does not match; ``\d`` is an ASCII digit in Java regex).
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int = 1) -> Column:
    """Round to ``digits`` decimals, ties to even (30.25 -> 30.2, 30.75 -> 30.8).

    Scales, rounds to the nearest integer with ties to even, and scales back,
    which is how columnar engines round doubles; ``round`` in Spark would
    round ties away from zero instead.
    """
    scale = float(10 ** digits)
    return F.rint(as_col(c) * F.lit(scale)) / F.lit(scale)


def strict_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text to a date; anything that is not exactly ``fmt`` naming a real
    calendar day becomes NULL (other layouts, blanks, 2024-02-30, empty)."""
    col = as_col(c)
    parsed = F.try_to_date(col, fmt)
    if fmt == "yyyy-MM-dd":
        return F.when(col.rlike(ISO_DATE_PATTERN), parsed)
    return parsed


def finite(c) -> Column:
    """The value, or NULL where it is NaN (so aggregates skip NaN like NULL)."""
    col = as_col(c).cast("double")
    return F.when(~F.isnan(col), col)


def days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative if before)."""
    return F.datediff(as_col(later), as_col(earlier))


def pct(numerator, denominator) -> Column:
    """``numerator / denominator * 100`` as a double; NULL for a zero divisor."""
    return F.try_divide(as_col(numerator).cast("double"), as_col(denominator).cast("double")) * F.lit(100.0)
