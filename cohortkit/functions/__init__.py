"""Column-level helpers shared by the operators."""

from cohortkit.functions.columns import (
    ISO_DATE_PATTERN,
    days_between,
    finite,
    pct,
    round_half_even,
    strict_date,
)

__all__ = ["ISO_DATE_PATTERN", "days_between", "finite", "pct", "round_half_even", "strict_date"]
