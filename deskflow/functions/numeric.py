"""Exact decimal arithmetic for scores.

Scores are decimal(4,1). Weighted means are computed in integer tenths and
rounded half up with integer division, so no double or six-place decimal
intermediate can round twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PCT_TYPE = "decimal(4,1)"


def tenths(pct: Column) -> Column:
    """decimal(4,1) -> exact long tenths (NULL stays NULL)."""
    return (pct * F.lit(10)).cast("long")


def from_tenths(t: Column) -> Column:
    """Long tenths -> decimal(4,1)."""
    return (t.cast("decimal(20,0)") * F.lit(Decimal("0.1"))).cast(PCT_TYPE)


def half_up_div(num: str, den: str) -> Column:
    """round(num / den) half up, for non-negative longs named ``num``, ``den``.

    NULL when ``den`` is NULL or 0.
    """
    return F.expr(f"CASE WHEN {den} IS NULL OR {den} = 0 THEN NULL "
                  f"ELSE (2 * {num} + {den}) div (2 * {den}) END")


def half_up_tenths_mean(sum_tn: str, sum_n: str) -> Column:
    """Weighted mean of tenths values, rounded half up to one decimal."""
    return from_tenths(half_up_div(sum_tn, sum_n))


def half_up_int_from_tenths(sum_tw: str, sum_w: str) -> Column:
    """Weighted mean of tenths values, rounded half up to an integer."""
    return F.expr(f"CASE WHEN {sum_w} IS NULL OR {sum_w} = 0 THEN NULL "
                  f"ELSE CAST((2 * {sum_tw} + 10 * {sum_w}) div (20 * {sum_w}) AS INT) END")


def band(score: Column, ok: float = 80, warn: float = 55) -> Column:
    """Display band: NULL 'muted', from ``ok`` 'ok', from ``warn`` 'warn', else 'bad'."""
    return (F.when(score.isNull(), "muted")
            .when(score >= ok, "ok")
            .when(score >= warn, "warn")
            .otherwise("bad"))


def wall_clock(value) -> Column:
    """A timestamp-without-zone literal for a naive ``datetime``.

    Built from its text, so neither the machine's nor the session's time zone
    can shift it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
