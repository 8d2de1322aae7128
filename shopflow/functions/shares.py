"""Percent shares with one decimal, computed in integer tenths.

Working in tenths keeps the remainder shares exact: two shares and their
remainder always add up to 100.0.  A zero total gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _total(total: Column) -> Column:
    return F.nullif(total.cast("long"), F.lit(0))


def truncated_tenths(n: Column, total: Column) -> Column:
    """Share of ``n`` in ``total`` in tenths of a percent, truncated."""
    return F.floor(n.cast("long") * F.lit(1000) / _total(total)).cast("long")


def rounded_tenths(n: Column, total: Column) -> Column:
    """Share of ``n`` in ``total`` in tenths of a percent, rounded half up."""
    t = _total(total)
    return F.floor((n.cast("long") * F.lit(2000) + t) / (F.lit(2) * t)).cast("long")


def tenths_to_percent(tenths: Column) -> Column:
    return (tenths / F.lit(10.0)).cast("double")


def truncated_percent(n: Column, total: Column) -> Column:
    return tenths_to_percent(truncated_tenths(n, total))


def rounded_percent(n: Column, total: Column) -> Column:
    return tenths_to_percent(rounded_tenths(n, total))
