"""Arithmetic on generalized dates: years and ``YYYY-MM`` periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_year(period: Column) -> Column:
    return F.substring_index(period, "-", 1).try_cast("int")


def month_number(period: Column) -> Column:
    """Return a month index in which consecutive periods differ by one, including across year boundaries."""
    return period_year(period) * 12 + F.substring_index(period, "-", -1).try_cast("int")


def floor_to_band(year: Column, width: Column | int) -> Column:
    """Round ``year`` down to a multiple of ``width``."""
    return year - F.pmod(year, F.lit(width))


def decade(year: Column) -> Column:
    return floor_to_band(year, 10)
