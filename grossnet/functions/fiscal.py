"""Fiscal calendar: the fiscal year starts in September.

September to December belong to the next fiscal year, so September 2020 is in
fiscal 2021 and August 2020 in fiscal 2020.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 9


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fiscal_year(date, start_month: int = FISCAL_START_MONTH) -> Column:
    """Calendar year of ``date``, plus one from ``start_month`` on; null for a null date."""
    d = _c(date)
    shift = F.when(F.month(d) >= start_month, F.lit(1)).otherwise(F.lit(0))
    return (F.year(d) + shift).cast("smallint")


def in_fiscal_year(date, year: int, start_month: int = FISCAL_START_MONTH) -> Column:
    """True for dates of fiscal year ``year``; plain bounds, so a scan can skip other years."""
    d = _c(date)
    return (d >= F.lit(dt.date(year - 1, start_month, 1))) & (d < F.lit(dt.date(year, start_month, 1)))


def fiscal_date(date, start_month: int = FISCAL_START_MONTH) -> Column:
    """The date moved into its fiscal year: months from ``start_month`` on gain
    ``13 - start_month`` calendar months (clamped to a shorter month's end)."""
    d = _c(date)
    return F.when(F.month(d) >= start_month,
                  F.add_months(d, 13 - start_month)).otherwise(d)


def month_close(date) -> Column:
    """The instant a month closes: midnight UTC starting the next month's first day."""
    nxt = F.add_months(F.trunc(_c(date), "month"), 1)
    return F.make_timestamp(F.year(nxt), F.month(nxt), F.lit(1), F.lit(0), F.lit(0),
                            F.lit(0), F.lit("UTC"))


def whole_days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end`` (timestamps), rounded down."""
    micros = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def arrived_within(date, ingested_at, days: int) -> Column:
    """True when ``ingested_at`` is at most ``days`` days after the month of ``date`` closed."""
    micros = F.unix_micros(_c(ingested_at)) - F.unix_micros(month_close(date))
    return micros <= F.lit(days * 86_400_000_000)
