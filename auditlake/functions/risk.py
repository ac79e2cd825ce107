"""Ageing, look-back band and trend expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from auditlake.functions.text import _col
from auditlake.schemas import BANDS, TREND_THRESHOLD


def reporting_date(as_of: dt.date | str | None = None) -> Column:
    """The anchor date of a run as a literal. Without ``as_of`` the current
    day in UTC is taken once, on the Python side, so every stage of a run sees the
    same day."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def days_open(opened: Column | str, closed: Column | str, as_of: Column) -> Column:
    """Days from opening to closing, or to the reporting date when there is
    no closing date. Negative for a finding opened in the future."""
    return F.datediff(F.coalesce(_col(closed), as_of), _col(opened)).cast("long")


def is_overdue(status: Column | str, due: Column | str, as_of: Column) -> Column:
    """True when the normalised status is not Closed and the due date lies
    before the reporting date; never NULL."""
    return F.coalesce((_col(status) != F.lit("Closed")) & (_col(due) < as_of), F.lit(False))


def in_lookback(date: Column | str, min_age: int | None, max_age: int | None, as_of: Column) -> Column:
    """True when ``as_of - date`` in days lies in [min_age, max_age]; a
    missing bound is open. NULL dates give NULL."""
    d = _col(date)
    cond = F.lit(True)
    if max_age is not None:
        cond = cond & (d >= F.date_sub(as_of, max_age))
    if min_age is not None:
        cond = cond & (d <= F.date_sub(as_of, min_age))
    return cond


def band_condition(band: str, date: Column | str, as_of: Column) -> Column:
    """Membership of a named look-back band (see ``schemas.BANDS``)."""
    lo, hi = BANDS[band]
    return in_lookback(date, lo, hi, as_of)


def round_score(c: Column | str) -> Column:
    """Round to two decimals on the scaled value, so half-way cases follow
    the binary value of the double."""
    return F.round(_col(c) * 100, 0) / 100


def score_change(current: Column | str, past: Column | str) -> Column:
    """Current average minus a past one, to two decimals; NULL if either is."""
    return round_score(_col(current) - _col(past))


def trend_direction(change: Column | str, threshold: float = TREND_THRESHOLD) -> Column:
    """Improving below -threshold, Deteriorating above +threshold, else
    Stable (NULL included)."""
    c = _col(change)
    return (F.when(c < -threshold, F.lit("Improving"))
            .when(c > threshold, F.lit("Deteriorating"))
            .otherwise(F.lit("Stable")))
