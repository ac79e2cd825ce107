"""Month-end finding figures as reported at the time and as known now."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from auditlake.functions import normalise_status

STATUSES = ("Open", "In Progress", "Closed", "Unknown")

MONTHS = tuple(dt.date(2026, month, 1) for month in range(7, 13))


def _month_end(month: dt.date) -> Column:
    """First instant (UTC) of the month after ``month``."""
    after = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return F.lit(f"{after} 00:00:00+00:00").cast("timestamp")


def restated_month_ends(feed: DataFrame, months: Sequence[dt.date] = MONTHS) -> DataFrame:
    """Per month and status, the findings that had the status at the end of
    the month: ``reported`` by the changes that had arrived by then,
    ``restated`` by all changes known now, and those ``added`` to or
    ``removed`` from the reported ones.

    A finding has the status of its last change before the month's end, none
    after a deletion. One aggregate per finding keeps the last change for
    every month and view, so the feed is shuffled once, combined map-side,
    and repeated deliveries make no difference. Months and statuses without
    findings have zeros.
    """
    status = F.when(F.col("op") != "DELETE", normalise_status("finding_status"))
    change = F.struct("event_ts", "change_id", status.alias("status"))

    def last(known: Column) -> Column:
        return F.max(F.when(known, change))["status"]

    views = [F.struct(F.lit(m).alias("month"),
                      last((F.col("event_ts") < _month_end(m)) & (F.col("ingest_ts") < _month_end(m))).alias("then"),
                      last(F.col("event_ts") < _month_end(m)).alias("now")) for m in months]
    moves = (feed.groupBy("finding_id").agg(F.array(*views).alias("views")).select(F.inline("views"))
             .groupBy("month", "then", "now").agg(F.count(F.lit(1)).alias("findings")))
    grid = (feed.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, months))).alias("month"))
            .withColumn("finding_status", F.explode(F.array(*map(F.lit, STATUSES)))))
    then, now = (F.col(c).eqNullSafe(F.col("finding_status")) for c in ("then", "now"))

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("findings"))), F.lit(0)).cast("long")

    return (grid.join(moves, "month", "left").groupBy("month", "finding_status")
            .agg(total(then).alias("reported"), total(now).alias("restated"),
                 total(now & ~then).alias("added"), total(then & ~now).alias("removed")))
