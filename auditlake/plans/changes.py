"""Batch jobs over the findings change feed.

A change is identified by its ``change_id``; repeated deliveries are
identical rows. A finding's changes are ordered by event time, then by
change id, whatever order they arrived in. Previous and next changes of a
finding come from ``with_neighbours``, so a finding with very many changes
still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from auditlake.functions import (
    normalise_rag, normalise_severity, normalise_status, trim_text, try_date,
)
from auditlake.functions.text import SPACE_SEPARATORS
from auditlake.operators import latest_per_key
from auditlake.operators.sequence import with_neighbours
from auditlake.plans.quality import date_sql
from auditlake.sources import KeyedTable

FEED_COLUMNS = ["change_id", "op", "event_ts", "ingest_ts", "finding_id", "audit_id", "finding_status",
                "finding_severity", "finding_rag_status", "due_date", "closed_date", "owner"]

STATE_COLUMNS = ["finding_id", "audit_id", "finding_status", "finding_severity", "finding_rag_status",
                 "due_date", "closed_date", "owner"]

# Marks findings whose last change is a DELETE.
DELETED = "is_deleted"

MICROS_PER_MINUTE = 60_000_000


def finding_changes_dedup(feed: DataFrame) -> DataFrame:
    """Each change once: repeated deliveries of a change_id collapse to one
    row (an aggregate by change_id that combines map-side)."""
    return feed.dropDuplicates(["change_id"]).select(*FEED_COLUMNS)


def normalised_changes(feed: DataFrame) -> DataFrame:
    """Changes applied once, with status, severity and RAG normalised and a
    NULL status on deletes (``state_status``)."""
    changes = finding_changes_dedup(feed)
    return changes.withColumns({
        "finding_status": normalise_status("finding_status"),
        "finding_severity": normalise_severity("finding_severity"),
        "finding_rag_status": normalise_rag("finding_rag_status"),
        "state_status": F.when(F.col("op") != "DELETE", normalise_status("finding_status")),
    })


def change_order(prefix: str = "") -> list[Column]:
    return [F.col(f"{prefix}event_ts"), F.col(f"{prefix}change_id")]


def _hour_piece() -> Column:
    """Pieces of a finding's change history: one per hour of event time."""
    return F.floor(F.unix_micros("event_ts") / 3_600_000_000)


def last_changes(changes: DataFrame) -> DataFrame:
    """The last change of every finding, by event time then change id."""
    payload = ["op", "change_id", "event_ts", "audit_id", "finding_status", "finding_severity",
               "finding_rag_status", "due_date", "closed_date", "owner"]
    return latest_per_key(changes, "finding_id", change_order(), payload)


def _last_rows(feed: DataFrame) -> DataFrame:
    """The last change of every finding as a row of the findings table."""
    return last_changes(normalised_changes(feed)).select(
        "finding_id", "audit_id", "finding_status", "finding_severity", "finding_rag_status",
        try_date("due_date").alias("due_date"), try_date("closed_date").alias("closed_date"),
        trim_text("owner").alias("owner"),
        F.col("change_id").alias("last_change_id"), F.col("event_ts").alias("last_event_ts"),
        (F.col("op") == "DELETE").alias(DELETED))


def start_current_state(table: KeyedTable, findings: DataFrame, buckets: int | None = None) -> None:
    """Start the table of current findings from a findings table with one row
    per finding; ``last_change_id`` and ``last_event_ts`` are NULL."""
    table.create(findings.select(*STATE_COLUMNS, F.lit(None).cast("long").alias("last_change_id"),
                                 F.lit(None).cast("timestamp").alias("last_event_ts"), F.lit(False).alias(DELETED)), buckets)


def apply_changes(table: KeyedTable, feed: DataFrame) -> DataFrame:
    """Merge a delivery of the change feed into the table of current findings.

    Only a finding's last change matters, and only if it comes after the one
    the table holds. An INSERT or UPDATE sets the row, whether or not it was
    there; a DELETE leaves a mark that ``current_findings`` hides, so that
    older changes delivered again do not bring the finding back. Replaying
    applied changes changes nothing. Returns what changed, as
    ``KeyedTable.merge`` does.
    """
    def later(old: Column, new: Column) -> Column:
        def when(row: Column) -> Column:
            return F.struct(row["last_event_ts"], row["last_change_id"])

        return old["last_change_id"].isNull() | (when(new) > when(old))

    return table.merge(_last_rows(feed), later)


def current_findings(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """The findings of the table that are not deleted."""
    return table.read(spark).where(~F.col(DELETED)).drop(DELETED)


def feed_extract_reconciliation(findings: DataFrame, feed: DataFrame) -> DataFrame:
    """Hold the last change of every finding in the feed against its row in
    the findings table (one per finding).

    ``outcome`` is 'deleted' or 'not_deleted' after a DELETE, 'missing' where
    the table lacks the finding, else 'different' or 'equal'. ``differing``
    names the attributes whose values differ, NULL being equal to NULL; it is
    empty for every other outcome.
    """
    compared = STATE_COLUMNS[1:]
    extract = findings.select("finding_id", F.struct(*compared).alias("extract"))
    both = _last_rows(feed).join(extract, "finding_id", "left")
    absent = F.col("extract").isNull()
    names = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"extract.{c}")), F.lit(c)) for c in compared]), lambda c: c.isNotNull())
    outcome = (F.when(F.col(DELETED), F.when(absent, "deleted").otherwise("not_deleted"))
               .when(absent, "missing").when(F.size(names) > 0, "different").otherwise("equal"))
    return both.select("finding_id", outcome.alias("outcome"),
                       F.when(F.col(DELETED) | absent, F.array().cast("array<string>")).otherwise(names).alias("differing"))


def finding_status_history(feed: DataFrame) -> DataFrame:
    """Validity intervals of each finding's status: one row per change that
    is not a DELETE, valid until the finding's next change of any kind."""
    changes = normalised_changes(feed)
    return (with_neighbours(changes, "finding_id", ["event_ts", "change_id"], _hour_piece(),
                                 nxt={"valid_to": "event_ts"})
            .where(F.col("op") != "DELETE")
            .select("finding_id", "change_id", "finding_status", "finding_rag_status",
                    F.col("event_ts").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


# Arrival-time levels of the watermark, in microseconds: minute, second,
# millisecond and microsecond. Each level looks back over the earlier slots of
# its parent slot (at most 60 or 1,000 rows per window partition); only the
# minute level is one ordered table, with one row per minute of the feed.
ARRIVAL_LEVELS = [MICROS_PER_MINUTE, 1_000_000, 1_000, 1]


def late_change_report(feed: DataFrame, delay_hours: int = 24) -> DataFrame:
    """Changes behind the event-time watermark at their arrival.

    The watermark of a change is the greatest event time among changes that
    arrived strictly before it, less ``delay_hours``. Changes are first
    reduced to one row per arrival instant (its greatest event time). The
    greatest event time before an instant is the greatest over earlier
    minutes, earlier seconds of its minute, earlier milliseconds of its
    second and earlier microseconds of its millisecond; each of these is a
    running maximum over a small table of slots. The changes then join the
    watermark of their arrival instant, so an instant or minute that holds
    many changes never gathers them in one task.
    """
    changes = finding_changes_dedup(feed).withColumns({
        "__ingest": F.unix_micros("ingest_ts"), "__event": F.unix_micros("event_ts")})
    instants = changes.groupBy("__ingest").agg(F.max("__event").alias("__max"))
    marks = instants.select("__ingest")
    for i, unit in enumerate(ARRIVAL_LEVELS):
        slot = F.floor(F.col("__ingest") / unit)
        parent = F.floor(F.col("__ingest") / ARRIVAL_LEVELS[i - 1]) if i else F.lit(0)
        earlier = Window.partitionBy("__parent").orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
        level = (instants.groupBy(parent.alias("__parent"), slot.alias("__slot"))
                 .agg(F.max("__max").alias("__slot_max"))
                 .select("__slot", F.max("__slot_max").over(earlier).alias(f"__before{i}")))
        marks = marks.withColumn("__slot", slot).join(level, "__slot").drop("__slot")
    before = F.greatest(*[F.col(f"__before{i}") for i in range(len(ARRIVAL_LEVELS))])
    marks = marks.select("__ingest", (before - F.lit(delay_hours * 3_600_000_000)).alias("__mark"))
    return (changes.join(marks, "__ingest")
            .where(F.col("__event") < F.col("__mark"))
            .select("change_id", "finding_id", "event_ts", "ingest_ts",
                    F.timestamp_micros("__mark").alias("watermark"),
                    F.floor((F.col("__ingest") - F.col("__event")) / MICROS_PER_MINUTE).cast("long")
                    .alias("delay_minutes")))


def status_transition_counts(feed: DataFrame) -> DataFrame:
    """Counts of each from-to status move between consecutive changes of a
    finding; a DELETE has status 'Deleted'."""
    changes = normalised_changes(feed).withColumn(
        "__status", F.when(F.col("op") == "DELETE", F.lit("Deleted")).otherwise(F.col("finding_status")))
    moves = (with_neighbours(changes, "finding_id", ["event_ts", "change_id"], _hour_piece(),
                             prev={"from_status": "__status"})
             .select("finding_id", "from_status", F.col("__status").alias("to_status"))
             .where(F.col("from_status").isNotNull()))
    return moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).cast("long").alias("transitions"),
        F.count_distinct("finding_id").cast("long").alias("findings"))


def reopened_findings(feed: DataFrame) -> DataFrame:
    """Findings closed and later open or in progress again: the first close,
    the first reopening after it and the number of Closed-to-open moves."""
    changes = normalised_changes(feed)
    marked = with_neighbours(changes.select("finding_id", "event_ts", "change_id", F.col("state_status").alias("s")),
                             "finding_id", ["event_ts", "change_id"], _hour_piece(),
                             prev_non_null={"prev_s": "s"})
    reopening = F.col("s").isin("Open", "In Progress")
    first_close = (marked.where(F.col("s") == "Closed").groupBy("finding_id")
                   .agg(F.min(F.struct("event_ts", "change_id")).alias("__close")))
    after = (marked.where(reopening).join(first_close, "finding_id")
             .where(F.struct("event_ts", "change_id") > F.col("__close"))
             .groupBy("finding_id")
             .agg(F.min(F.struct("event_ts", "change_id")).alias("__reopen"),
                  F.first("__close").alias("__close")))
    moves = (marked.where(reopening & (F.col("prev_s") == "Closed")).groupBy("finding_id")
             .agg(F.count(F.lit(1)).cast("long").alias("reopen_count")))
    return (after.join(moves, "finding_id", "left")
            .select("finding_id", F.col("__close.event_ts").alias("first_closed_ts"),
                    F.col("__reopen.event_ts").alias("reopened_ts"),
                    F.coalesce("reopen_count", F.lit(0)).cast("long").alias("reopen_count")))


def finding_time_to_close(feed: DataFrame) -> DataFrame:
    """For findings whose first change is an INSERT: hours from that insert
    to the first later change with status Closed (NULL if none)."""
    changes = normalised_changes(feed)
    first = (changes.groupBy("finding_id")
             .agg(F.min(F.struct("event_ts", "change_id", "op")).alias("__first"))
             .where(F.col("__first.op") == "INSERT"))
    closes = changes.where(F.col("state_status") == "Closed").select(
        "finding_id", F.struct("event_ts", "change_id").alias("__k"))
    first_close = (closes.join(first.select("finding_id", "__first"), "finding_id")
                   .where(F.col("__k") > F.struct(F.col("__first.event_ts"), F.col("__first.change_id")))
                   .groupBy("finding_id").agg(F.min("__k").alias("__close")))
    created = F.col("__first.event_ts")
    closed = F.col("__close.event_ts")
    return (first.join(first_close, "finding_id", "left")
            .select("finding_id", created.alias("created_ts"), closed.alias("closed_ts"),
                    ((F.unix_micros(closed) - F.unix_micros(created)) / 3_600_000_000.0).alias("hours_to_close")))


def due_date_extensions(feed: DataFrame) -> DataFrame:
    """Findings whose due date the change feed moved later.

    Changes count once, in event order. A change extends the due date when
    its due date (read as a date; none on a DELETE) is later than the
    finding's latest earlier due date. Per finding with an extension: how
    many, the first and the latest due date recorded, and the days added by
    the extensions. The previous due date comes from ``with_neighbours``
    and the totals from one aggregate per finding that combines map-side.
    """
    changes = finding_changes_dedup(feed).withColumn(
        "__due", F.when(F.col("op") != "DELETE", try_date("due_date")))
    linked = with_neighbours(changes, "finding_id", ["event_ts", "change_id"], _hour_piece(),
                             prev_non_null={"__prev_due": "__due"})
    due, prev = F.col("__due"), F.col("__prev_due")
    extended = due > prev
    dated = F.when(due.isNotNull(), F.struct("event_ts", "change_id", due.alias("d")))
    per_finding = linked.groupBy("finding_id").agg(
        F.count(F.when(extended, F.lit(1))).cast("long").alias("extensions"),
        F.min(dated).alias("__first"), F.max(dated).alias("__latest"),
        F.sum(F.when(extended, F.datediff(due, prev))).cast("long").alias("days_extended"))
    return (per_finding.where(F.col("extensions") > 0)
            .select("finding_id", "extensions", F.col("__first.d").alias("first_due_date"),
                    F.col("__latest.d").alias("latest_due_date"), "days_extended"))


# DuckDB SQL over the raw ``finding_updates`` table stating what the jobs
# above return; tests compare the jobs with it.
_Z = "'" + SPACE_SEPARATORS + "'"
_ORDERED_CHANGES_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM finding_updates),
n AS (
  SELECT *,
    CASE upper(trim(finding_status, {_Z})) WHEN 'OPEN' THEN 'Open' WHEN 'IN PROGRESS' THEN 'In Progress'
         WHEN 'CLOSED' THEN 'Closed' ELSE 'Unknown' END AS st,
    CASE WHEN upper(trim(finding_rag_status, {_Z})) IN ('AMBER', 'A', 'AMBER FLAG') THEN 'Amber'
         WHEN upper(trim(finding_rag_status, {_Z})) IN ('GREEN', 'G') THEN 'Green'
         WHEN upper(trim(finding_rag_status, {_Z})) IN ('RED', 'R') THEN 'Red' ELSE 'Unknown' END AS rag,
    row_number() OVER (PARTITION BY finding_id ORDER BY event_ts, change_id) AS rn,
    count(*) OVER (PARTITION BY finding_id) AS cnt
  FROM c)
"""

FINDING_CHANGES_DEDUP_SQL = "SELECT DISTINCT * FROM finding_updates"

FINDING_STATUS_HISTORY_SQL = _ORDERED_CHANGES_SQL + """
SELECT finding_id, change_id, finding_status, finding_rag_status, valid_from, valid_to, is_current FROM (
  SELECT finding_id, change_id, st AS finding_status, rag AS finding_rag_status, event_ts AS valid_from,
         lead(event_ts) OVER (PARTITION BY finding_id ORDER BY event_ts, change_id) AS valid_to,
         rn = cnt AS is_current, op
  FROM n) WHERE op <> 'DELETE'
"""

LATE_CHANGE_REPORT_SQL = _ORDERED_CHANGES_SQL + """
SELECT change_id, finding_id, event_ts, ingest_ts, watermark,
       CAST(floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 60000000) AS BIGINT) AS delay_minutes
FROM (SELECT n.*, (SELECT max(m.event_ts) FROM n m WHERE m.ingest_ts < n.ingest_ts) - INTERVAL 24 HOUR
             AS watermark FROM n)
WHERE event_ts < watermark
"""

STATUS_TRANSITION_COUNTS_SQL = _ORDERED_CHANGES_SQL + """
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT finding_id) AS findings FROM (
  SELECT finding_id,
         lag(CASE WHEN op = 'DELETE' THEN 'Deleted' ELSE st END)
           OVER (PARTITION BY finding_id ORDER BY rn) AS from_status,
         CASE WHEN op = 'DELETE' THEN 'Deleted' ELSE st END AS to_status
  FROM n) WHERE from_status IS NOT NULL GROUP BY ALL
"""

REOPENED_FINDINGS_SQL = _ORDERED_CHANGES_SQL + """,
s AS (SELECT finding_id, rn, event_ts, CASE WHEN op <> 'DELETE' THEN st END AS s FROM n),
p AS (SELECT *, last_value(s IGNORE NULLS) OVER (PARTITION BY finding_id ORDER BY rn
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_s FROM s),
fc AS (SELECT finding_id, min(rn) AS close_rn FROM s WHERE s = 'Closed' GROUP BY finding_id),
ro AS (SELECT s.finding_id, min(s.rn) AS reopen_rn FROM s JOIN fc USING (finding_id)
       WHERE s.s IN ('Open', 'In Progress') AND s.rn > fc.close_rn GROUP BY s.finding_id)
SELECT ro.finding_id,
       (SELECT event_ts FROM s x WHERE x.finding_id = ro.finding_id AND x.rn = fc.close_rn) AS first_closed_ts,
       (SELECT event_ts FROM s x WHERE x.finding_id = ro.finding_id AND x.rn = ro.reopen_rn) AS reopened_ts,
       (SELECT count(*) FROM p WHERE p.finding_id = ro.finding_id AND p.s IN ('Open', 'In Progress')
          AND p.prev_s = 'Closed') AS reopen_count
FROM ro JOIN fc USING (finding_id)
"""

FINDING_TIME_TO_CLOSE_SQL = _ORDERED_CHANGES_SQL + """
SELECT f.finding_id, f.event_ts AS created_ts, c.closed_ts,
       (epoch_us(c.closed_ts) - epoch_us(f.event_ts)) / 3600000000.0 AS hours_to_close
FROM (SELECT * FROM n WHERE rn = 1 AND op = 'INSERT') f
LEFT JOIN (SELECT finding_id, min(event_ts) AS closed_ts FROM n
           WHERE op <> 'DELETE' AND st = 'Closed' AND rn > 1 GROUP BY finding_id) c USING (finding_id)
"""

FINDING_STATE_SQL = _ORDERED_CHANGES_SQL + """
SELECT finding_id, op, change_id, event_ts, st AS finding_status, op = 'DELETE' AS is_deleted
FROM n WHERE rn = cnt
"""

FINDING_STATE_WITH_APPLIED_SQL = _ORDERED_CHANGES_SQL + """
SELECT finding_id, op, change_id, event_ts, st AS finding_status, op = 'DELETE' AS is_deleted,
       cnt AS applied_changes
FROM n WHERE rn = cnt
"""

DAILY_CHANGE_COUNTS_SQL = """
SELECT CAST(event_ts AS DATE) AS event_day, op, count(DISTINCT change_id) AS changes,
       count(DISTINCT finding_id) AS findings
FROM finding_updates GROUP BY ALL
"""

OPEN_FINDINGS_PER_AUDIT_SQL = _ORDERED_CHANGES_SQL + """
SELECT audit_id, count(*) FILTER (WHERE live AND st = 'Open') AS open_findings,
       count(*) FILTER (WHERE live AND st = 'In Progress') AS in_progress,
       count(*) FILTER (WHERE live AND st = 'Closed') AS closed
FROM (SELECT *, rn = cnt AND op <> 'DELETE' AS live FROM n) WHERE audit_id IS NOT NULL GROUP BY audit_id
"""

DUE_DATE_EXTENSIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM finding_updates),
d AS (SELECT finding_id, event_ts, change_id,
             CASE WHEN op <> 'DELETE' THEN """ + date_sql("due_date") + """ END AS due FROM c),
p AS (SELECT *,
        last_value(due IGNORE NULLS) OVER (PARTITION BY finding_id ORDER BY event_ts, change_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_due,
        first_value(due IGNORE NULLS) OVER (PARTITION BY finding_id ORDER BY event_ts, change_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_due,
        last_value(due IGNORE NULLS) OVER (PARTITION BY finding_id ORDER BY event_ts, change_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS latest_due
      FROM d)
SELECT finding_id, count(*) FILTER (WHERE due > prev_due) AS extensions,
       any_value(first_due) AS first_due_date, any_value(latest_due) AS latest_due_date,
       sum(date_diff('day', prev_due, due)) FILTER (WHERE due > prev_due) AS days_extended
FROM p GROUP BY finding_id HAVING count(*) FILTER (WHERE due > prev_due) > 0
"""
