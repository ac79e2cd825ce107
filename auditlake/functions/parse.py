"""Lenient parsing of text dates and scores. Bad input becomes NULL instead
of failing the job, whether or not ANSI mode is on."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from auditlake.functions.text import trim_text, _col

# A date is yyyy-m-d with '-' or '/' between the parts, optionally followed
# by a space or 'T' and a time of day from 00:00 to 23:59:59. Only \z matches
# the very end of a text; $ also matches before a final line break.
TIME_OF_DAY = r"(?:[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?)?"
DATE_PATTERN = r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})" + TIME_OF_DAY + r"\z"

# The same rule with the whole date part as group 1.
DATE_PART = r"^(\d{4}[-/]\d{1,2}[-/]\d{1,2})" + TIME_OF_DAY + r"\z"

# A score is a plain decimal number: optional sign, digits, optional
# fraction. A decimal comma ('7,25') is not accepted.
SCORE_PATTERN = r"^[+-]?[0-9]+(?:\.[0-9]+)?\z"


def try_date(c: Column | str) -> Column:
    """Parse text as a calendar date; anything else, impossible days such as
    2026-02-30 included, gives NULL. One regular expression picks the date
    part; the calendar check is the strict date parser."""
    t = trim_text(_col(c).cast("string"))
    part = F.regexp_extract(t, DATE_PART, 1)
    return F.when(part != "", F.try_to_date(F.translate(part, "/", "-"), "yyyy-M-d"))


def try_score(c: Column | str) -> Column:
    """Parse text as a double when it is a plain decimal number, else NULL."""
    t = trim_text(_col(c).cast("string"))
    return F.when(t.rlike(SCORE_PATTERN), t.try_cast("double"))


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
