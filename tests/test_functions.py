"""Column expressions on small made-up values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from auditlake.functions import (
    is_blank, normalise_rag, normalise_severity, normalise_status, round_score, trend_direction,
    trim_text, try_date, try_score, upper_code, utc_day, word_tokens,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_trim_strips_unicode_spaces_but_not_tabs(spark):
    df = one_col(spark, ["  a  ", " b　", "\tc\t", "d ", None])
    assert [r[0] for r in df.select(trim_text("v")).collect()] == ["a", "b", "\tc\t", "d", None]


def test_upper_code_and_blank(spark):
    df = one_col(spark, [" amber flag ", "", " \t ", "x", None])
    rows = df.select(upper_code("v"), is_blank("v")).collect()
    assert [tuple(r) for r in rows] == [("AMBER FLAG", False), ("", True), ("\t", True), ("X", False), (None, None)]


@pytest.mark.parametrize("text, expected", [
    ("2026-03-05", dt.date(2026, 3, 5)),
    ("2026/03/05", dt.date(2026, 3, 5)),
    ("2026-3-5", dt.date(2026, 3, 5)),
    (" 2026-03-05 00:00:00 ", dt.date(2026, 3, 5)),
    ("2024-02-29T10:00", dt.date(2024, 2, 29)),
    ("2026-02-30", None), ("2026-13-01", None), ("31/12/2025", None), ("n/a", None),
    ("", None), ("2024", None), ("2024-01", None), ("2024-01-05 junk", None), (None, None),
    ("2026-01-05 99:99", None), ("2026-01-05 24:00", None), ("2026-01-05\n", None),
    ("2026-01-05T23:59:59.5", dt.date(2026, 1, 5)),
])
def test_try_date(spark, text, expected):
    assert one_col(spark, [text]).select(try_date("v")).first()[0] == expected


def test_try_score(spark):
    df = one_col(spark, ["7.25", " 8 ", "7,25", "n/a", "", "-1.5", "+2", "1e3", ".5", None, "7.25\n"])
    assert [r[0] for r in df.select(try_score("v")).collect()] == [7.25, 8.0, None, None, None, -1.5, 2.0,
                                                                    None, None, None, None]


def test_normalisation_aliases_and_unknown(spark):
    df = one_col(spark, [" amber flag ", "a", "GREEN ", "r", "yellow", None, "In  Progress", "open\t"])
    rows = df.select(normalise_rag("v"), normalise_status("v"), normalise_severity("v")).collect()
    assert [r[0] for r in rows] == ["Amber", "Amber", "Green", "Red", "Unknown", "Unknown", "Unknown", "Unknown"]
    assert [r[1] for r in rows][-2:] == ["Unknown", "Unknown"]
    sev = one_col(spark, ["critical ", " Medium", "Sev1", "low"]).select(normalise_severity("v")).collect()
    assert [r[0] for r in sev] == ["Critical", "Medium", "Unknown", "Low"]


def test_round_and_trend(spark):
    df = one_col(spark, [0.5, -0.5, 0.504, -0.506, None], "double")
    rows = df.select(round_score("v"), trend_direction(round_score("v"))).collect()
    assert [tuple(r) for r in rows] == [(0.5, "Stable"), (-0.5, "Stable"), (0.5, "Stable"),
                                        (-0.51, "Improving"), (None, "Stable")]


def test_word_tokens_split_at_non_letters(spark):
    df = one_col(spark, ["Segregation-of duties, Über 2x!"])
    assert df.select(word_tokens("v")).first()[0] == ["segregation", "of", "duties", "über", "2x"]


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 7, 5, 23, 30),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = df.select(F.to_timestamp(F.lit("2026-07-05 23:30:00+00:00")).alias("t"))
        assert shifted.select(utc_day("t")).first()[0] == dt.date(2026, 7, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
