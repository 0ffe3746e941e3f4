"""The strict UTC parse rule."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from dealflow.functions.timestamps import coerce_timestamps, month_start, parse_utc_timestamp

GOLDEN = [
    ("2024-01-31T23:30:00-03:00", dt.datetime(2024, 2, 1, 2, 30)),
    ("2024-01-31T23:30:00Z", dt.datetime(2024, 1, 31, 23, 30)),
    ("2024-01-31 23:30:00", dt.datetime(2024, 1, 31, 23, 30)),
    ("2024-01-31", dt.datetime(2024, 1, 31)),
    ("2024-02-30", None),
    ("12:30", None),
    ("junk", None),
    (None, None),
    ("", None),
    (" 2024-01-31", None),
    ("2024-01-31 ", None),
    ("0000-00-00 00:00:00", None),
    ("31/01/2024", None),
    ("2024-01-31T24:00:00", None),
    ("2024-01-31T23:59:60", None),
    ("2024-01-31T23:30:00.123456789Z", dt.datetime(2024, 1, 31, 23, 30, 0, 123456)),
    ("2024-01-31T23:30:00.5+05:30", dt.datetime(2024, 1, 31, 18, 0, 0, 500000)),
    ("2024-01-31t23:30:00", None),
]


def test_golden_timestamps(spark):
    df = spark.createDataFrame([(s,) for s, _ in GOLDEN], "s string")
    got = [r["t"] for r in df.select(parse_utc_timestamp("s").alias("t")).collect()]
    assert got == [e for _, e in GOLDEN]


def test_independent_of_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([(s,) for s, _ in GOLDEN], "s string")
        got = [r["t"] for r in df.select(parse_utc_timestamp("s").alias("t")).collect()]
        assert got == [e for _, e in GOLDEN]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@settings(max_examples=40, deadline=None)
@given(st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 12, 31)))
def test_rendered_output_parses_back_unchanged(spark, ts):
    df = spark.createDataFrame([(ts.isoformat(sep=" "),)], "s string")
    once = df.select(parse_utc_timestamp("s").alias("t"))
    twice = once.select(parse_utc_timestamp(once["t"].cast("string")).alias("t"))
    assert once.first()["t"] == twice.first()["t"] == ts


def test_coercion_is_idempotent_and_skips_absent_columns(spark):
    df = spark.createDataFrame([("2024-01-31T23:30:00-03:00",)], "add_time string")
    once = coerce_timestamps(df, ["add_time", "missing"])
    twice = coerce_timestamps(once, ["add_time"])
    assert once.collect() == twice.collect() and once.columns == ["add_time"]
    assert twice.select(month_start("add_time")).first()[0] == dt.datetime(2024, 2, 1)


def test_texts_that_end_in_a_line_break_are_null(spark):
    # Made-up cells with stray characters; none may stop a job.
    cells = ["2024-01-31\n", "2024-01-31T10:00:00Z\n", "\n2024-01-31", "2024-01-3x", "20x4-01-31", "2024-01-31T1x:00:00Z"]
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    assert [r[0] for r in df.select(parse_utc_timestamp("t")).collect()] == [None] * len(cells)
