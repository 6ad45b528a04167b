"""Parsing rules on made-up text values, including the junk a bulk download carries."""

import datetime as dt
import math

from pyspark.sql import functions as F

from reliefcost.functions import iso_timestamp, log1p_clip, money, money_readable, normalize_category, strict_flag, elapsed_days


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr("v")).collect()]


def test_iso_timestamps(spark):
    got = _one(
        spark,
        iso_timestamp,
        [
            "2020-03-02T00:00:00.000Z",
            "2021-08-03T23:30:00.000-05:00",
            "2020-03-08T10:30:00+05:30",
            "2020-03-02",
            "2020-03-02T01:02",
            "03/01/2020",
            "TBD",
            "not a date",
            "0000-00-00",
            "NaT",
            "",
            None,
            "2020",
            "2020-02-30",
        ],
    )
    assert got[:5] == [
        dt.datetime(2020, 3, 2),
        dt.datetime(2021, 8, 4, 4, 30),
        dt.datetime(2020, 3, 8, 5, 0),
        dt.datetime(2020, 3, 2),
        dt.datetime(2020, 3, 2, 1, 2),
    ]
    assert got[5:] == [None] * 9


def test_iso_timestamps_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, iso_timestamp, ["2021-11-07T05:30:00Z", "2021-11-07T01:30:00-04:00", "2021-03-14T02:30"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2021, 11, 7, 5, 30), dt.datetime(2021, 11, 7, 5, 30), dt.datetime(2021, 3, 14, 2, 30)]


def test_strict_flags(spark):
    got = _one(spark, strict_flag, ["True", "FALSE", "TRUE", "1", "0", "yes", " true", "maybe", None])
    assert got == [True, False, True, None, None, None, None, None, None]


def test_money_text(spark):
    got = _one(
        spark,
        lambda c: money(c),
        ["12345.67", "1,234.50", "$5,000", "1.234500e+04", "1e3", "-7", "+.5", "NA", "N/A", "null", "NaN", "-", "", "1d", "Infinity", None],
    )
    assert got == [12345.67, 0, 0, 12345.0, 1000.0, -7.0, 0.5, 0, 0, 0, 0, 0, 0, 0, 0, 0]


def test_money_double(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (None,), (-2.0,)], "v double")
    got = [r[0] for r in df.select(money("v", df.schema["v"].dataType), money_readable("v", df.schema["v"].dataType)).collect()]
    assert got == [1.5, 0.0, 0.0, -2.0]
    ok = [r[0] for r in df.select(money_readable("v", df.schema["v"].dataType)).collect()]
    assert ok == [True, False, None, True]


def test_money_readable_text(spark):
    got = _one(spark, lambda c: money_readable(c), ["1.5", "NaN", "$5", None, "1e-3"])
    assert got == [True, False, False, None, True]


def test_log1p_clip(spark):
    got = _one(spark, log1p_clip, [-5.0, 0.0, None, math.e - 1], "v double")
    assert got[:3] == [0.0, 0.0, None]
    assert abs(got[3] - 1.0) < 1e-12


def test_normalize_category(spark):
    got = _one(spark, normalize_category, [" tx ", "TX", "\tfl ", None, "Severe Storm"])
    assert got == ["TX", "TX", "FL", "NAN", "SEVERE STORM"]


def test_elapsed_days(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2020, 1, 1, 23), dt.datetime(2020, 1, 2, 1)),
            (dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 8, 12)),
            (dt.datetime(2020, 1, 8), dt.datetime(2020, 1, 1)),
            (None, dt.datetime(2020, 1, 1)),
        ],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(elapsed_days("a", "b")).collect()] == [0, 7, 0, None]


def test_widened_flags(spark):
    got = _one(spark, lambda c: strict_flag(c, ("true", "1", "yes"), ("false", "0", "no")), ["1", "YES", "0", "no", "True", "maybe"])
    assert got == [True, True, False, False, True, None]


def test_final_line_break_and_overflow_are_unreadable(spark):
    assert _one(spark, iso_timestamp, ["2020-03-02\n", "2020-03-02T00:00:00Z\n"]) == [None, None]
    assert _one(spark, money, ["12.5\n", "1e999", "-1e999", "1e300"]) == [0.0, 0.0, 0.0, 1e300]
    assert _one(spark, money_readable, ["12.5\n", "1e999", "12.5"]) == [False, False, True]


def test_elapsed_days_across_a_clock_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2020-03-08 02:30:00' AS a, TIMESTAMP_NTZ '2020-03-09 02:30:00' AS b")
        assert df.select(elapsed_days("a", "b"), elapsed_days("b", "a")).first()[:] == (1, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
