"""Column functions on made-up values, including malformed ones."""

from __future__ import annotations

import datetime as dt
import math
import time

from windledger.functions import clamp_output, decode_packed_time, knots_to_ms, parse_meter_time, trim_unicode, utc_literal


def _one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_meter_time_accepts_three_layouts_only(spark):
    values = [
        "2011-01-05 10:30:00", "2011-01-05 10:30:00.0", "2011-01-05", "2011-02-30 12:00:00",
        "0000-00-00 00:00:00", "24/01/2011 10:30", "31-DEC-10 00.30.00", "NULL", "", None,
        "2011-01-05T10:30:00", " 2011-01-05 10:30:00",
    ]
    got = _one_col(spark, values, "t STRING", parse_meter_time("t"))
    assert got[:3] == [dt.datetime(2011, 1, 5, 10, 30), dt.datetime(2011, 1, 5, 10, 30), dt.datetime(2011, 1, 5)]
    assert got[3:] == [None] * 9


def test_decode_packed_time_edges(spark):
    rows = [(20110105, 930), (20110105, 0), (20110105, 2400), (20101231, 2400), (20110105, 75),
            (20110105, 1260), (20110105, 2460), (20110105, -100), (20110230, 1000), (2011010, 1000)]
    df = spark.createDataFrame(rows, "d INT, t INT")
    got = [r[0] for r in df.select(decode_packed_time("d", "t")).collect()]
    assert got[:4] == [
        dt.datetime(2011, 1, 5, 9, 30), dt.datetime(2011, 1, 5), dt.datetime(2011, 1, 6), dt.datetime(2011, 1, 1),
    ]
    assert got[4:] == [None] * 6


def test_clamp_output_keeps_missing_missing(spark):
    got = _one_col(spark, [-1.5, -0.0, 0.0, 3.25, None, float("nan"), 120.0], "x DOUBLE", clamp_output("x"))
    assert got == [0.0, 0.0, 0.0, 3.25, None, None, 120.0]
    assert math.copysign(1.0, got[1]) == 1.0


def test_knots_to_ms(spark):
    got = _one_col(spark, [10.0, None, float("nan")], "x DOUBLE", knots_to_ms("x", 0.514444))
    assert got[0] == 10.0 * 0.514444 and got[1:] == [None, None]


def test_trim_unicode_removes_tabs_and_no_break_spaces(spark):
    values = ["\t\u00a0ABERDEEN \u00a0", " Loch  Ness\t", "caf\u00e9\u2003", None, "\u00a0 \t"]
    got = _one_col(spark, values, "s STRING", trim_unicode("s"))
    assert got == ["ABERDEEN", "Loch  Ness", "caf\u00e9", None, ""]


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("2011-01-05", 1.0)], "t STRING, x DOUBLE")
    plan = df.select(parse_meter_time("t"), clamp_output("x"), trim_unicode("t"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_meter_time_with_a_trailing_newline_is_rejected(spark):
    assert _one_col(spark, ["2011-01-05 10:30:00\n"], "t STRING", parse_meter_time("t")) == [None]


def test_time_literals_do_not_follow_the_process_time_zone(spark, monkeypatch):
    start = dt.datetime(2011, 1, 1)
    try:
        monkeypatch.setenv("TZ", "America/New_York")
        time.tzset()
        seconds = spark.range(1).select(utc_literal(start).cast("long")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert seconds == start.replace(tzinfo=dt.timezone.utc).timestamp()
