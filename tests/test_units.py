"""Reports on units and power forecasts over one generator whose rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from windledger.config import RunConfig
from windledger.plans import power_forecasts, reports, units
from windledger.sources import SOURCE_TABLES, source_schema

from .builders import calendar_rows, ts

CFG = RunConfig(as_of=dt.datetime(2020, 1, 1))
DAY = dt.date(2011, 1, 5)
# Output of each half-hour of the day from 00:30 on, in a steady wind of 8 m/s.
OUTPUT = [5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 4.0, 0.0, 0.0]


@pytest.fixture(scope="module")
def base(spark):
    times = [ts("2011-01-05 00:30:00") + i * dt.timedelta(minutes=30) for i in range(len(OUTPUT))]
    always = (ts("2010-01-01 00:00:00"), ts("2030-01-01 00:00:00"))
    rows = {
        "wind_generator": [(1, "U1", "Farm", 10.0, None)],
        "gen_frcstr_loc_map": [(1, 1, 7), (1, 0, 6), (1, 1, 7)],
        "weather_locations": [(7, "Hill"), (6, "Vale")],
        "spf_frcstr_loc_station_map": [(6, 3)],
        "vweath_dict": [(3, "Field", "F")],
        "gen_metered_data": [(1, "2011-01-04 12:00:00", 6.0, 0)]
        + [(1, f"{t:%Y-%m-%d %H:%M:%S}", mw, i + 1) for i, (t, mw) in enumerate(zip(times, OUTPUT))],
        "weather_frcst_data": [(7, t, ts("2011-01-05 00:00:00"), 8.0, i) for i, t in enumerate(times)]
        + [(7, ts("2011-01-04 12:00:00"), ts("2011-01-04 11:00:00"), 8.0, 90),
           (7, ts("2011-01-05 06:00:00"), ts("2011-01-05 05:00:00"), 8.2, 91)],
        "general_date_times": calendar_rows(DAY),
        "bm_units": [("U1", "U1", "WIND", *always), ("G1", "G1", "CCGT", *always)],
        "baar_bidoffer_acceptance": [("U1", DAY, 1, -1.0)],
        "vw_cst_bid_units": [
            ("U1", DAY, 4, "A", -2.0, 1.0), ("U1", DAY, 4, "A", -2.0, 1.0), ("U1", DAY, 4, "B", -4.0, 1.0),
            ("U1", DAY, 7, "A", -2.0, 1.0), ("G1", DAY, 1, "A", 1.0, 1.0), ("X", DAY, 1, "A", float("nan"), 1.0),
        ],
    }
    folder = tempfile.mkdtemp(prefix="windledger-units-")
    for name in SOURCE_TABLES:
        spark.createDataFrame(rows.get(name, []), source_schema(name)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_energy_counts_different_rows_and_readings_once(spark, base):
    assert _sorted(units.constraint_readings_removed(spark, base, CFG)) == [
        ("G1", "2011-01", -0.5, 0), ("U1", "2011-01", 4.0, 1), ("X", "2011-01", None, 0),
    ]


def test_deny_list_restores_readings_and_allow_list_adds_periods(spark, base):
    expected = [("allow", "G1", 0, 1, 0, 0), ("deny", "U1", 4, 0, 3, 4)]
    assert _sorted(units.unit_list_trial(spark, base, CFG)) == expected
    given = CFG.with_(deny_units=("U1", "U1"), allow_units=("G1",))
    assert _sorted(units.unit_list_trial(spark, base, given)) == expected


def test_outage_spans_curtailed_readings_within_the_gap(spark, base):
    start, end = ts("2011-01-05 01:00:00"), ts("2011-01-05 04:30:00")
    assert _sorted(units.unexplained_outages(spark, base, cfg=CFG)) == [(1, start, end, 6, 8.0)]
    assert _sorted(units.unexplained_outages(spark, base, min_length_hours=4, cfg=CFG)) == []
    assert _sorted(units.unexplained_outages(spark, base, min_ws=8.5, cfg=CFG)) == []


def test_every_offered_source_is_listed(spark, base):
    assert _sorted(units.weather_source_fit(spark, base, CFG)) == [
        (1, "forecast", 6, 0, None, False), (1, "forecast", 7, 3, None, True), (1, "observed", 3, 0, None, False),
    ]


def test_forecast_ahead_uses_readings_until_the_issue(spark, base):
    ahead = power_forecasts.power_forecast_ahead
    assert _sorted(ahead(spark, base, cfg=CFG)) == [(1, ts("2011-01-05 06:00:00"), 8.2, 2.0, 3)]
    early = _sorted(ahead(spark, base, issue_time=ts("2011-01-05 03:45:00"), cfg=CFG))
    assert early == [(1, ts(f"2011-01-05 {t}:00"), 8.0, 3.0, 2) for t in ("04:00", "04:30")]


def test_backtest_knows_only_earlier_days(spark, base):
    scores = _sorted(power_forecasts.power_forecast_backtest(spark, base, cfg=CFG))
    assert scores == [(1, 1, 1, 6.0, 6.0, 6.0), (1, 4, 1, 6.0, 6.0, 6.0)]


def test_backtest_pairs_readings_once(spark, base):
    plan = power_forecasts.power_forecast_backtest(spark, base, cfg=CFG)._jdf.queryExecution().executedPlan().toString()
    assert "gen_metered_data" not in plan  # what follows reads the written history


def test_steady_wind_has_no_correlation(spark, base):
    assert _sorted(reports.wind_output_correlation(spark, base, CFG)) == [(1, 3, None)]
