"""The cleaning rules on a small hand-built fleet (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from windledger.config import RunConfig
from windledger.operators.cleaning import build_history, history_rows
from windledger.operators.sequence import sequence_context

from .builders import calendar_rows, make_sources, ts

CFG = RunConfig(as_of=dt.datetime(2020, 1, 1))
DAY = dt.date(2011, 1, 5)


def _fleet(spark, **overrides):
    tables = dict(
        wind_generator=[
            (1, "U1", "  Farm One\t", 10.0, None),
            (2, "U2", "Farm Two", 20.0, None),
            (3, "U3", "Farm Three", 30.0, None),
            (4, "U4", "Gone", 5.0, ts("2015-01-01 00:00:00")),
        ],
        gen_frcstr_loc_map=[(1, 1, 100), (2, 1, 200), (3, 1, 300), (3, 2, 301), (4, 1, 100)],
        weather_locations=[(100, "Loc A"), (200, "Loc B"), (300, "Loc C"), (301, "Loc D")],
        spf_frcstr_loc_station_map=[(100, 500), (200, None), (300, 600), (301, 601)],
        vweath_dict=[(500, "STN A ", " AAAA\t"), (600, "STN C", "CCCC"), (601, "STN D", "DDDD")],
        vactweather=[
            (500, 20110105, 30, 10.0, 1), (500, 20110105, 100, 11.0, 2), (500, 20110105, 130, 12.0, 3),
            (500, 20110105, 200, 13.0, 4), (500, 20110105, 230, 14.0, 5),
            (600, 20110105, 100, 8.0, 6),
        ],
        weather_frcst_data=[
            (200, ts("2011-01-05 01:00:00"), ts("2011-01-05 00:00:00"), 7.0, 1),
            (200, ts("2011-01-05 01:00:00"), ts("2011-01-04 21:00:00"), 6.0, 2),
            (200, ts("2011-01-05 02:00:00"), ts("2011-01-04 20:00:00"), 9.0, 3),
        ],
        gen_metered_data=[
            (1, "2011-01-05 00:30:00", 4.0, 1), (1, "2011-01-05 00:30:00.0", 5.0, 9),
            (1, "2011-01-05 01:00:00", 5.0, 2), (1, "2011-01-05 01:30:00", 10.0, 3),
            (1, "2011-01-05 02:00:00", 10.0, 4), (1, "2011-01-05 02:30:00", None, 5),
            (2, "2011-01-05 01:00:00", -0.5, 6), (2, "2011-01-05 02:00:00", 3.0, 7),
            (3, "2011-01-05 01:00:00", 12.0, 8), (4, "2011-01-05 01:00:00", 1.0, 10),
        ],
        general_date_times=calendar_rows(DAY),
        bm_units=[("U1", "U1", "WIND", ts("2010-01-01 00:00:00"), ts("2030-01-01 00:00:00"))],
        # The bid in period 3 (01:00-01:30) removes the reading labelled 01:30.
        baar_bidoffer_acceptance=[("U1", DAY, 3, -2.0), ("U1", DAY, 4, 0.0)],
    )
    tables.update(overrides)
    return make_sources(spark, **tables)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_golden_fleet(spark):
    got = _rows(history_rows(build_history(_fleet(spark), CFG)).select("gen_id", "datetime", "ws", "gen_mw"))
    assert got == [
        (1, ts("2011-01-05 00:30:00"), 10.0 * 0.514444, 5.0),   # last arrival wins
        (1, ts("2011-01-05 02:00:00"), 13.0 * 0.514444, 10.0),  # repeat at capacity kept
        (2, ts("2011-01-05 01:00:00"), 7.0, 0.0),               # latest forecast issue, clamped output
        (3, ts("2011-01-05 01:00:00"), 8.0 * 0.514444, 12.0),   # only mapping with data
    ]


def test_gate_keeps_constraints_of_units_without_bids(spark):
    cst = [("U1", DAY, 1, "CG1", -1.0, 10.0), ("U2", DAY, 2, "CG1", -1.0, 10.0)]
    units = [
        ("U1", "U1", "WIND", ts("2010-01-01 00:00:00"), ts("2030-01-01 00:00:00")),
        ("U2", "U2", "WIND", ts("2010-01-01 00:00:00"), None),
    ]
    src = _fleet(spark, vw_cst_bid_units=cst, bm_units=units)
    gated = _rows(history_rows(build_history(src, CFG)).select("gen_id", "datetime"))
    ungated = _rows(history_rows(build_history(src, CFG.with_(constraints_require_acceptance=False))).select("gen_id", "datetime"))
    # U1 has an accepted bid, so its constraint in period 1 (label 00:30) applies either way.
    assert (1, ts("2011-01-05 00:30:00")) not in gated
    # U2 has no accepted bid: its constraint (label 01:00) applies only without the gate.
    assert (2, ts("2011-01-05 01:00:00")) in gated
    assert (2, ts("2011-01-05 01:00:00")) not in ungated


def test_null_logic_of_the_stuck_meter_test(spark):
    meter = [
        (1, "2011-01-05 00:30:00", None, 1),   # first row: kept even if NULL
        (1, "2011-01-05 01:00:00", 4.0, 2),    # after a NULL: unknown, dropped
        (1, "2011-01-05 01:30:00", 4.0, 3),    # repeat: dropped
        (1, "2011-01-05 02:00:00", 6.0, 4),    # change: kept
        (1, "2011-01-05 02:30:00", None, 5),   # NULL after the first: dropped
    ]
    src = _fleet(spark, gen_metered_data=meter, baar_bidoffer_acceptance=[])
    got = _rows(history_rows(build_history(src, CFG)).select("datetime", "gen_mw"))
    assert got == [(ts("2011-01-05 00:30:00"), None), (ts("2011-01-05 02:00:00"), 6.0)]


def test_missing_capacity_drops_repeats(spark):
    gens = [(1, "U1", "F", None, None)]
    meter = [(1, "2011-01-05 00:30:00", 3.0, 1), (1, "2011-01-05 01:00:00", 3.0, 2)]
    src = _fleet(spark, wind_generator=gens, gen_metered_data=meter, baar_bidoffer_acceptance=[])
    got = _rows(history_rows(build_history(src, CFG)).select("datetime", "gen_mw", "capacity"))
    assert got == [(ts("2011-01-05 00:30:00"), 3.0, None)]


def test_sequence_context_equals_a_whole_series_window(spark):
    rows = []
    t0 = dt.datetime(2011, 1, 30)
    for g in (1, 2):
        for i in range(0, 200, 3):  # crosses a month boundary, with gaps
            rows.append((g, t0 + dt.timedelta(hours=i), float((i // 9) % 4)))
    df = spark.createDataFrame(rows, "gen_id BIGINT, datetime TIMESTAMP, gen_mw DOUBLE")
    ctx = sequence_context(df, ["gen_id"], "datetime", lag_cols=["gen_mw"], running_sum_cols=["gen_mw"])
    w = Window.partitionBy("gen_id").orderBy("datetime")
    plain = df.select(
        "gen_id", "datetime", "gen_mw",
        F.row_number().over(w).cast("long").alias("position"),
        F.lag("gen_mw").over(w).alias("prev_gen_mw"),
        F.sum("gen_mw").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_gen_mw"),
    )
    assert _rows(ctx) == _rows(plain)


def test_result_does_not_depend_on_partitioning(spark):
    src = _fleet(spark)
    a = _rows(history_rows(build_history(src, CFG)))
    shuffled = src.with_tables(gen_metered_data=src.gen_metered_data.repartition(7), vactweather=src.vactweather.repartition(3))
    b = _rows(history_rows(build_history(shuffled, CFG)))
    assert a == b


def test_history_key_is_unique_and_output_never_negative(spark, data_root):
    import os

    from windledger.plans.history import clean_history

    df = clean_history(spark, os.path.join(data_root, "sf0.001"), CFG)
    n = df.count()
    assert n > 0
    assert df.select("gen_id", "datetime").distinct().count() == n
    assert df.filter(F.col("gen_mw") < 0).count() == 0


def test_single_generator_equals_its_fleet_rows(spark, data_root):
    import os

    from windledger.plans.history import clean_history, single_generator_history

    base = os.path.join(data_root, "sf0.001")
    fleet = clean_history(spark, base, CFG)
    gen = fleet.groupBy("gen_id").count().orderBy(F.desc("count")).first()["gen_id"]
    one = single_generator_history(spark, base, gen, CFG)
    assert _rows(one) == _rows(fleet.filter(F.col("gen_id") == gen))


def test_station_with_gaps_never_falls_back_to_forecasts(spark):
    # Generator 1's station has no observation at 03:00, although its location has a forecast then.
    fc = [(100, ts("2011-01-05 03:00:00"), ts("2011-01-05 01:00:00"), 9.0, 50)]
    meter = [(1, "2011-01-05 03:00:00", 2.0, 1)]
    src = _fleet(spark, weather_frcst_data=fc, gen_metered_data=meter, baar_bidoffer_acceptance=[])
    assert history_rows(build_history(src, CFG)).count() == 0


def test_horizon_applies_before_the_latest_issue(spark):
    # The latest issue has lead 0 and the next has lead exactly 6 hours: both unusable,
    # so the earlier issue with lead 3 hours wins.
    fc = [
        (200, ts("2011-01-05 06:00:00"), ts("2011-01-05 06:00:00"), 1.0, 1),
        (200, ts("2011-01-05 06:00:00"), ts("2011-01-05 00:00:00"), 2.0, 2),
        (200, ts("2011-01-05 06:00:00"), ts("2011-01-05 03:00:00"), 3.0, 3),
        (200, ts("2011-01-05 06:00:00"), ts("2011-01-05 03:00:00"), 4.0, 4),
    ]
    meter = [(2, "2011-01-05 06:00:00", 5.0, 1)]
    src = _fleet(spark, weather_frcst_data=fc, gen_metered_data=meter, baar_bidoffer_acceptance=[])
    got = _rows(history_rows(build_history(src, CFG)).select("gen_id", "ws"))
    assert got == [(2, 4.0)]  # tie on the latest usable issue: last arrival


def test_unit_validity_is_inclusive_and_open_end_matches_nothing(spark):
    from windledger.operators.curtailment import acceptance_periods

    day_start = ts("2011-01-05 00:00:00")
    units = [
        ("U1", "U1", "WIND", day_start, ts("2011-01-05 00:30:00")),  # ends exactly at period 2's start
        ("U2", "U2", "WIND", day_start, None),                        # open end: matches nothing
        ("U3", "U3", "Wind", day_start, ts("2030-01-01 00:00:00")),   # fuel compared exactly
    ]
    acc = [("U1", DAY, 2, -1.0), ("U2", DAY, 2, -1.0), ("U3", DAY, 2, -1.0), ("U1", DAY, 3, -1.0)]
    src = _fleet(spark, bm_units=units, baar_bidoffer_acceptance=acc)
    got = _rows(acceptance_periods(src.baar_bidoffer_acceptance, src.bm_units, src.general_date_times, CFG))
    assert got == [("U1", ts("2011-01-05 01:00:00"))]
