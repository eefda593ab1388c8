"""Validity of forecasts, merged unit periods, runs, ranks, similar names and interpolated wind, worked by hand.

All names, readings and forecasts are made up.
"""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

from windledger import RunConfig
from windledger.operators import catalogue, curtailment, series
from windledger.operators.names import similar_names
from windledger.operators.sequence import equal_runs, ranked
from windledger.plans.interpolation import fuller_history, midpoint_errors, with_midpoints

from .builders import make_sources, ts

CFG = RunConfig(as_of=dt.datetime(2012, 1, 1))


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def test_each_forecast_holds_until_the_next_issue(spark):
    pick = random.Random(1)
    time = lambda hours: ts("2011-01-01") + dt.timedelta(hours=hours)
    issues = [(1, time(12 + pick.randint(0, 2)), time(pick.randint(0, 9)), float(i), i) for i in range(60)]
    issues.append((1, time(12), time(9), float("nan"), 100))
    forecasts = make_sources(spark, weather_frcst_data=issues).weather_frcst_data
    validity = series.forecast_validity(forecasts)
    for hour in range(-1, 12):
        best = {}
        for loc, target, issue, ws, seq in issues:
            if issue <= time(hour) and (issue, seq) >= best.get((loc, target), (issue, -1))[:2]:
                best[loc, target] = issue, seq, None if ws != ws else ws
        want = sorted(((loc, target, issue, ws) for (loc, target), (issue, _, ws) in best.items()), key=str)
        known = series.forecasts_known_at(validity, time(hour))
        assert _rows(known, "loc_id", "target_datetime", "valid_from", "ws") == want


def test_overlapping_versions_merge(spark):
    day = lambda n: dt.datetime(2011, 1, n)
    versions = [
        ("U", 1, 3), ("U", 3, 5), ("U", 2, 2), ("U", 2, 2), ("U", 6, 8), ("U", 9, 9), ("U", 12, 11), ("u", 1, 20), ("V", 4, 30), ("V", 5, 6), ("V", 8, 9)
    ]
    rows = [(u, u, "WIND", day(a), day(b)) for u, a, b in versions]
    rows += [("U", "U", "WIND", day(5), None), ("U", "U", "Wind", day(5), day(9)), ("U", "U", "CCGT", day(5), day(9))]
    units = make_sources(spark, bm_units=rows).bm_units
    got = _rows(curtailment.unit_wind_periods(units, CFG), "bmu_id", "period_start", "period_end", "n_versions")
    assert got == sorted([
        ("U", day(1), day(5), 4), ("U", day(6), day(8), 1), ("U", day(9), day(9), 1), ("u", day(1), day(20), 1), ("V", day(4), day(30), 3)
    ], key=str)


def test_runs_cross_months(spark):
    pick = random.Random(4)
    start, rows, want = ts("2011-01-28"), [], []
    for gen_id in (1, 2, 3):
        values = [pick.choice([1.0, 1.0, 1.0, 2.0, None]) for _ in range(60)] + [5.0] * 40
        times = [start + dt.timedelta(days=i if gen_id < 3 else 9 * i) for i in range(100)]
        rows += [(gen_id, time, value) for time, value in zip(times, values)]
        for value, run in groupby(zip(times, values), lambda x: x[1]):
            run = [time for time, _ in run]
            if value is not None and len(run) > 1:
                want.append((gen_id, run[0], run[-1], len(run), value))
    readings = spark.createDataFrame(rows, "gen_id long, datetime timestamp, gen_mw double")
    got = equal_runs(readings, ["gen_id"], "datetime", "gen_mw")
    assert _rows(got, "gen_id", "run_start", "run_end", "n_rows", "gen_mw") == sorted(want, key=str)


def test_ranks_share_ties_and_put_nulls_last(spark):
    names = ["b", "a", None, "b", "C", "é", None, "a b", "b"]
    got = ranked(spark.createDataFrame(list(enumerate(names)), "id int, name string"), "name", "pos").collect()
    order = sorted(n for n in names if n is not None)
    assert {r.id: r.pos for r in got} == {i: 8 if n is None else order.index(n) + 1 for i, n in enumerate(names)}


def test_similar_names_equal_a_comparison_of_all(spark):
    pick = random.Random(9)
    name = lambda: "".join(pick.choice("ABCD-1 ") for _ in range(pick.randint(0, 7)))
    ours, theirs = [name() for _ in range(60)] + [" abcd\t", None], [name() for _ in range(80)] + ["ABCD"]
    pairs = lambda n: {n.strip().lower()[i : i + 2] for i in range(len(n.strip()) - 1)}
    want = []
    for a in {n for n in ours if n}:
        for b in set(theirs):
            either = pairs(a) | pairs(b)
            if pairs(a) and pairs(b) and 2 * len(pairs(a) & pairs(b)) >= len(either):
                want.append((a, b, len(pairs(a) & pairs(b)) / len(either)))
    frame = lambda names: spark.createDataFrame([(n,) for n in names], "name string")
    assert want and _rows(similar_names(frame(ours), frame(theirs))) == sorted(want, key=str)


def test_midpoints_stand_between_neighbours_an_hour_apart(spark):
    at = lambda hour, minute=0: ts(f"2011-01-31 {hour:02d}:{minute:02d}")
    speeds = {at(20): 4.0, at(21): 6.0, at(22): None, at(23): 8.0, ts("2011-02-01 00:00"): 9.0, ts("2011-02-01 00:30"): 1.0, ts("2011-02-01 01:00"): 5.0}
    wind = spark.createDataFrame([("station", 1, t, ws) for t, ws in speeds.items()], "source string, source_id long, datetime timestamp, ws double")
    added = with_midpoints(wind).where("interpolated")
    assert _rows(added, "datetime", "ws") == [(at(20, 30), 5.0), (at(23, 30), 8.5)]
    # Only midnight has known values an hour before and after: (8 + 5) / 2 against 9.
    assert _rows(midpoint_errors(wind), "n_checked", "mae_ws") == [(1, 2.5)]


def test_fuller_history_judges_both_kinds_together(spark):
    src = make_sources(
        spark,
        wind_generator=[(1, "U", "One", 50.0, None)],
        gen_frcstr_loc_map=[(1, 1, 10)],
        weather_locations=[(10, "A")],
        spf_frcstr_loc_station_map=[(10, 100)],
        vweath_dict=[(100, "A", "AAAA")],
        vactweather=[(100, 20110105, 100 * h, 10.0, h) for h in (1, 2, 3)],
        gen_metered_data=[(1, f"2011-01-05 {t}:00", mw, i) for i, (t, mw) in enumerate(
            [("01:00", 5.0), ("01:30", 6.0), ("02:00", 6.0), ("02:30", 7.0), ("03:00", 8.0), ("03:30", 9.0)])],
    )
    pairs, clean, _ = fuller_history(src, CFG)
    assert pairs.count() == 5 and pairs.where("interpolated").count() == 2
    # 02:00 repeats the interpolated reading before it, which an exact history never sees.
    assert [(r.datetime.strftime("%H:%M"), r.interpolated) for r in clean.orderBy("datetime").collect()] == [
        ("01:00", False), ("01:30", True), ("02:30", True), ("03:00", False)
    ]


def test_catalogue_has_trimmed_station_names(spark):
    src = make_sources(
        spark,
        wind_generator=[(1, "U1 ", "One", 5.0, ts("2000-01-01")), (2, "U2", "Two", None, None)],
        gen_frcstr_loc_map=[(1, 1, 10), (1, 1, 10), (2, 2, 20), (2, 2, 30), (9, 1, 10)],
        weather_locations=[(10, " Loc A "), (20, "Loc B")],
        spf_frcstr_loc_station_map=[(10, 100), (20, None)],
        vweath_dict=[(100, "\tSTATION A  ", "AAAA")],
    )
    assert _rows(catalogue.join_catalogue(src)) == [
        (1, "U1 ", 5.0, 1, 10, " Loc A ", 100, "STATION A"), (2, "U2", None, 2, 20, "Loc B", None, None)
    ]
