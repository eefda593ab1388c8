"""Stores that grow by what changes. All readings and units are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from windledger import RunConfig
from windledger.operators.arrival import seq_at, split_by_arrival
from windledger.operators.cleaning import build_history, history_rows
from windledger.plans import refresh, stores
from windledger.sinks.landing import LandingStore
from windledger.sinks.ledger import Ledger
from windledger.sinks.months import MonthStore, month_digests
from windledger.sinks.readings import ReadingStore

from .builders import make_sources, ts

CFG = RunConfig(as_of=dt.datetime(2012, 1, 1))
DATE = CFG.snapshot_date
MONTHS = ("2011-01", "2011-02", "2011-04", "2011-05")


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def _fleet(spark, meter, bids=(), limits=()):
    """Two generators; the second has a station's mapping and a greater one that pairs in no month yet."""
    hours = [(month, day, hour) for month in (1, 2, 4, 5) for day in (1, 2) for hour in (0, 1, 2)]
    calendar = [(dt.date(2011, m, d), 1 + 2 * h, dt.datetime(2011, m, d, h) - dt.timedelta(minutes=30)) for m, d, h in hours]
    return make_sources(
        spark,
        wind_generator=[(1, "WIND-1", "One", 50.0, None), (2, "WIND-2", "Two", 50.0, None)],
        gen_frcstr_loc_map=[(1, 1, 10), (2, 1, 10), (2, 3, 30)],
        weather_locations=[(10, "A"), (30, "C")],
        spf_frcstr_loc_station_map=[(10, 100), (30, 300)],
        vweath_dict=[(100, "A", "AAAA"), (300, "C", "CCCC")],
        vactweather=[(100, 20110000 + m * 100 + d, h * 100, 10.0 + h, i) for i, (m, d, h) in enumerate(hours)],
        gen_metered_data=meter,
        general_date_times=calendar,
        bm_units=[(u, u, "WIND", dt.datetime(2010, 1, 1), dt.datetime(2099, 1, 1)) for u in ("WIND-1", "WIND-2")],
        baar_bidoffer_acceptance=list(bids),
        vw_cst_bid_units=list(limits),
    )


def _meter():
    rows = []
    for gen_id in (1, 2):
        for month in (1, 2, 4, 5):
            for day in (1, 2):
                for hour in (0, 1, 2):
                    # The same output from the end of one month to the start of the next, as if stuck.
                    output = 7.0 if (day, hour) in ((1, 0), (2, 2)) else 10.0 * gen_id + hour + day
                    rows.append((gen_id, f"2011-{month:02d}-{day:02d} {hour:02d}:00:00", output, len(rows) + 1))
    return rows


def _refresh(spark, scratch, before, src, **new):
    store = MonthStore(spark, scratch)
    refresh.store_history(store, before, CFG)
    nothing = {name: rows.limit(0) for name, rows in src.items()}
    months = refresh.refresh(store, src, src.with_tables(**{**nothing, **new}), before, CFG)
    columns = ("gen_id", "datetime", "ws", "gen_mw", "capacity")
    assert _rows(store.read(DATE), *columns) == _rows(history_rows(build_history(src, CFG)), *columns)
    return _rows(months, "gen_id", "month"), store


def test_late_reading_leads_to_its_month_and_the_next(spark, scratch):
    before = _fleet(spark, _meter())
    late = (1, "2011-02-02 02:00:00", 9.5, 1000)
    src = _fleet(spark, [*_meter(), late])
    months, store = _refresh(spark, scratch, before, src, gen_metered_data=_fleet(spark, [late]).gen_metered_data)
    assert months == [(1, "2011-02"), (1, "2011-04")]
    # April's first reading no longer repeats the one before it, so it is back.
    assert store.read(DATE).where("gen_id = 1 and datetime = '2011-04-01 00:00:00'").count() == 1
    assert store.read(DATE).where("gen_id = 2 and datetime = '2011-04-01 00:00:00'").count() == 0


def test_new_mapping_leads_to_all_months_of_its_generator(spark, scratch):
    before = _fleet(spark, _meter())
    observed = spark.createDataFrame([(300, 20110201, 100, 3.0, 5000)], before.vactweather.schema)
    src = before.with_tables(vactweather=before.vactweather.union(observed))
    months, store = _refresh(spark, scratch, before, src, vactweather=observed)
    assert months == [(2, month) for month in MONTHS]
    assert store.read(DATE).where("gen_id = 2").count() == 1


def test_first_bid_brings_all_constraints_into_force(spark, scratch):
    limits = [("WIND-2", dt.date(2011, 1, 1), 3, "CG01", -5.0, 1.0), ("WIND-2", dt.date(2011, 5, 1), 5, "CG01", -5.0, 1.0)]
    bid = ("WIND-2", dt.date(2011, 4, 1), 3, -2.0)
    before, src = _fleet(spark, _meter(), limits=limits), _fleet(spark, _meter(), [bid], limits)
    months, store = _refresh(spark, scratch, before, src, baar_bidoffer_acceptance=src.baar_bidoffer_acceptance)
    assert {(2, "2011-01"), (2, "2011-04"), (2, "2011-05")} <= set(months) and all(g == 2 for g, _ in months)
    gone = [r.datetime for r in store.read(DATE).where("gen_id = 1").join(store.read(DATE).where("gen_id = 2"), "datetime", "left_anti").collect()]
    assert sorted(gone) == [ts("2011-01-01 01:00"), ts("2011-04-01 01:00"), ts("2011-05-01 02:00")]


def _history(spark, rows):
    return spark.createDataFrame(
        [(g, ts(t), ws, mw, 50.0) for g, t, ws, mw in rows], "gen_id long, datetime timestamp, ws double, gen_mw double, capacity double"
    )


def test_archive_stores_a_month_again_only_if_it_changed(spark, scratch):
    store = MonthStore(spark, scratch)
    one, two, three = (1, "2011-01-05 00:00", 5.0, None), (1, "2011-01-05 00:30", None, 5.0), (2, "2011-02-01 00:00", 1.0, 1.0)
    swapped = (1, "2011-01-05 00:00", None, 5.0)
    days = {"20110201": [one, two, three], "20110202": [two, one, three], "20110203": [swapped, two, three], "20110204": [three]}
    for date, rows in days.items():
        store.publish(date, _history(spark, rows))
    files = spark.read.parquet(f"{scratch}/rows").count()
    store.publish("20110204", _history(spark, [three]))
    assert spark.read.parquet(f"{scratch}/rows").count() == files == 5
    held = {date: _rows(store.index(date), "gen_id", "month", "n_rows", "stored_date") for date in store.snapshot_dates()}
    second = (2, "2011-02", 1, "20110201")
    assert held == {
        "20110201": [(1, "2011-01", 2, "20110201"), second], "20110202": [(1, "2011-01", 2, "20110201"), second],
        "20110203": [(1, "2011-01", 2, "20110203"), second], "20110204": [second],
    }
    for date, rows in days.items():
        columns = ("gen_id", "datetime", "ws", "gen_mw")
        assert _rows(store.read(date), *columns) == _rows(_history(spark, rows), *columns)


def test_digests_tell_nulls_apart(spark):
    month = F.date_format("datetime", "yyyy-MM").alias("month")
    digest = lambda row: _rows(month_digests(_history(spark, [row]).select("*", month)), "digest_1", "digest_2")
    assert digest((1, "2011-01-05 00:00", 5.0, None)) != digest((1, "2011-01-05 00:00", None, 5.0))


def test_positions_in_order_of_arrival(spark):
    values = [*range(10, 3010, 7), 5_000_000_000, -40, 12, 12]
    rows = spark.createDataFrame([(v,) for v in values], "src_seq long")
    positions = [0, 1, 2, 3, 5, 200, len(values)]
    assert seq_at(rows, positions) == [sorted(values)[p - 1] if p else None for p in positions]
    assert seq_at(rows.limit(0), [0]) == [None]
    early, late = split_by_arrival(rows.where("src_seq > 12"), 0.5)
    assert early.count() + late.count() == len([v for v in values if v > 12]) and early.count() == (len(values) - 4) // 2


def test_readings_stay_in_few_pieces(spark, scratch):
    store, latest = ReadingStore(spark, scratch), {}
    for batch in range(1, 14):
        rows = [(1, ts("2011-01-01") + dt.timedelta(hours=batch % 5), None if batch == 13 else float(batch), batch), (batch, ts("2011-01-02"), 1.0, 100 + batch)]
        readings = spark.createDataFrame(rows, "gen_id long, datetime timestamp, gen_mw double, src_seq long")
        latest |= {(g, t): mw for g, t, mw, _ in rows}
        if batch == 6:
            store.write_piece(readings, batch)  # stopped before it counted
            store = ReadingStore(spark, scratch)
        store.append(readings, batch)
        store.append(readings, batch)
    assert [piece["level"] for piece in store.ledger.latest()] == [3, 2, 0]
    assert store.last_batch == 13 and store.expire() > 0
    assert {(r.gen_id, r.datetime): r.gen_mw for r in store.read().collect()} == latest


def test_landing_goes_on_after_a_stop(spark, scratch):
    store = LandingStore(spark, scratch)
    first, whole = _meter()[:10], _meter()
    store.land(_fleet(spark, first))
    store.write_new(_fleet(spark, whole), ("gen_metered_data", "bm_units"))  # stopped before it counted
    store = LandingStore(spark, scratch)
    assert store.read("gen_metered_data").count() == 10
    store.land(_fleet(spark, whole))
    assert _rows(store.read("gen_metered_data"), "*") == sorted(whole, key=str)
    assert store.read("bm_units").count() == 2
    record = {(r.table_name, r.landing): (r.n_landed, r.n_stored, r.high_mark) for r in store.ledger.history().selectExpr("*", "version").collect()}
    assert record["gen_metered_data", 2] == (len(whole) - 10, len(whole), len(whole))
    assert record["bm_units", 2] == (2, 2, None) and record["weather_frcst_data", 2] == (0, 0, None)


def test_ledger_refuses_a_second_writer(spark, scratch):
    one, two = (Ledger(spark, scratch, "name STRING") for _ in range(2))
    assert one.latest() == two.latest() == [] and one.history().count() == 0
    one.commit([{"name": "first"}])
    with pytest.raises(RuntimeError):
        two.commit([{"name": "second"}])
    assert Ledger(spark, scratch, "name STRING").latest() == [{"name": "first"}]


def test_readings_are_dealt_to_their_batches_once(spark):
    rows = [(1, ts("2011-01-01"), float(seq), seq) for seq in (1, 2, 5, 6, 9)]
    readings = spark.createDataFrame(rows, "gen_id long, datetime timestamp, gen_mw double, src_seq long")
    dealt = stores.written_by_batch(readings, [2, 2, 6, 9])
    assert _rows(dealt, "src_seq", "batch") == [(1, 1), (2, 1), (5, 3), (6, 3), (9, 4)]
    assert all("batch=3" in path for path in dealt.where("batch = 3").select(F.input_file_name()).toPandas().iloc[:, 0])
