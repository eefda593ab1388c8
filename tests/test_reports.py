"""Reports without reference SQL, checked against brute-force pandas versions."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from windledger.config import RunConfig
from windledger.operators.curve import fit_logistic_curves
from windledger.plans import history, reports, steps

CFG = RunConfig(as_of=dt.datetime(2020, 1, 1))


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def clean(spark, base):
    return history.clean_history(spark, base, CFG).toPandas()


def test_quantiles_are_values_within_the_rank_bound(spark, base, clean):
    got = reports.approx_output_quantiles(spark, base, cfg=CFG).toPandas().set_index("gen_id")
    for gen_id, grp in clean.dropna(subset=["gen_mw"]).groupby("gen_id"):
        values = np.sort(grp["gen_mw"].to_numpy())
        n = len(values)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = got.loc[gen_id, col]
            ranks = np.nonzero(values == v)[0] + 1
            target = math.ceil(q * n)
            assert ranks.size and np.min(np.abs(ranks - target)) <= 0.01 * n + 1e-9


def test_distinct_periods_within_five_percent(spark, base):
    exact = (
        steps.metered_output(spark, base, CFG).groupBy("gen_id").agg(F.count_distinct("datetime").alias("e"))
    )
    got = reports.approx_distinct_periods(spark, base, cfg=CFG).join(exact, "gen_id").collect()
    assert got and all(abs(r["n_periods"] - r["e"]) <= 0.05 * r["e"] for r in got)


def test_sigma_clip_matches_a_pandas_loop(spark, base, clean):
    got = reports.power_curve_sigma_clip(spark, base, cfg=CFG).toPandas()
    rows = clean.dropna(subset=["ws", "gen_mw"]).copy()
    rows["bin"] = np.floor(rows["ws"] / 0.5).astype(int)
    rounds = 0
    while rounds < 20:
        rounds += 1
        g = rows.groupby(["gen_id", "bin"])["gen_mw"]
        mean, sd = g.transform("mean"), g.transform(lambda x: x.std(ddof=0))
        keep = ((rows["gen_mw"] - mean).abs() <= 3 * sd) | (sd == 0)
        removed = (~keep).sum()
        rows = rows[keep]
        if removed == 0:
            break
    assert set(got["rounds"]) == {rounds}
    key = lambda df: sorted(zip(df["gen_id"], df["datetime"]))
    assert key(got) == key(rows)


def test_anomalies_match_a_pandas_median(spark, base, clean):
    got = reports.power_curve_anomalies(spark, base, threshold=0.25, cfg=CFG).toPandas()
    rows = clean.dropna(subset=["ws", "gen_mw", "capacity"]).copy()
    rows["bin"] = np.floor(rows["ws"] / 0.5).astype(int)
    rows["median_mw"] = rows.groupby(["gen_id", "bin"])["gen_mw"].transform("median")
    far = rows[(rows["gen_mw"] - rows["median_mw"]).abs() > 0.25 * rows["capacity"]]
    assert sorted(zip(got["gen_id"], got["datetime"])) == sorted(zip(far["gen_id"], far["datetime"]))
    merged = got.merge(far, on=["gen_id", "datetime"], suffixes=("", "_pd"))
    assert np.allclose(merged["median_mw"], merged["median_mw_pd"])


def test_logistic_fit_recovers_a_known_curve(spark):
    # Made-up bins drawn exactly from a curve with v0 = 8 m/s and k = 0.9.
    cap, v0, k = 50.0, 8.0, 0.9
    speeds = np.arange(0.25, 20, 0.5)
    bins = pd.DataFrame({
        "gen_id": 1, "bin": np.arange(len(speeds)), "n": 100, "mean_ws": speeds,
        "median_mw": cap / (1 + np.exp(-k * (speeds - v0))), "capacity": cap,
    })
    fit = fit_logistic_curves(spark.createDataFrame(bins)).collect()[0]
    assert abs(fit["v0"] - v0) < 1e-6 and abs(fit["k"] - k) < 1e-6 and fit["rmse_mw"] < 1e-6


def test_curve_model_has_one_row_per_generator(spark, base, clean):
    got = reports.power_curve_model(spark, base, cfg=CFG).toPandas()
    assert sorted(got["gen_id"]) == sorted(clean.dropna(subset=["ws", "gen_mw"])["gen_id"].unique())
    fitted = got.dropna(subset=["k"])
    assert (fitted["k"] > 0).all() and (fitted["rmse_mw"] >= 0).all()


def test_curtailed_energy_is_never_negative_and_counts_curtailed_rows(spark, base):
    got = reports.curtailed_energy_estimate(spark, base, cfg=CFG).toPandas()
    assert (got["lost_mwh"] >= 0).all()
    curt = steps.curtailment_by_month(spark, base, CFG).toPandas()
    total = curt.set_index(["gen_id", "month"])[["n_acceptance", "n_constraint"]].sum(axis=1)
    for r in got.itertuples():
        assert r.n_curtailed <= total.loc[(r.gen_id, r.month)]


def test_version_overlaps_on_made_up_versions(spark, tmp_path):
    # Made-up unit versions: a chain, an open end, an exact repeat, an inverted interval
    # and a version months later, so overlaps cross month buckets.
    from windledger.sources import source_schema

    t = dt.datetime
    units = [
        ("A", "A", "WIND", t(2011, 1, 1), t(2011, 3, 15)),
        ("A", "A", "WIND", t(2011, 3, 15), t(2011, 5, 1)),   # touches the first at one instant
        ("A", "A", "WIND", t(2011, 5, 2), None),             # open end
        ("A", "A", "WIND", t(2011, 9, 1), t(2011, 9, 2)),    # inside the open one
        ("A", "A", "WIND", t(2011, 9, 1), t(2011, 9, 2)),    # exact repeat
        ("A", "A", "WIND", t(2011, 7, 1), t(2011, 6, 1)),    # inverted: holds no instant
        ("B", "B", "CCGT", t(2011, 1, 1), t(2011, 2, 1)),
    ]
    base = tmp_path / "extracts"
    for name in ("bm_units",):
        spark.createDataFrame(units, source_schema(name)).write.parquet(str(base / f"{name}.parquet"))
    for name in ("wind_generator", "gen_frcstr_loc_map", "weather_locations", "spf_frcstr_loc_station_map",
                 "vweath_dict", "vactweather", "weather_frcst_data", "gen_metered_data",
                 "general_date_times", "baar_bidoffer_acceptance", "vw_cst_bid_units"):
        spark.createDataFrame([], source_schema(name)).write.parquet(str(base / f"{name}.parquet"))
    got = sorted(tuple(r) for r in reports.unit_version_overlaps(spark, str(base)).collect())

    def brute():
        far = t(9999, 12, 31)
        out = []
        for i in range(len(units)):
            for j in range(i + 1, len(units)):
                a, b = units[i], units[j]
                if a[0] != b[0]:
                    continue
                lo = max(a[3], b[3])
                hi = min(a[4] or far, b[4] or far)
                if lo <= hi:
                    key = lambda u: (u[3], u[4] is None, u[4] or far)
                    first, second = (a, b) if key(a) <= key(b) else (b, a)
                    out.append((a[0], first[3], first[4], second[3], second[4]))
        return sorted(out)

    assert got == brute()
