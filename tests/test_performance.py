"""Reports on performance against plain loops over the same readings."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from windledger.plans import history, performance, steps
from windledger.sources import read_parquet_sources, read_generator_turbines

HALF_HOUR = dt.timedelta(minutes=30)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def clean(spark, base):
    rows = history.clean_history(spark, base).where("ws is not null and gen_mw is not null").collect()
    assert rows
    return rows


def _same(got, want):
    assert len(got) == len(want) and want
    for one, other in zip(sorted(got), sorted(want)):
        for a, b in zip(one, other):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if isinstance(b, float) else a == b, (one, other)


def test_ramps(spark, base):
    capacity = {
        r.gen_id: r.capacity for r in read_parquet_sources(spark, base).wind_generator.collect()
        if r.capacity is not None and r.capacity > 0
    }
    output = {
        (r.gen_id, r.datetime): r.gen_mw for r in steps.keep_last_reading(spark, base).collect()
        if r.gen_mw is not None and r.gen_id in capacity
    }
    hours = dt.timedelta(hours=4)
    sums = defaultdict(lambda: [0.0, 0.0, 0])
    for (gen_id, time), mw in output.items():
        if (gen_id, time - hours) in output:
            total = sums[time]
            total[0] += mw - output[gen_id, time - hours]
            total[1] += capacity[gen_id]
            total[2] += 1
    share = {time: mw / cap for time, (mw, cap, _) in sums.items()}
    sign = lambda time: 0 if abs(share.get(time, 0)) < 0.1 else math.copysign(1, share[time])
    want = []
    for time in sorted(share):
        if sign(time) and sign(time - HALF_HOUR) != sign(time):
            run = [time]
            while sign(run[-1] + HALF_HOUR) == sign(time):
                run.append(run[-1] + HALF_HOUR)
            peak = max(run, key=lambda t: (round(abs(share[t]), 12), -t.timestamp()))
            direction = "up" if sign(time) > 0 else "down"
            want.append((direction, time - hours, run[-1], peak, sums[peak][0], share[peak], sums[peak][2]))
    _same([tuple(r) for r in performance.fleet_ramp_events(spark, base).collect()], want)


def test_shifts(spark, base, clean):
    bins = defaultdict(list)
    for r in clean:
        bins[r.gen_id, math.floor(r.ws / 0.5)].append(r.gen_mw)
    days = defaultdict(lambda: defaultdict(list))
    for r in clean:
        usual = bins[r.gen_id, math.floor(r.ws / 0.5)]
        days[r.gen_id][(r.datetime - HALF_HOUR).date()].append(r.gen_mw - sum(usual) / len(usual))
    spread = lambda values: sum((v - sum(values) / len(values)) ** 2 for v in values)
    want = []
    for gen_id, found in days.items():
        order = sorted(found)
        off = [sum(found[day]) / len(found[day]) for day in order]
        splits = [(spread(off[:i]) + spread(off[i:]), i) for i in range(3, len(off) - 2)]
        if splits:
            least, i = min(splits)
            want.append((gen_id, order[i], sum(off[:i]) / i, sum(off[i:]) / (len(off) - i), 1 - least / spread(off)))
    _same([tuple(r) for r in performance.performance_shifts(spark, base, min_days=3).collect()], want)


def test_peers(spark, base, clean):
    turbines = {
        r.gen_id: (r.turbine_model.strip().lower(), r.hub_height) for r in read_generator_turbines(spark, base).collect()
        if r.turbine_model and r.turbine_model.strip() and r.hub_height and r.hub_height > 0
    }
    loads = defaultdict(lambda: defaultdict(list))
    for r in clean:
        if r.gen_id in turbines and r.capacity and r.capacity > 0:
            model, height = turbines[r.gen_id]
            loads[model, math.floor(r.ws * (height / 10) ** (1 / 7) / 0.5)][r.gen_id].append(r.gen_mw / r.capacity)
    mean = lambda values: sum(values) / len(values)
    own, expected, peers = defaultdict(list), defaultdict(list), defaultdict(set)
    for by_generator in loads.values():
        for gen_id, values in by_generator.items():
            others = [g for g in by_generator if g != gen_id]
            if others:
                own[gen_id] += values
                expected[gen_id] += [mean([mean(by_generator[g]) for g in others])] * len(values)
                peers[gen_id] |= set(others)
    want = [
        (g, turbines[g][0], len(own[g]), len(peers[g]), mean(own[g]), mean(expected[g]), mean(own[g]) / mean(expected[g]))
        for g in own
    ]
    _same([tuple(r) for r in performance.turbine_peer_comparison(spark, base).collect()], want)
