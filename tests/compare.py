"""Comparing a Spark result with DuckDB reference SQL over the same Parquet extracts."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

SOURCE_NAMES = (
    "wind_generator", "gen_frcstr_loc_map", "weather_locations", "spf_frcstr_loc_station_map",
    "vweath_dict", "vactweather", "weather_frcst_data", "gen_metered_data",
    "general_date_times", "bm_units", "baar_bidoffer_acceptance", "vw_cst_bid_units",
)


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    # Values are tagged by kind so mixed kinds never compare; floats are rounded
    # so that tiny differences keep the order.
    def key(v):
        if v is None:
            return (0, 0)
        if isinstance(v, bool):
            return (1, int(v))
        if isinstance(v, float):
            return (2, round(v, 3))
        if isinstance(v, int):
            return (2, v)
        if isinstance(v, str):
            return (3, v)
        return (4, v)

    return tuple(key(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, base_dir: str, sql: str, limit_report: int = 10):
    """Multiset equality of the Spark rows and the DuckDB rows, floats within 1e-6."""
    cols, expected = duck_rows(base_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    if len(got) == len(want) and all(
        len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)) for g, w in zip(got, want)
    ):
        return len(want)
    g, w = Counter(got), Counter(want)
    missing, extra = w - g, g - w
    raise AssertionError(
        f"{len(got)} rows vs {len(want)} expected; {sum(missing.values())} missing, e.g. "
        f"{list(missing)[:limit_report]}; {sum(extra.values())} extra, e.g. {list(extra)[:limit_report]}"
    )
