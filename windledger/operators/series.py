"""Wind and output series: typing, horizon filters and keep-last reduction.

Each function takes the raw relation and returns a typed long table keyed by
an entity id and a UTC ``datetime``. Filters on raw columns come first so
they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import RunConfig
from ..functions import (
    clamp_output,
    decode_packed_time,
    knots_to_ms,
    nan_to_null,
    parse_meter_time,
    shift_hours,
    utc_literal,
    whole_minutes_between,
)


def convert_wind_speed(vactweather: DataFrame, cfg: RunConfig) -> DataFrame:
    """Every observation's speed in m/s (src_seq, ws_ms), no filtering."""
    return vactweather.select("src_seq", knots_to_ms("ws", cfg.speed_factor).alias("ws_ms"))


def decode_packed_times(vactweather: DataFrame) -> DataFrame:
    """Every observation with its decoded UTC time (NULL when impossible)."""
    return vactweather.select(
        "src_seq", "gdate", "gtime", decode_packed_time("gdate", "gtime").alias("datetime")
    )


def observed_wind(vactweather: DataFrame, cfg: RunConfig) -> DataFrame:
    """Station wind in m/s from the history start on.

    The cut-off compares the packed date itself, so it is pushed to the scan.
    Rows with an impossible date or time are dropped; missing speeds are kept.
    Repeated (stnum, datetime) rows are all kept with their src_seq.
    """
    rows = vactweather.filter(F.col("gdate") >= F.lit(cfg.history_start_packed))
    return rows.select(
        "stnum",
        decode_packed_time("gdate", "gtime").alias("datetime"),
        knots_to_ms("ws", cfg.speed_factor).alias("ws"),
        "src_seq",
    ).filter(F.col("datetime").isNotNull())


def forecast_horizon(weather_frcst_data: DataFrame, cfg: RunConfig) -> DataFrame:
    """Forecast rows with 0 < lead < max_lead, both strict, and the lead in minutes."""
    target, issued = F.col("target_datetime"), F.col("frcst_datetime")
    rows = weather_frcst_data.filter(
        (target > issued) & (target < shift_hours(issued, cfg.max_lead_hours))
    )
    return rows.select(
        "loc_id",
        "target_datetime",
        "frcst_datetime",
        nan_to_null("f_ws_mean").alias("f_ws_mean"),
        "src_seq",
        whole_minutes_between("frcst_datetime", "target_datetime").cast("int").alias("lead_minutes"),
    )


def latest_forecast(weather_frcst_data: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per (loc_id, target_datetime), every usable row of the latest issue.

    Ties all survive, and a row survives even with a missing speed. ``n_tied``
    counts the rows sharing that latest issue. The rank filter lets Spark cut
    each group to its top rank before the shuffle.
    """
    horizon = forecast_horizon(weather_frcst_data, cfg)
    latest_w = Window.partitionBy("loc_id", "target_datetime").orderBy(F.desc("frcst_datetime"))
    ranked = horizon.withColumn("_rank", F.rank().over(latest_w)).filter(F.col("_rank") == 1)
    tie_w = Window.partitionBy("loc_id", "target_datetime", "frcst_datetime")
    return ranked.select(
        "loc_id",
        "target_datetime",
        "frcst_datetime",
        "f_ws_mean",
        "src_seq",
        F.count(F.lit(1)).over(tie_w).alias("n_tied"),
    )


def forecast_wind(weather_frcst_data: DataFrame, cfg: RunConfig) -> DataFrame:
    """The latest usable forecast series (loc_id, datetime, frcst_datetime, ws, src_seq).

    Forecast speeds are already m/s and are not scaled. No date cut-off
    applies: pairing with meter readings supplies it.
    """
    horizon = forecast_horizon(weather_frcst_data, cfg)
    latest_w = Window.partitionBy("loc_id", "target_datetime").orderBy(F.desc("frcst_datetime"))
    return (
        horizon.withColumn("_rank", F.rank().over(latest_w))
        .filter(F.col("_rank") == 1)
        .select(
            "loc_id",
            F.col("target_datetime").alias("datetime"),
            "frcst_datetime",
            F.col("f_ws_mean").alias("ws"),
            "src_seq",
        )
    )


def forecast_validity(weather_frcst_data: DataFrame) -> DataFrame:
    """Every forecast, of any lead, with the time span in which it was the newest.

    Of repeated (loc_id, target_datetime, issue) rows the last to arrive counts. A forecast
    is valid from its issue to the next one for its location and target time (NULL: still).
    """
    keys = ["loc_id", "target_datetime", "frcst_datetime"]
    issues = keep_last(weather_frcst_data, keys, ["f_ws_mean"], keep_order=False)
    by_issue = Window.partitionBy("loc_id", "target_datetime").orderBy("frcst_datetime")
    return issues.select(
        "loc_id",
        "target_datetime",
        F.col("frcst_datetime").alias("valid_from"),
        F.lead("frcst_datetime").over(by_issue).alias("valid_to"),
        nan_to_null("f_ws_mean").alias("ws"),
    )


def forecasts_known_at(validity: DataFrame, time: dt.datetime) -> DataFrame:
    """The forecasts of :func:`forecast_validity` that were the newest at ``time`` (UTC)."""
    at = utc_literal(time)
    return validity.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def parse_text_times(gen_metered_data: DataFrame) -> DataFrame:
    """Every meter row with its parsed UTC time, NULL when unreadable."""
    return gen_metered_data.select(
        "src_seq", "metered_datetime", parse_meter_time("metered_datetime").alias("datetime")
    )


def clamp_outputs(gen_metered_data: DataFrame) -> DataFrame:
    """Every meter row's output with negatives raised to 0.0 and NaN as NULL."""
    return gen_metered_data.select("src_seq", clamp_output("gen_mw").alias("gen_mw_clamped"))


def metered_output(gen_metered_data: DataFrame, cfg: RunConfig) -> DataFrame:
    """Typed, non-negative meter series from the history start on.

    Unreadable times drop the row; repeated readings are all kept with their
    src_seq for :func:`keep_last`. Readable times sort by date as text too, so a
    first cut on the stored text reaches the scan. Rows that pass the cut on the
    parsed time have a readable layout, so it is not matched again for the result.
    """
    time = F.col("metered_datetime")
    readable = gen_metered_data.where(time >= f"{cfg.history_start:%Y-%m-%d}").where(
        parse_meter_time(time) >= utc_literal(cfg.history_start)
    )
    return readable.select(
        "gen_id", F.try_to_timestamp(time).alias("datetime"), clamp_output("gen_mw").alias("gen_mw"), "src_seq"
    )


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_col: str = "src_seq",
    count_col: str | None = None,
    keep_order: bool = True,
) -> DataFrame:
    """One row per ``keys``: the values of the row with the greatest ``order_col``.

    Written as a grouped ``max_by`` so Spark combines repeats on the map side
    before the shuffle: a feed that re-sends each reading many times costs one
    row per key and partition, not one per copy. Values are taken from the
    winning row even when NULL. Rows equal in ``order_col`` are copies.
    """
    aggs = [F.max_by(F.col(c), F.col(order_col)).alias(c) for c in value_cols]
    if keep_order:
        aggs.append(F.max(order_col).alias(order_col))
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*keys).agg(*aggs)


def meter_last(gen_metered_data: DataFrame, cfg: RunConfig) -> DataFrame:
    """The de-duplicated meter series: (gen_id, datetime, gen_mw, src_seq)."""
    return keep_last(metered_output(gen_metered_data, cfg), ["gen_id", "datetime"], ["gen_mw"])


def observed_last(vactweather: DataFrame, cfg: RunConfig) -> DataFrame:
    """The de-duplicated observation series: (stnum, datetime, ws, src_seq)."""
    return keep_last(observed_wind(vactweather, cfg), ["stnum", "datetime"], ["ws"])


def forecast_last(weather_frcst_data: DataFrame, cfg: RunConfig) -> DataFrame:
    """The de-duplicated latest forecast series: (loc_id, datetime, ws, src_seq)."""
    return keep_last(forecast_wind(weather_frcst_data, cfg), ["loc_id", "datetime"], ["ws"])


def project_series(observed: DataFrame, forecast: DataFrame) -> DataFrame:
    """Observed and forecast series in one shape (source, source_id, datetime, ws, src_seq)."""
    obs = observed.select(
        F.lit("station").alias("source"),
        F.col("stnum").alias("source_id"),
        "datetime",
        "ws",
        "src_seq",
    )
    fc = forecast.select(
        F.lit("location").alias("source"),
        F.col("loc_id").alias("source_id"),
        "datetime",
        "ws",
        "src_seq",
    )
    return obs.unionByName(fc)
