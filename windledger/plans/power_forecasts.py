"""Forecasting output from weather forecasts and each generator's past power curve."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import RunConfig
from ..functions import nan_to_null, utc_literal, whole_hours_between
from ..operators.cleaning import build_history
from ..sinks.workspace import written
from ..sources import read_parquet_sources

BIN_WIDTH = 0.5


def _bin(width: float) -> F.Column:
    return F.floor(F.col("ws") / float(width)).alias("bin")


def power_forecast_ahead(
    spark: SparkSession,
    base_dir: str,
    issue_time: dt.datetime | None = None,
    bin_width: float = BIN_WIDTH,
    cfg: RunConfig | None = None,
) -> DataFrame:
    """Expected output for every target time forecast by ``issue_time`` (by default the newest issue).

    The latest forecast for the location of a generator's mapping gives the wind;
    its mean clean output at such wind until the issue time gives the power.
    """
    src = read_parquet_sources(spark, base_dir)
    if issue_time is None:
        issue_time = F.timestamp_micros(
            F.lit(src.weather_frcst_data.agg(F.max(F.unix_micros("frcst_datetime"))).first()[0]).cast("long")
        )
    else:
        issue_time = utc_literal(issue_time)
    newest = F.max(F.struct("frcst_datetime", "src_seq", nan_to_null("f_ws_mean").alias("ws")))
    forecasts = (
        src.weather_frcst_data
        .where((F.col("frcst_datetime") <= issue_time) & (F.col("target_datetime") > issue_time))
        .groupBy("loc_id", "target_datetime").agg(newest.alias("newest"))
        .select("loc_id", "target_datetime", "newest.ws")
    )
    stages = build_history(src, cfg or RunConfig())
    curve = (
        stages.final.where((F.col("datetime") <= issue_time) & F.col("ws").isNotNull() & F.col("gen_mw").isNotNull())
        .groupBy("gen_id", _bin(bin_width)).agg(F.avg("gen_mw").alias("expected_mw"), F.count("*").alias("n"))
    )
    ahead = stages.chosen.select("gen_id", "loc_id").join(forecasts, "loc_id").withColumn("bin", _bin(bin_width))
    return ahead.join(curve, ["gen_id", "bin"], "left").select(
        "gen_id", "target_datetime", "ws", "expected_mw", F.coalesce("n", F.lit(0)).cast("long").alias("n_readings")
    )


def power_forecast_backtest(
    spark: SparkSession, base_dir: str, bin_width: float = BIN_WIDTH, cfg: RunConfig | None = None
) -> DataFrame:
    """Errors of past power forecasts by generator and whole hours of lead.

    Each forecast sees only what was known at midnight before its issue. Beside it
    stands persistence: the last clean output at the time of issue, taken as forecast.
    """
    src = read_parquet_sources(spark, base_dir)
    stages = build_history(src, cfg or RunConfig())
    history = written(
        stages.final.where("gen_mw is not null").select("gen_id", "loc_id", "datetime", "ws", "gen_mw"), "clean"
    )
    # Every reading names the location of its generator's mapping, so it is not chosen again.
    chosen = history.select("gen_id", "loc_id").distinct()
    issued = (
        src.weather_frcst_data.where("target_datetime > frcst_datetime")
        .groupBy("loc_id", "target_datetime", "frcst_datetime")
        .agg(F.max(F.struct("src_seq", nan_to_null("f_ws_mean").alias("ws"))).alias("last"))
        .select("loc_id", F.col("target_datetime").alias("datetime"), "frcst_datetime", "last.ws")
        .where("ws is not null")
    )
    pairs = (
        issued.join(chosen, "loc_id")
        .join(history.drop("ws", "loc_id"), ["gen_id", "datetime"])
        .select(
            "gen_id", _bin(bin_width), F.to_date("frcst_datetime").alias("day"), F.col("frcst_datetime").alias("at"),
            whole_hours_between("frcst_datetime", "datetime").cast("int").alias("lead_hour"), "gen_mw",
        )
    )
    # Each day's sums count from the next day on; forecasts of a day see all sums up to theirs.
    sums = history.where("ws is not null").groupBy(
        "gen_id", _bin(bin_width), F.date_add(F.to_date("datetime"), 1).alias("day")
    ).agg(F.sum("gen_mw").alias("mw"), F.count("*").alias("n"))
    by_day = Window.partitionBy("gen_id", "bin").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    # The last output at each issue is found the same way, in rows dealt out once for both.
    seen = history.select("gen_id", F.col("datetime").alias("at"), F.col("gen_mw").alias("last_mw"))
    by_time = Window.partitionBy("gen_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    scored = (
        pairs.unionByName(sums, allowMissingColumns=True)
        .unionByName(seen, allowMissingColumns=True)
        .repartition("gen_id")
        .withColumn("expected", F.sum("mw").over(by_day) / F.sum("n").over(by_day))
        .withColumn("last_mw", F.last("last_mw", ignorenulls=True).over(by_time))
        .where("lead_hour is not null and expected is not null")
    )
    error = F.col("expected") - F.col("gen_mw")
    return scored.groupBy("gen_id", "lead_hour").agg(
        F.count("*").alias("n"),
        F.avg(F.abs(error)).alias("mae_mw"),
        F.avg(error).alias("bias_mw"),
        F.avg(F.abs(F.col("last_mw") - F.col("gen_mw"))).alias("persistence_mae_mw"),
    )
