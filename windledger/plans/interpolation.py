"""Winning back meter readings that fall between hourly wind values.

Many stations report hourly while meters report each half-hour, so every other reading
finds no wind. Half-way between two values an hour apart their mean stands in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunConfig
from ..functions import shift_minutes
from ..operators.catalogue import MAPPING_KEY
from ..operators.cleaning import build_history, drop_flatlines, wind_last
from ..operators.sequence import sequence_context
from ..sinks.workspace import written
from ..sources import Sources, read_parquet_sources

SERIES = ["source", "source_id"]
_GAP_MINUTES = 60


def with_midpoints(wind: DataFrame) -> DataFrame:
    """A wind series with the means half-way between neighbours an hour apart.

    Only neighbours that both have a speed count. ``interpolated`` marks the added rows.
    """
    after = sequence_context(wind.select(*SERIES, "datetime", "ws"), SERIES, "datetime", lag_cols=["datetime", "ws"])
    added = after.where(shift_minutes("prev_datetime", _GAP_MINUTES) == F.col("datetime")).select(
        *SERIES,
        shift_minutes("prev_datetime", _GAP_MINUTES // 2).alias("datetime"),
        ((F.col("prev_ws") + F.col("ws")) / 2).alias("ws"),
        F.lit(True).alias("interpolated"),
    )
    return wind.select(*SERIES, "datetime", "ws", F.lit(False).alias("interpolated")).union(added.where("ws is not null"))


def midpoint_errors(wind: DataFrame) -> DataFrame:
    """How well such means meet known values: n_checked and mae_ws (m/s) of each series.

    Each value is estimated from those exactly an hour before and after it. All three meet
    at the estimated time, so no series is sorted.
    """
    known = wind.where("ws is not null").select(*SERIES, "datetime", "ws")
    at = lambda minutes, name: known.select(*SERIES, shift_minutes("datetime", minutes).alias("datetime"), F.lit(name).alias("from"), "ws")
    three = at(0, "own").union(at(_GAP_MINUTES, "before")).union(at(-_GAP_MINUTES, "after"))
    value = lambda name: F.max(F.when(F.col("from") == name, F.col("ws"))).alias(name)
    error = F.abs(F.col("own") - (F.col("before") + F.col("after")) / 2)
    return (
        three.groupBy(*SERIES, "datetime").agg(value("own"), value("before"), value("after"))
        .groupBy(*SERIES).agg(F.count(error).alias("n_checked"), F.avg(error).alias("mae_ws"))
    )


def fuller_history(src: Sources, cfg: RunConfig) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs with interpolated wind, what cleaning leaves of them, and the mappings used.

    Each generator keeps the mapping that its exact pairs choose. Stuck readings are
    judged and curtailed periods removed on both kinds of pairs together.
    """
    exact = build_history(src, cfg)
    chosen = exact.chosen.select("gen_id", F.struct(*MAPPING_KEY).alias("chosen"))
    mappings = exact.mappings.join(chosen, "gen_id").where(F.struct(*MAPPING_KEY).eqNullSafe(F.col("chosen")))
    mappings = written(mappings.drop("chosen"), "mappings")
    wind = with_midpoints(wind_last(src, cfg, mappings))
    pairs = written(build_history(src, cfg, mappings=mappings, wind=wind).aligned, "pairs")
    curtailed = F.coalesce("in_acceptance", F.lit(False)) | F.coalesce("in_constraint", F.lit(False))
    clean = drop_flatlines(pairs).where(~curtailed)
    return pairs, clean.select("datetime", "ws", "gen_mw", "gen_id", "capacity", "interpolated"), mappings


def interpolated_wind_gain(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Write the fuller history and report per generator what interpolation gains and how far it is off.

    n_exact and n_gained count pairs with measured and with interpolated wind, n_clean the
    rows of the fuller history; n_checked and mae_ws judge the estimates on known values.
    """
    cfg = cfg or RunConfig()
    src = read_parquet_sources(spark, base_dir)
    pairs, clean, mappings = fuller_history(src, cfg)
    clean = written(clean, "fuller-history")
    counts = pairs.groupBy("gen_id").agg(
        F.count_if(~F.col("interpolated")).alias("n_exact"), F.count_if("interpolated").alias("n_gained")
    )
    has_station = F.col("station_id").isNotNull()
    series = mappings.select(
        "gen_id",
        F.when(has_station, "station").otherwise("location").alias("source"),
        F.when(has_station, F.col("station_id")).otherwise(F.col("loc_id")).alias("source_id"),
    )
    errors = series.join(midpoint_errors(wind_last(src, cfg, mappings)), SERIES)
    return (
        counts.join(clean.groupBy("gen_id").agg(F.count("*").alias("n_clean")), "gen_id", "left")
        .join(errors, "gen_id", "left")
        .select(
            "gen_id", "n_exact", "n_gained", F.coalesce("n_clean", F.lit(0)).alias("n_clean"),
            F.coalesce("n_checked", F.lit(0)).alias("n_checked"), "mae_ws",
        )
    )
