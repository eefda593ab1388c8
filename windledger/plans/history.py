"""The history jobs: each reads the extracts in ``base_dir`` and returns a DataFrame.

Every function here takes ``(spark, base_dir)`` plus optional parameters and
builds one lazy plan over the whole fleet; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunConfig
from ..operators import catalogue as cat
from ..operators.cleaning import build_history, history_rows
from ..sources import read_parquet_sources


def _cfg(cfg: RunConfig | None) -> RunConfig:
    return cfg if cfg is not None else RunConfig()


def clean_history(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Cleaned wind and output history of the whole fleet, one row per (gen_id, datetime).

    Wind comes from each mapping's station or, without one, its location's
    latest short-range forecast; output from the meter. Both are reduced to
    the last reading to arrive, paired on equal time under the greatest
    mapping that pairs at all, stripped of stuck-meter repeats, then of
    periods curtailed by accepted bids and (gated) network constraints.
    """
    src = read_parquet_sources(spark, base_dir)
    return history_rows(build_history(src, _cfg(cfg)))


def clean_history_ungated(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Clean history with network constraints removed for every eligible unit,
    whether or not it has an accepted bid."""
    cfg = _cfg(cfg).with_(constraints_require_acceptance=False)
    return clean_history(spark, base_dir, cfg)


def clean_history_legacy_lookup(
    spark: SparkSession, base_dir: str, cfg: RunConfig | None = None
) -> DataFrame:
    """Clean history with the older mapping lookup: mapping tables only, no
    location record or station dictionary check."""
    src = read_parquet_sources(spark, base_dir)
    return history_rows(build_history(src, _cfg(cfg), legacy_lookup=True))


def single_generator_history(
    spark: SparkSession, base_dir: str, gen_id: int | None = None, cfg: RunConfig | None = None
) -> DataFrame:
    """One generator's clean history built from its own data only.

    Its mappings, meter readings and unit periods are selected first, so the
    scans read (and push down) just that generator; the result equals its
    rows of the fleet run. Without ``gen_id`` the active generator with the
    smallest id is taken.
    """
    cfg = _cfg(cfg)
    src = read_parquet_sources(spark, base_dir)
    if gen_id is None:
        first = cat.active_generators(src.wind_generator, cfg).agg(F.min("gen_id")).first()[0]
        gen_id = -1 if first is None else int(first)
    one = F.col("gen_id") == F.lit(int(gen_id))
    src = src.with_tables(
        wind_generator=src.wind_generator.filter(one),
        gen_frcstr_loc_map=src.gen_frcstr_loc_map.filter(one),
        gen_metered_data=src.gen_metered_data.filter(one),
    )
    return history_rows(build_history(src, cfg))


def extraction_status(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """One status per active metered generator: ok, no_location, no_overlap or all_excluded."""
    from ..operators.status import status_of

    cfg = _cfg(cfg)
    src = read_parquet_sources(spark, base_dir)
    return status_of(src, cfg, build_history(src, cfg))


def cleaning_stage_counts(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Readings left after each cleaning stage, per active metered generator."""
    from ..operators.status import stage_counts

    cfg = _cfg(cfg)
    src = read_parquet_sources(spark, base_dir)
    return stage_counts(src, cfg, build_history(src, cfg))


def station_history_slice(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Station-only slice of the history: wind and output per time for generators
    with a station, without duplicates or stuck readings.

    Mappings come from the older lookup (mapping tables only) with a station;
    each active metered generator uses its greatest (frcstr_id, loc_id,
    station_id) mapping, whether or not it has data. No forecasts and no
    curtailment removal.
    """
    from ..operators.cleaning import align_pairs, drop_flatlines
    from ..operators.series import meter_last, observed_last

    cfg = _cfg(cfg)
    src = read_parquet_sources(spark, base_dir)
    gens = cat.active_metered_generators(src.wind_generator, src.gen_metered_data, cfg).select(
        "gen_id", "gen_name", "capacity"
    )
    stations = cat.generator_stations(src.gen_frcstr_loc_map, src.spf_frcstr_loc_station_map).filter(
        F.col("station_id").isNotNull()
    )
    key = F.struct(*cat.MAPPING_KEY)
    chosen = stations.groupBy("gen_id").agg(F.max(key).alias("_m")).select(
        "gen_id", *[F.col(f"_m.{c}").alias(c) for c in cat.MAPPING_KEY]
    )
    maps = chosen.join(gens, "gen_id")
    obs = observed_last(src.vactweather, cfg).select(
        F.lit("station").alias("source"), F.col("stnum").alias("source_id"), "datetime", "ws"
    )
    pairs = align_pairs(maps, meter_last(src.gen_metered_data, cfg), obs)
    return drop_flatlines(pairs).select("datetime", "ws", "gen_mw", "gen_id", "capacity")
