"""Each stage of the history on its own, as a job over the extracts in ``base_dir``.

These expose the intermediate tables of the history build (typed series,
catalogue, pairing, exclusions) so a data team can inspect or reuse one stage
without running the rest. Each is one lazy plan over whole tables.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunConfig
from ..functions import trim_unicode, utc_literal
from ..operators import catalogue as cat
from ..operators import curtailment as cur
from ..operators import series as ser
from ..operators.cleaning import (
    align_pairs,
    build_history,
    choose_mappings,
    drop_flatlines as drop_flat_rows,
    mapping_pair_counts,
    remove_periods,
    wind_last,
)
from ..operators.sequence import sequence_context
from ..sinks.workspace import written
from ..sources import read_parquet_sources


def _cfg(cfg: RunConfig | None) -> RunConfig:
    return cfg if cfg is not None else RunConfig()


def _src(spark: SparkSession, base_dir: str):
    return read_parquet_sources(spark, base_dir)


# Sources --------------------------------------------------------------------


def scan_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every source relation unchanged, with its declared schema, and count the landed rows."""
    parts = [
        written(df, f"landed-{name}").agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in _src(spark, base_dir).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def scan_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The meter table with its time kept as the stored text and other columns typed."""
    return _src(spark, base_dir).gen_metered_data.select("gen_id", "metered_datetime", "gen_mw", "src_seq")


# Typed series ---------------------------------------------------------------


def observed_wind(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    return ser.observed_wind(_src(spark, base_dir).vactweather, _cfg(cfg))


def forecast_wind(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    return ser.forecast_wind(_src(spark, base_dir).weather_frcst_data, _cfg(cfg))


def metered_output(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    return ser.metered_output(_src(spark, base_dir).gen_metered_data, _cfg(cfg))


def project_series(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    cfg, src = _cfg(cfg), _src(spark, base_dir)
    obs = ser.observed_wind(src.vactweather, cfg)
    fc = ser.forecast_wind(src.weather_frcst_data, cfg)
    return ser.project_series(obs, fc)


def forecast_horizon(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    return ser.forecast_horizon(_src(spark, base_dir).weather_frcst_data, _cfg(cfg))


def latest_forecast(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    return ser.latest_forecast(_src(spark, base_dir).weather_frcst_data, _cfg(cfg))


def forecast_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every forecast with the time span in which it was the newest, to look up what was known when."""
    return ser.forecast_validity(_src(spark, base_dir).weather_frcst_data)


def keep_last_reading(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """One reading per generator and half-hour, the last to arrive, with the count of copies."""
    meter = ser.metered_output(_src(spark, base_dir).gen_metered_data, _cfg(cfg))
    return ser.keep_last(meter, ["gen_id", "datetime"], ["gen_mw"], count_col="n_rows").select(
        "gen_id", "datetime", "gen_mw", "src_seq", "n_rows"
    )


def convert_wind_speed(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    return ser.convert_wind_speed(_src(spark, base_dir).vactweather, _cfg(cfg))


def decode_packed_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return ser.decode_packed_times(_src(spark, base_dir).vactweather)


def parse_text_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return ser.parse_text_times(_src(spark, base_dir).gen_metered_data)


def clamp_output(spark: SparkSession, base_dir: str) -> DataFrame:
    return ser.clamp_outputs(_src(spark, base_dir).gen_metered_data)


def history_cutoff(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Rows kept and dropped by the history start, per time-bearing source."""
    from ..functions import parse_meter_time

    cfg, src = _cfg(cfg), _src(spark, base_dir)

    def tally(name: str, kept: F.Column, known: F.Column, df: DataFrame) -> DataFrame:
        return df.agg(
            F.count(F.when(known & kept, 1)).alias("n_kept"),
            F.count(F.when(known & ~kept, 1)).alias("n_dropped"),
        ).select(F.lit(name).alias("table_name"), "n_kept", "n_dropped")

    obs = tally(
        "vactweather",
        F.col("gdate") >= F.lit(cfg.history_start_packed),
        F.lit(True),
        src.vactweather,
    )
    meter = src.gen_metered_data.select(parse_meter_time("metered_datetime").alias("t"))
    met = tally("gen_metered_data", F.col("t") >= utc_literal(cfg.history_start), F.col("t").isNotNull(), meter)
    timed = cur.settlement_times(src.baar_bidoffer_acceptance, src.general_date_times)
    acc = tally(
        "baar_bidoffer_acceptance", F.col("gmt_prd_dtm") >= utc_literal(cfg.history_start), F.lit(True), timed
    )
    return obs.unionByName(met).unionByName(acc)


# Catalogue ------------------------------------------------------------------


def active_generators(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    gens = cat.active_generators(_src(spark, base_dir).wind_generator, _cfg(cfg))
    return gens.select("gen_id", "gen_name", "capacity", "end_date")


def metered_generators(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _src(spark, base_dir)
    return cat.metered_generators(src.wind_generator, src.gen_metered_data).select("gen_id", "gen_name")


def select_entities(
    spark: SparkSession, base_dir: str, gen_ids: Iterable[int] | DataFrame | None = None
) -> DataFrame:
    """Name and capacity of listed generators. Without a list, every generator
    id that occurs in the meter feed is looked up (ids without a generator
    record give nothing)."""
    src = _src(spark, base_dir)
    if gen_ids is None:
        gen_ids = cat.metered_ids(src.gen_metered_data)
    return cat.select_entities(src.wind_generator, gen_ids)


def generator_locations(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    src = _src(spark, base_dir)
    return cat.generator_locations(
        src.wind_generator, src.gen_metered_data, src.gen_frcstr_loc_map, _cfg(cfg)
    )


def distinct_generators(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    src = _src(spark, base_dir)
    return cat.distinct_generators(
        src.wind_generator, src.gen_metered_data, src.gen_frcstr_loc_map, _cfg(cfg)
    )


def all_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _src(spark, base_dir)
    return cat.all_locations(src.gen_frcstr_loc_map, src.spf_frcstr_loc_station_map)


def named_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _src(spark, base_dir)
    return cat.named_locations(src.gen_frcstr_loc_map, src.spf_frcstr_loc_station_map, src.weather_locations)


def location_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _src(spark, base_dir)
    return cat.location_stations(src.weather_locations, src.spf_frcstr_loc_station_map, src.vweath_dict)


def location_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _src(spark, base_dir)
    return cat.location_directory(
        src.gen_frcstr_loc_map, src.spf_frcstr_loc_station_map, src.weather_locations, src.vweath_dict
    )


def ordered_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.ordered_locations(location_directory(spark, base_dir))


def generator_catalogue(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    return cat.generator_catalogue(_src(spark, base_dir), _cfg(cfg))


def join_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.join_catalogue(_src(spark, base_dir))


def generator_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _src(spark, base_dir)
    return cat.generator_stations(src.gen_frcstr_loc_map, src.spf_frcstr_loc_station_map)


def route_wind_source(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    return cat.route_wind_source(generator_catalogue(spark, base_dir, cfg))


def clean_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station names and codes and generator display names without edge white space."""
    src = _src(spark, base_dir)
    stations = src.vweath_dict.select(
        F.lit("station").alias("kind"),
        F.col("stnum").alias("id"),
        trim_unicode("stname").alias("name"),
        trim_unicode("stcode").alias("code"),
    )
    gens = src.wind_generator.select(
        F.lit("generator").alias("kind"),
        F.col("gen_id").alias("id"),
        trim_unicode("gen_full_name").alias("name"),
        F.lit(None).cast("string").alias("code"),
    )
    return stations.unionByName(gens)


# Pairing and cleaning -------------------------------------------------------


def _aligned(src, cfg: RunConfig) -> DataFrame:
    maps = cat.history_mappings(src, cfg)
    return align_pairs(maps, ser.meter_last(src.gen_metered_data, cfg), wind_last(src, cfg, maps))


def align_wind_output(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Every mapping's de-duplicated wind paired with its generator's de-duplicated output."""
    cfg, src = _cfg(cfg), _src(spark, base_dir)
    aligned = _aligned(src, cfg)
    return aligned.select("gen_id", "frcstr_id", "loc_id", "station_id", "datetime", "ws", "gen_mw")


def pick_mapping(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Per generator, the greatest mapping with any aligned row, and its row count."""
    cfg, src = _cfg(cfg), _src(spark, base_dir)
    aligned = _aligned(src, cfg)
    return choose_mappings(mapping_pair_counts(aligned))


def attach_generator(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Typed meter readings of catalogued generators with their capacity."""
    cfg, src = _cfg(cfg), _src(spark, base_dir)
    gens = cat.generator_catalogue(src, cfg).select("gen_id", "capacity").distinct()
    meter = ser.metered_output(src.gen_metered_data, cfg)
    return meter.join(gens, "gen_id").select("gen_id", "datetime", "gen_mw", "capacity", "src_seq")


def _meter_series(src, cfg: RunConfig) -> DataFrame:
    """De-duplicated readings of generators that have a record, with name and capacity."""
    gens = src.wind_generator.select("gen_id", "gen_name", "capacity")
    return ser.meter_last(src.gen_metered_data, cfg).join(gens, "gen_id")


def drop_flatlines(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    cfg, src = _cfg(cfg), _src(spark, base_dir)
    return drop_flat_rows(_meter_series(src, cfg)).select("gen_id", "datetime", "gen_mw")


def number_readings(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    meter = ser.meter_last(_src(spark, base_dir).gen_metered_data, _cfg(cfg))
    ctx = sequence_context(meter, ["gen_id"], "datetime", position_col="rn")
    return ctx.select("gen_id", "datetime", "gen_mw", "rn")


def output_change(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    meter = ser.meter_last(_src(spark, base_dir).gen_metered_data, _cfg(cfg))
    ctx = sequence_context(meter, ["gen_id"], "datetime", lag_cols=["gen_mw"])
    return ctx.select(
        "gen_id", "datetime", "gen_mw", F.abs(F.col("gen_mw") - F.col("prev_gen_mw")).alias("delta")
    )


def ordered_series(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    obs = ser.observed_last(_src(spark, base_dir).vactweather, _cfg(cfg))
    ctx = sequence_context(obs, ["stnum"], "datetime", position_col="pos")
    return ctx.select("stnum", "datetime", "ws", "pos")


# Curtailment ----------------------------------------------------------------


def settlement_times(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _src(spark, base_dir)
    return cur.settlement_times(src.baar_bidoffer_acceptance, src.general_date_times)


def valid_unit_acceptances(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _src(spark, base_dir)
    return cur.valid_unit_acceptances(src.baar_bidoffer_acceptance, src.general_date_times, src.bm_units)


def unit_wind_periods(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Each unit's overlapping wind versions merged into separate periods."""
    return cur.unit_wind_periods(_src(spark, base_dir).bm_units, _cfg(cfg)).select(
        "bmu_id", "period_start", "period_end", "n_versions"
    )


def accepted_wind_bids(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    src = _src(spark, base_dir)
    return cur.accepted_wind_bids(src.baar_bidoffer_acceptance, src.bm_units, _cfg(cfg))


def eligible_units(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    return cur.eligible_units(_src(spark, base_dir).bm_units, _cfg(cfg))


def eligible_constraints(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    src = _src(spark, base_dir)
    return cur.eligible_constraints(src.vw_cst_bid_units, src.bm_units, _cfg(cfg))


def shift_period_end(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    src = _src(spark, base_dir)
    return cur.shift_period_end(src.vw_cst_bid_units, src.general_date_times, _cfg(cfg))


def acceptance_periods(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    src = _src(spark, base_dir)
    return cur.acceptance_periods(
        src.baar_bidoffer_acceptance, src.bm_units, src.general_date_times, _cfg(cfg)
    )


def constraint_periods(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    src = _src(spark, base_dir)
    return cur.constraint_periods(src.vw_cst_bid_units, src.bm_units, src.general_date_times, _cfg(cfg))


def units_with_exclusions(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    cfg = _cfg(cfg)
    return cur.units_with_exclusions(
        acceptance_periods(spark, base_dir, cfg), constraint_periods(spark, base_dir, cfg)
    )


def exclude_acceptances(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    cfg, src = _cfg(cfg), _src(spark, base_dir)
    acc = cur.acceptance_periods(src.baar_bidoffer_acceptance, src.bm_units, src.general_date_times, cfg)
    return remove_periods(_meter_series(src, cfg), acc).select("gen_id", "datetime", "gen_mw")


def exclude_constraints(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    cfg, src = _cfg(cfg), _src(spark, base_dir)
    acc = cur.acceptance_periods(src.baar_bidoffer_acceptance, src.bm_units, src.general_date_times, cfg)
    cst = cur.constraint_periods(src.vw_cst_bid_units, src.bm_units, src.general_date_times, cfg)
    gated = cur.gated_constraints(acc, cst, cfg)
    return remove_periods(_meter_series(src, cfg), gated).select("gen_id", "datetime", "gen_mw")


def curtailment_by_month(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Readings lost per generator and month to accepted bids, then to constraints.

    Counted in one aggregation over the series after the stuck-meter test,
    whose readings carry their curtailment flags.
    """
    from ..functions import month_label

    cfg, src = _cfg(cfg), _src(spark, base_dir)
    flat = build_history(src, cfg).flat
    in_acc = F.coalesce(F.col("in_acceptance"), F.lit(False))
    in_cst = F.coalesce(F.col("in_constraint"), F.lit(False))
    lost = flat.filter(in_acc | in_cst)
    return lost.groupBy("gen_id", month_label("datetime").alias("month")).agg(
        F.count(F.when(in_acc, 1)).alias("n_acceptance"),
        F.count(F.when(~in_acc & in_cst, 1)).alias("n_constraint"),
    )
