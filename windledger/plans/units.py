"""Reports on units and their weather: constraints, unit lists, outages and wind sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import RunConfig
from ..functions import correlation, month_label, nan_to_null, shift_minutes
from ..operators import curtailment as cur
from ..operators.catalogue import generator_catalogue
from ..operators.cleaning import build_history, tag_source, wind_last
from ..operators.names import similar_names
from ..sources import read_parquet_sources
from . import steps


def constraint_readings_removed(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Per unit and month, the energy constrained beside the clean readings removed for it.

    Every unit with constraint rows is listed, eligible or not. Energy is the
    constrained volume (MW, negative when output is cut) over the half-hour.
    """
    cfg = cfg or RunConfig()
    src = read_parquet_sources(spark, base_dir)
    timed = src.vw_cst_bid_units.distinct().join(
        cur.settlement_calendar(src.general_date_times), cur.PERIOD_KEY
    )
    month = month_label(shift_minutes("gmt_prd_dtm", cfg.period_shift_minutes)).alias("month")
    energy = timed.groupBy("bmu_id", month).agg(F.sum(-0.5 * nan_to_null("cvol")).alias("constrained_mwh"))
    names = src.wind_generator.select("gen_id", F.col("gen_name").alias("bmu_id")).distinct()
    removed = steps.curtailment_by_month(spark, base_dir, cfg).join(names, "gen_id").groupBy("bmu_id", "month").agg(
        F.sum("n_constraint").alias("n")
    )
    return energy.join(removed, ["bmu_id", "month"], "left").select(
        "bmu_id", "month", "constrained_mwh", F.coalesce("n", F.lit(0)).cast("long").alias("n_removed")
    )


def trial_lists(spark: SparkSession, base_dir: str, cfg: RunConfig, n_allowed: int = 4) -> RunConfig:
    """``cfg`` with lists worth trying: it denies the unit that loses most readings to
    constraints and allows the ``n_allowed`` other-fuel units with most constraint rows."""
    src = read_parquet_sources(spark, base_dir)
    denied = (
        constraint_readings_removed(spark, base_dir, cfg.with_(deny_units=(), allow_units=()))
        .where("bmu_id is not null").groupBy("bmu_id").agg(F.sum("n_removed").alias("n"))
        .orderBy(F.desc("n"), "bmu_id").limit(1)
    )
    is_wind = F.coalesce(F.col("fuel_i") == cfg.fuel, F.lit(False))
    others = src.bm_units.groupBy("bmu_id").agg(F.max(is_wind).alias("wind")).where(~F.col("wind"))
    allowed = (
        src.vw_cst_bid_units.groupBy("bmu_id").agg(F.count("*").alias("n")).join(others, "bmu_id")
        .orderBy(F.desc("n"), "bmu_id").limit(n_allowed)
    )
    ids = lambda units: tuple(row.bmu_id for row in units.collect())
    return cfg.with_(deny_units=ids(denied), allow_units=ids(allowed))


def unit_list_trial(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """What a deny and an allow list change: constraint periods and clean readings of each
    listed unit with both lists empty (before) and with both in force (after).

    The lists come from ``cfg``, or from :func:`trial_lists` if it has none. Only the
    listed units' generators are rebuilt.
    """
    cfg = cfg or RunConfig()
    if not (cfg.deny_units or cfg.allow_units):
        cfg = trial_lists(spark, base_dir, cfg)
    src = read_parquet_sources(spark, base_dir)
    listed = [("deny", u) for u in sorted(set(cfg.deny_units))] + [("allow", u) for u in sorted(set(cfg.allow_units))]
    result = spark.createDataFrame(listed, "list_name string, bmu_id string")
    names = src.wind_generator.select("gen_id", F.col("gen_name").alias("bmu_id")).distinct()
    names = names.join(result, "bmu_id", "left_semi")
    own = src.of_generators(names)
    for when, run in (("before", cfg.with_(deny_units=(), allow_units=())), ("after", cfg)):
        periods = cur.constraint_periods(src.vw_cst_bid_units, src.bm_units, src.general_date_times, run)
        readings = build_history(own, run).final.select("gen_id").join(names, "gen_id")
        for what, rows in (("periods", periods), ("readings", readings)):
            counts = rows.groupBy("bmu_id").agg(F.count("*").alias(f"{what}_{when}"))
            result = result.join(counts, "bmu_id", "left")
    columns = ["periods_before", "periods_after", "readings_before", "readings_after"]
    return result.fillna(0, columns).select("list_name", "bmu_id", *columns)


def unexplained_outages(
    spark: SparkSession,
    base_dir: str,
    min_ws: float = 6.0,
    max_ws: float = 25.0,
    max_gap_hours: float = 1.0,
    min_length_hours: float = 2.0,
    cfg: RunConfig | None = None,
) -> DataFrame:
    """Spells without output in workable wind that no accepted bid or constraint explains.

    An outage is a run of idle readings, each at most ``max_gap_hours`` after the one
    before, that lasts ``min_length_hours`` or more. Readings that only repeat the last
    value stay in, as an outage looks just like that.
    """
    cfg = (cfg or RunConfig()).with_(constraints_require_acceptance=False)
    series = build_history(read_parquet_sources(spark, base_dir), cfg).series
    curtailed = F.coalesce(F.col("in_acceptance") | F.col("in_constraint"), F.lit(False))
    idle = F.coalesce((F.col("gen_mw") == 0) & F.col("ws").between(min_ws, max_ws), F.lit(False))
    in_order = Window.partitionBy("gen_id").orderBy("datetime")
    seconds = F.unix_micros("datetime") / 1e6
    follows = F.lag("idle").over(in_order) & (seconds - F.lag(seconds).over(in_order) <= max_gap_hours * 3600)
    runs = (
        series.where(~curtailed).withColumn("idle", idle)
        .withColumn("starts", F.when(F.col("idle") & ~F.coalesce(follows, F.lit(False)), 1).otherwise(0))
        .withColumn("run", F.sum("starts").over(in_order))
        .where("idle")
    )
    outages = runs.groupBy("gen_id", "run").agg(
        F.min("datetime").alias("outage_start"), F.max("datetime").alias("outage_end"),
        F.count("*").alias("n_readings"), F.avg("ws").alias("mean_ws"),
    )
    length = (F.unix_micros("outage_end") - F.unix_micros("outage_start")) / 1e6
    return outages.where(length >= min_length_hours * 3600).drop("run")


def weather_source_fit(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """How well each weather source mapped to a generator explains its output.

    A mapping offers its location's forecasts and, if it has one, its station's
    observations. ``used`` marks the source that the clean history takes.
    """
    cfg = (cfg or RunConfig()).with_(constraints_require_acceptance=False)
    src = read_parquet_sources(spark, base_dir)
    mapped = generator_catalogue(src, cfg).select("gen_id", "loc_id", "station_id")
    forecasts = mapped.withColumn("station_id", F.lit(None).cast("long"))
    offered = mapped.where("station_id is not null").unionByName(forecasts)
    key = ["gen_id", "source", "source_id"]
    sources = tag_source(offered).select(*key).distinct()
    stages = build_history(src, cfg)
    chosen = tag_source(stages.chosen).select(*key, F.lit(True).alias("chosen"))
    curtailed = (
        stages.acceptances.unionByName(stages.constraints).distinct()
        .join(src.wind_generator.select("gen_id", F.col("gen_name").alias("bmu_id")), "bmu_id")
    )
    output = steps.drop_flatlines(spark, base_dir, cfg).join(curtailed, ["gen_id", "datetime"], "left_anti")
    pairs = (
        sources.join(output.where("gen_mw is not null"), "gen_id")
        .join(wind_last(src, cfg, offered).where("ws is not null"), ["source", "source_id", "datetime"])
    )
    fit = pairs.groupBy(*key).agg(
        F.count("*").alias("n"), correlation("ws", "gen_mw").alias("r"),
        ((F.min("ws") < F.max("ws")) & (F.min("gen_mw") < F.max("gen_mw"))).alias("varies"),
    )
    return sources.join(fit, key, "left").join(chosen, key, "left").select(
        "gen_id",
        F.when(F.col("source") == "station", "observed").otherwise("forecast").alias("source"),
        "source_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.when((F.col("n") >= 3) & F.col("varies"), F.col("r")).alias("r"),
        F.coalesce("chosen", F.lit(False)).alias("used"),
    )


def unit_name_candidates(spark: SparkSession, base_dir: str, at_least: float = 0.5) -> DataFrame:
    """Balancing units whose name is like that of a generator that matches none exactly.

    A generator without its unit keeps its curtailed periods, which look like poor output.
    Candidates are numbered from the most similar on, equal ones by unit id.
    """
    src = read_parquet_sources(spark, base_dir)
    units = src.bm_units.select(F.col("bmu_id").alias("name")).distinct()
    unmatched = src.wind_generator.select("gen_id", F.col("gen_name").alias("name")).join(units, "name", "left_anti")
    by_likeness = Window.partitionBy("gen_id").orderBy(F.desc("similarity"), "bmu_id")
    return (
        unmatched.join(similar_names(unmatched.select("name"), units, at_least), "name")
        .select("gen_id", F.col("name").alias("gen_name"), F.col("other").alias("bmu_id"), "similarity")
        .withColumn("position", F.row_number().over(by_likeness))
    )
