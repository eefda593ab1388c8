"""Keeping the stored history current by the month.

What a generator's month looks like depends on little outside it: which weather mapping
the generator uses, and the last reading before the month. Both follow from a summary of
each month and mapping (how many pairs of wind and output, and the last output), which is
stored beside the history. New rows of any source then lead to the months they touch; only
those, and the next month with readings, are paired and judged again. A generator whose
mapping changes is the exception: all its months are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import RunConfig
from ..functions import decode_packed_time, month_label
from ..operators.arrival import split_by_arrival
from ..operators.catalogue import MAPPING_KEY, history_mappings
from ..operators.cleaning import build_history, choose_mappings, flatline_keep, tag_source
from ..operators.curtailment import acceptance_periods, constraint_periods
from ..operators.series import keep_last, metered_output
from ..sinks.months import MONTH, MonthStore
from ..sinks.workspace import new_work_dir, written
from ..sources import Sources, read_parquet_sources
from .publish import diff_snapshots, middle_settlement_day

SUMMARY = "pairs"


def monthly_pairs(src: Sources, cfg: RunConfig, months: DataFrame | None = None) -> DataFrame:
    """Pairs of wind and output of every mapping, with month and curtailment flags.

    With ``months`` (gen_id, month), readings of other months are left out before
    anything is shuffled, and so is the wind of months that no generator needs.
    """
    meter = metered_output(src.gen_metered_data, cfg)
    if months is not None:
        meter = meter.withColumn("month", month_label("datetime")).join(months, MONTH, "left_semi").drop("month")
        needed = months.select("month").distinct()
        in_months = lambda rows, time: (
            rows.withColumn("month", month_label(time)).join(needed, "month", "left_semi").drop("month")
        )
        src = src.with_tables(
            vactweather=in_months(src.vactweather, decode_packed_time("gdate", "gtime")),
            weather_frcst_data=in_months(src.weather_frcst_data, F.col("target_datetime")),
        )
    pairs = build_history(src, cfg, meter=keep_last(meter, ["gen_id", "datetime"], ["gen_mw"])).aligned
    return pairs.select(
        "gen_id", *MAPPING_KEY, "datetime", month_label("datetime").alias("month"),
        "ws", "gen_mw", "capacity", "in_acceptance", "in_constraint",
    )


def summarise(pairs: DataFrame) -> DataFrame:
    """Pairs and last output of each generator, month and mapping. NULL is a last output too."""
    return pairs.groupBy(*MONTH, *MAPPING_KEY).agg(
        F.count("*").alias("n_rows"), F.max_by("gen_mw", "datetime").alias("last_mw")
    )


def _of_chosen(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows that belong to their generator's chosen mapping."""
    greatest = chosen.select("gen_id", F.struct(*MAPPING_KEY).alias("_chosen"))
    return rows.join(greatest, "gen_id").where(F.struct(*MAPPING_KEY).eqNullSafe(F.col("_chosen"))).drop("_chosen")


def judge_months(pairs: DataFrame, summaries: DataFrame) -> DataFrame:
    """The clean history of the months of ``pairs``, which are complete.

    ``summaries`` covers every month of these generators. The first reading of a month is
    compared with the last one of the month before it that has any.
    """
    chosen = choose_mappings(summaries)
    in_order = Window.partitionBy("gen_id").orderBy("month")
    before = _of_chosen(summaries, chosen).select(
        *MONTH, F.row_number().over(in_order).alias("_nth"), F.lag("last_mw").over(in_order).alias("_before")
    )
    in_month = Window.partitionBy(*MONTH).orderBy("datetime")
    placed = _of_chosen(pairs, chosen).join(before, MONTH).withColumns(
        {"_place": F.row_number().over(in_month), "_lag": F.lag("gen_mw").over(in_month)}
    )
    starts = F.col("_place") == 1
    judged = placed.withColumns({
        "position": F.when(starts, F.col("_nth")).otherwise(2),
        "prev_gen_mw": F.when(starts, F.col("_before")).otherwise(F.col("_lag")),
    }).where(flatline_keep())
    curtailed = F.coalesce("in_acceptance", F.lit(False)) | F.coalesce("in_constraint", F.lit(False))
    return judged.where(~curtailed).select("datetime", "ws", "gen_mw", "gen_id", "capacity")


def touched_months(src: Sources, new: Sources, before: Sources, cfg: RunConfig) -> DataFrame:
    """Generator months (gen_id, month) that the rows of ``new`` bear on.

    ``src`` holds all rows and ``before`` those known earlier. A unit's first accepted
    bid brings all its constraints into force, so it touches the months of each.
    """
    sources = tag_source(history_mappings(src, cfg)).select("gen_id", "source", "source_id").distinct()
    wind = new.vactweather.select(
        F.lit("station").alias("source"), F.col("stnum").alias("source_id"), decode_packed_time("gdate", "gtime").alias("datetime")
    ).union(new.weather_frcst_data.select(F.lit("location"), "loc_id", "target_datetime"))
    wind = wind.select("source", "source_id", month_label("datetime").alias("month")).distinct()

    bids = lambda s: acceptance_periods(s.baar_bidoffer_acceptance, src.bm_units, src.general_date_times, cfg)
    limits = lambda s: constraint_periods(s.vw_cst_bid_units, src.bm_units, src.general_date_times, cfg)
    late_bids = bids(new)
    first = late_bids.select("bmu_id").distinct().join(bids(before), "bmu_id", "left_anti")
    units = late_bids.union(limits(new)).union(limits(src).join(first, "bmu_id", "left_semi"))
    units = units.select(F.col("bmu_id").alias("gen_name"), month_label("datetime").alias("month")).distinct()

    return (
        metered_output(new.gen_metered_data, cfg).select("gen_id", month_label("datetime").alias("month"))
        .union(sources.join(wind, ["source", "source_id"]).select(*MONTH))
        .union(src.wind_generator.join(units, "gen_name").select(*MONTH))
        .where("month is not null")
        .distinct()
    )


def with_next_months(touched: DataFrame, summaries: DataFrame) -> DataFrame:
    """``touched`` and, after each, the generator's next month with readings."""
    stored = _of_chosen(summaries, choose_mappings(summaries)).select(*MONTH)
    every = touched.withColumn("_new", F.lit(True)).unionByName(stored.withColumn("_new", F.lit(False)))
    every = every.groupBy(*MONTH).agg(F.max("_new").alias("_new"))
    after_new = F.lag("_new").over(Window.partitionBy("gen_id").orderBy("month"))
    return every.withColumn("_after", after_new).where("_new or _after").select(*MONTH)


def store_history(store: MonthStore, src: Sources, cfg: RunConfig) -> None:
    """Build the whole history and store it with the summaries that later refreshes start from."""
    pairs = written(monthly_pairs(src, cfg), "pairs")
    summaries = written(summarise(pairs), SUMMARY)
    store.publish(cfg.snapshot_date, judge_months(pairs, summaries), {SUMMARY: summaries})


def refresh(store: MonthStore, src: Sources, new: Sources, before: Sources, cfg: RunConfig) -> DataFrame:
    """Bring the stored history up to date with ``new`` rows; returns the months stored anew.

    ``src`` holds all rows, ``before`` those that the stored history knows. Afterwards the
    stored rows equal a full rebuild from ``src``.
    """
    date = cfg.snapshot_date
    known = store.table(SUMMARY, date)
    months = written(with_next_months(touched_months(src, new, before, cfg), known), "months")
    pairs = written(monthly_pairs(src, cfg, months), "pairs")
    summaries = written(known.join(months, MONTH, "left_anti").unionByName(summarise(pairs)), SUMMARY)

    mapping = lambda rows: choose_mappings(rows).select("gen_id", F.struct(*MAPPING_KEY).alias("mapping"))
    was = mapping(known).withColumnRenamed("mapping", "was")
    moved = was.join(mapping(summaries), "gen_id").where(~F.col("was").eqNullSafe(F.col("mapping"))).select("gen_id")
    others = written(
        summaries.join(moved, "gen_id", "left_semi").select(*MONTH).distinct().join(months, MONTH, "left_anti"), "months"
    )
    if not others.isEmpty():
        pairs = pairs.unionByName(monthly_pairs(src, cfg, others))
        months = months.union(others)
    store.replace(date, months, judge_months(pairs, summaries), {SUMMARY: summaries})
    return months


def refresh_history_months(
    spark: SparkSession, base_dir: str, late_from: dt.date | None = None, share: float = 0.9,
    store_dir: str | None = None, cfg: RunConfig | None = None,
) -> DataFrame:
    """Store the history of early rows, refresh it with the rest, and report each month.

    Early are the ``share`` of meter readings, observations and forecasts that arrived
    first, and bids and constraints settled before ``late_from`` (by default the middle
    settlement day). Returns gen_id, month, n_before, n_after, n_changed (datetimes whose row
    was added, removed or changed) and rewritten (whether the month was stored anew).
    """
    cfg = cfg or RunConfig()
    store = MonthStore(spark, store_dir or new_work_dir(spark, "history-months"))
    src = read_parquet_sources(spark, base_dir)
    late = F.col("sett_date") >= F.lit(late_from or middle_settlement_day(src))
    parts = {
        name: split_by_arrival(getattr(src, name), share)
        for name in ("gen_metered_data", "vactweather", "weather_frcst_data")
    }
    for name in ("baar_bidoffer_acceptance", "vw_cst_bid_units"):
        parts[name] = getattr(src, name).where(~late), getattr(src, name).where(late)
    before = src.with_tables(**{name: early for name, (early, _) in parts.items()})
    new = src.with_tables(**{name: rest for name, (_, rest) in parts.items()})

    store_history(store, before, cfg)
    old_index, old = store.index(cfg.snapshot_date), store.read(cfg.snapshot_date)
    months = refresh(store, src, new, before, cfg)
    index = store.index(cfg.snapshot_date)
    again = lambda rows: rows.join(months, MONTH, "left_semi")
    changes = diff_snapshots(again(old), again(store.read(cfg.snapshot_date)))
    changed = changes.groupBy("gen_id", month_label("datetime").alias("month")).agg(F.count("*").alias("n_changed"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (
        old_index.select(*MONTH, F.col("n_rows").alias("n_before"))
        .join(index.select(*MONTH, F.col("n_rows").alias("n_after")), MONTH, "full")
        .join(changed, MONTH, "left")
        .join(months.withColumn("rewritten", F.lit(True)), MONTH, "left")
        .select(*MONTH, count("n_before"), count("n_after"), count("n_changed"), F.coalesce("rewritten", F.lit(False)).alias("rewritten"))
    )
