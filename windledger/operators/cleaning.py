"""Aligning wind with output and cleaning the paired series.

The steps, in the order their results depend on:

1. De-duplicate each side per key and time (greatest ``src_seq`` wins), so the
   pairing never fans out many-to-many.
2. Tag every meter reading with each weather mapping of its generator and
   pair it with the mapping's wind source on exactly equal time.
3. Per generator keep only the greatest mapping that produced any pair.
4. Drop stuck-meter repeats by comparing each reading with the previous one.
5. Remove curtailed periods (accepted bids, then gated network constraints).

De-duplication and pairing shuffle on (key, time), so a feed that re-sends one
generator's readings many times is reduced before anything is grouped by
generator. What remains is at most one reading per generator and time, about
17,500 a year; the mapping choice and the previous-reading test then share one
shuffle by generator, and each source table is read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import RunConfig
from .catalogue import MAPPING_KEY, history_mappings
from .curtailment import acceptance_periods, constraint_periods, gated_constraints, merged_versions
from .series import forecast_last, meter_last, observed_last, project_series


def wind_last(src, cfg: RunConfig, mappings: DataFrame) -> DataFrame:
    """Both de-duplicated wind series in one shape (source, source_id, datetime, ws, src_seq).

    Only the stations and locations that ``mappings`` take their wind from are
    read on. Their ids are picked out of the mapping tables, whose file size
    tells Spark before the run whether they can be broadcast to the scans.
    """
    used = tag_source(mappings)
    stations = src.spf_frcstr_loc_station_map.select(F.col("station_id").alias("source_id")).join(
        used.where("source = 'station'"), "source_id", "left_semi"
    )
    locations = src.gen_frcstr_loc_map.select(F.col("loc_id").alias("source_id")).join(
        used.where("source = 'location'"), "source_id", "left_semi"
    )
    observations, forecasts = src.vactweather, src.weather_frcst_data
    return project_series(
        observed_last(
            observations.join(stations, observations["stnum"] == stations["source_id"], "left_semi"), cfg
        ),
        forecast_last(
            forecasts.join(locations, forecasts["loc_id"] == locations["source_id"], "left_semi"), cfg
        ),
    )


def tag_source(mappings: DataFrame) -> DataFrame:
    """Name each mapping's wind source: its station when it has one, else its location.

    The choice is per mapping, never per time: a station with gaps or no data
    does not fall back to forecasts.
    """
    has_station = F.col("station_id").isNotNull()
    return mappings.withColumns(
        {
            "source": F.when(has_station, F.lit("station")).otherwise(F.lit("location")),
            "source_id": F.when(has_station, F.col("station_id")).otherwise(F.col("loc_id")),
        }
    )


def align_pairs(mappings: DataFrame, meter: DataFrame, wind: DataFrame) -> DataFrame:
    """Pairs of de-duplicated wind and output per mapping on equal time.

    ``mappings`` has one row per (gen_id, mapping) with any extra columns
    (name, capacity); it is fleet-sized, and adaptive execution broadcasts it
    when its measured size is under the broadcast threshold.
    Meter rows (gen_id, datetime, gen_mw and any flags) are tagged with their
    generator's mappings first (a narrow step, at most a few copies per
    reading), then joined to the wind series
    on (source, source_id, datetime), so both sides shuffle on entity and time,
    never on time alone.
    """
    tagged = meter.drop("src_seq").join(tag_source(mappings), "gen_id")
    return tagged.join(wind.drop("src_seq"), ["source", "source_id", "datetime"]).drop("source", "source_id")


def mapping_pair_counts(aligned: DataFrame) -> DataFrame:
    """Aligned rows per (gen_id, mapping); only mappings with a pair appear."""
    return aligned.groupBy("gen_id", *MAPPING_KEY).agg(F.count(F.lit(1)).alias("n_rows"))


def choose_mappings(pair_counts: DataFrame) -> DataFrame:
    """Per generator, the greatest (frcstr_id, loc_id, station_id) with any pair.

    Struct ordering compares field by field with NULL lowest, so ``max`` of
    the struct is the required choice.
    """
    key = F.struct(*MAPPING_KEY)
    chosen = pair_counts.groupBy("gen_id").agg(
        F.max(key).alias("_m"), F.max_by(F.col("n_rows"), key).alias("n_rows")
    )
    return chosen.select("gen_id", *[F.col(f"_m.{c}").alias(c) for c in MAPPING_KEY], "n_rows")


def keep_chosen(aligned: DataFrame) -> DataFrame:
    """Aligned rows of each generator's greatest mapping, as :func:`choose_mappings` picks it."""
    key = F.struct(*MAPPING_KEY)
    greatest = F.max(key).over(Window.partitionBy("gen_id"))
    return aligned.withColumn("_greatest", greatest).where(key.eqNullSafe(F.col("_greatest"))).drop("_greatest")


def flatline_keep(position: str = "position", prev: str = "prev_gen_mw") -> F.Column:
    """The stuck-meter test: first reading, a changed value, or exactly at capacity.

    Under SQL NULL logic a row whose test is unknown fails the filter: a NULL
    reading after the first, the reading after a NULL unless at capacity, and
    a repeat when capacity is NULL.
    """
    gen_mw = F.col("gen_mw")
    return (F.col(position) == 1) | (gen_mw != F.col(prev)) | (gen_mw == F.col("capacity"))


def number_in_order(series: DataFrame, keys=("gen_id",)) -> DataFrame:
    """``series`` with position and prev_gen_mw, the columns that :func:`flatline_keep` looks at."""
    in_order = Window.partitionBy(*keys).orderBy("datetime")
    return series.withColumns(
        {"position": F.row_number().over(in_order), "prev_gen_mw": F.lag("gen_mw").over(in_order)}
    )


def drop_flatlines(series: DataFrame, keys=("gen_id",)) -> DataFrame:
    """Rows of a de-duplicated output series that pass :func:`flatline_keep`.

    ``series`` needs ``datetime``, ``gen_mw`` and ``capacity``; time gaps are
    ignored, only the previous row in time order counts.
    """
    return number_in_order(series, keys).filter(flatline_keep()).drop("position", "prev_gen_mw")


def remove_periods(series: DataFrame, periods: DataFrame) -> DataFrame:
    """Rows whose (gen_name, datetime) is not among the (bmu_id, datetime) periods.

    Unit names are compared as exact text; a NULL name matches nothing.
    """
    p = periods.select(F.col("bmu_id").alias("gen_name"), "datetime").distinct()
    return series.join(p, ["gen_name", "datetime"], "left_anti")


@dataclass(frozen=True)
class HistoryStages:
    """Every intermediate of one history build, for reports and the final rows.

    mappings: weather mappings considered (gen_id, mapping key, gen_name, capacity).
    aligned: pairs of every mapping.
    pair_counts: aligned rows per mapping.
    chosen: the mapping used per generator, with its pair count.
    series: aligned rows of the chosen mapping.
    flat: series after the stuck-meter test.
    after_acceptance: flat after removing accepted-bid periods.
    final: after removing gated constraint periods too.
    acceptances, constraints: the exclusion periods, as (bmu_id, datetime).
    """

    mappings: DataFrame
    aligned: DataFrame
    pair_counts: DataFrame
    chosen: DataFrame
    series: DataFrame
    flat: DataFrame
    after_acceptance: DataFrame
    final: DataFrame
    acceptances: DataFrame
    constraints: DataFrame


def curtailment_flags(src, acceptances: DataFrame, gated_cst: DataFrame) -> DataFrame:
    """(gen_id, datetime, in_acceptance, in_constraint) for readings in curtailed periods.

    Periods name a unit; the unit is the generator's ``gen_name`` (exact
    text), so the fleet-sized generator table maps them to generator ids.
    """
    names = src.wind_generator.select("gen_id", F.col("gen_name").alias("bmu_id"))
    acc = acceptances.select("bmu_id", "datetime").distinct().withColumn("_k", F.lit("a"))
    cst = gated_cst.select("bmu_id", "datetime").distinct().withColumn("_k", F.lit("c"))
    return (
        acc.unionByName(cst)
        .join(names, "bmu_id")
        .groupBy("gen_id", "datetime")
        .agg(
            F.max(F.col("_k") == "a").alias("in_acceptance"),
            F.max(F.col("_k") == "c").alias("in_constraint"),
        )
    )


def excluded_readings(src, cfg: RunConfig) -> DataFrame:
    """(gen_id, datetime) of every curtailed period: accepted bids and the constraints in force."""
    acc = acceptance_periods(src.baar_bidoffer_acceptance, src.bm_units, src.general_date_times, cfg)
    cst = constraint_periods(src.vw_cst_bid_units, src.bm_units, src.general_date_times, cfg)
    return curtailment_flags(src, acc, gated_constraints(acc, cst, cfg)).select("gen_id", "datetime")


def build_history(
    src,
    cfg: RunConfig,
    legacy_lookup: bool = False,
    meter: DataFrame | None = None,
    mappings: DataFrame | None = None,
    wind: DataFrame | None = None,
    aligned: DataFrame | None = None,
) -> HistoryStages:
    """All stages of the clean history for the whole fleet.

    ``meter`` overrides the de-duplicated meter series (gen_id, datetime,
    gen_mw), e.g. a stored, incrementally maintained one; ``mappings``
    restricts or replaces the weather mappings (e.g. to some generators); ``wind``
    replaces the de-duplicated wind series, and its further columns stay in ``aligned``.
    ``aligned`` gives pairs that were made before, of these generators and maybe others,
    instead of pairing again.

    Curtailment must be judged after the stuck-meter test, which looks at the
    previous reading before any removal. Rather than anti-joining the cleaned
    series (a second shuffle of it by unit and time), each de-duplicated
    reading is tagged with its curtailment flags while it is still
    partitioned by (gen_id, datetime), and the flags ride along until the
    removals at the end.
    """
    maps = mappings if mappings is not None else history_mappings(src, cfg, legacy_lookup)
    units = merged_versions(src.bm_units, cfg)
    acc = acceptance_periods(src.baar_bidoffer_acceptance, units, src.general_date_times, cfg)
    cst = constraint_periods(src.vw_cst_bid_units, src.bm_units, src.general_date_times, cfg)
    if aligned is None:
        meter = meter if meter is not None else meter_last(src.gen_metered_data, cfg)
        flags = curtailment_flags(src, acc, gated_constraints(acc, cst, cfg))
        flagged = meter.select("gen_id", "datetime", "gen_mw").join(flags, ["gen_id", "datetime"], "left")
        aligned = align_pairs(maps, flagged, wind if wind is not None else wind_last(src, cfg, maps))
    else:
        aligned = aligned.join(maps.select("gen_id").distinct(), "gen_id", "left_semi")
    counts = mapping_pair_counts(aligned)
    chosen = choose_mappings(counts)
    series = keep_chosen(aligned).select(
        "gen_id", "datetime", "ws", "gen_mw", "capacity", "gen_name", "loc_id", "in_acceptance", "in_constraint"
    )
    flat = drop_flatlines(series)
    after_acc = flat.filter(F.col("in_acceptance").isNull() | ~F.col("in_acceptance"))
    final = after_acc.filter(F.col("in_constraint").isNull() | ~F.col("in_constraint"))
    return HistoryStages(maps, aligned, counts, chosen, series, flat, after_acc, final, acc, cst)


def history_rows(stages: HistoryStages) -> DataFrame:
    """The published columns of the clean history."""
    return stages.final.select("datetime", "ws", "gen_mw", "gen_id", "capacity")
