"""Curtailed periods: accepted bids and network constraints of balancing units.

Output in these periods was cut on instruction, so it says nothing about what
the wind could produce; the history removes them. Acceptances and constraints
name a settlement period by (sett_date, sett_period); the calendar gives its
UTC start, and the start plus ``period_shift_minutes`` is the label of the
meter reading for that half-hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import RunConfig
from ..functions import shift_minutes, utc_literal

PERIOD_KEY = ["sett_date", "sett_period"]


def settlement_calendar(general_date_times: DataFrame) -> DataFrame:
    """The calendar, one row per settlement period (repeated rows are copies).

    Its size follows the time span (48 rows a day), not the fleet; adaptive
    execution broadcasts it once its measured size is under the threshold.
    """
    return general_date_times.select(*PERIOD_KEY, "gmt_prd_dtm").dropDuplicates(PERIOD_KEY)


def settlement_times(baar_bidoffer_acceptance: DataFrame, general_date_times: DataFrame) -> DataFrame:
    """Acceptances with the UTC start of their period; periods the calendar lacks drop out."""
    return baar_bidoffer_acceptance.join(settlement_calendar(general_date_times), PERIOD_KEY).select(
        "bmu_id", "sett_date", "sett_period", "qab", "gmt_prd_dtm"
    )


def _valid_at(units: DataFrame, at: Column) -> Column:
    # Both ends inclusive; a NULL datetime_to makes the test NULL, so it matches nothing.
    return (units["datetime_from"] <= at) & (at <= units["datetime_to"])


def valid_unit_acceptances(
    baar_bidoffer_acceptance: DataFrame, general_date_times: DataFrame, bm_units: DataFrame
) -> DataFrame:
    """Each timed acceptance paired with every unit version valid at its period start."""
    timed = settlement_times(baar_bidoffer_acceptance, general_date_times)
    units = bm_units.select(
        F.col("bmu_id").alias("u_bmu_id"), "fuel_i", "datetime_from", "datetime_to"
    )
    cond = (timed["bmu_id"] == units["u_bmu_id"]) & _valid_at(units, timed["gmt_prd_dtm"])
    return timed.join(units, cond).select(
        "bmu_id", "gmt_prd_dtm", "qab", "fuel_i", "datetime_from", "datetime_to"
    )


def accepted_wind_bids(baar_bidoffer_acceptance: DataFrame, bm_units: DataFrame, cfg: RunConfig) -> DataFrame:
    """Bids (negative volume) of units with any row of the wind fuel code; dates are not tested."""
    wind_ids = bm_units.filter(F.col("fuel_i") == F.lit(cfg.fuel)).select("bmu_id").distinct()
    return baar_bidoffer_acceptance.filter(F.col("qab") < 0).join(wind_ids, "bmu_id", "left_semi")


def unit_wind_periods(bm_units: DataFrame, cfg: RunConfig) -> DataFrame:
    """Separate periods in which a unit counts as a wind unit, from its overlapping versions.

    Versions that share an instant, both ends included, are merged, also by way of others.
    In order of their start, a version begins a new period if all before it have ended.
    ``n_versions`` counts the merged rows, exact repeats included.
    """
    versions = (
        bm_units.where((F.col("fuel_i") == F.lit(cfg.fuel)) & (F.col("datetime_from") <= F.col("datetime_to")))
        .groupBy("bmu_id", "datetime_from")
        .agg(F.max("datetime_to").alias("datetime_to"), F.count("*").alias("n_versions"))
    )
    by_start = Window.partitionBy("bmu_id").orderBy("datetime_from")
    ended = F.max("datetime_to").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("datetime_from") > F.col("ended"), F.lit(True)).cast("int")
    return (
        versions.withColumn("ended", ended)
        .withColumn("period", F.sum(begins).over(by_start))
        .groupBy("bmu_id", "period")
        .agg(
            F.min("datetime_from").alias("period_start"),
            F.max("datetime_to").alias("period_end"),
            F.sum("n_versions").alias("n_versions"),
        )
        .drop("period")
    )


def merged_versions(bm_units: DataFrame, cfg: RunConfig) -> DataFrame:
    """Wind units with one version for each of their :func:`unit_wind_periods`.

    With these, :func:`acceptance_periods` names the same times, and each acceptance once.
    """
    return unit_wind_periods(bm_units, cfg).select(
        "bmu_id",
        F.lit(cfg.fuel).alias("fuel_i"),
        F.col("period_start").alias("datetime_from"),
        F.col("period_end").alias("datetime_to"),
    )


def acceptance_periods(
    baar_bidoffer_acceptance: DataFrame,
    bm_units: DataFrame,
    general_date_times: DataFrame,
    cfg: RunConfig,
) -> DataFrame:
    """Meter times (bmu_id, datetime) removed for accepted bids of wind units.

    A bid counts when its unit has a wind version valid at the period start
    and the period starts on or after the history start. One row per pair of
    acceptance and unit version, so overlapping versions repeat rows.
    """
    bids = baar_bidoffer_acceptance.filter(F.col("qab") < 0).select("bmu_id", *PERIOD_KEY)
    timed = bids.join(settlement_calendar(general_date_times), PERIOD_KEY).filter(
        F.col("gmt_prd_dtm") >= utc_literal(cfg.history_start)
    )
    units = bm_units.filter(F.col("fuel_i") == F.lit(cfg.fuel)).select(
        F.col("bmu_id").alias("u_bmu_id"), "datetime_from", "datetime_to"
    )
    cond = (timed["bmu_id"] == units["u_bmu_id"]) & _valid_at(units, timed["gmt_prd_dtm"])
    return timed.join(units, cond).select(
        "bmu_id", shift_minutes("gmt_prd_dtm", cfg.period_shift_minutes).alias("datetime")
    )


def _in_list(col: Column, values: tuple[str, ...]) -> Column:
    return col.isin(list(values)) if values else F.lit(False)


def eligible_units(bm_units: DataFrame, cfg: RunConfig) -> DataFrame:
    """Distinct units whose constraints may be removed.

    Wind units not denied, plus allow-listed units that started by ``as_of``.
    ``AND`` binds tighter than ``OR``: the start test covers the allow-list only.
    """
    uid = F.col("bmu_id")
    wind = (F.col("fuel_i") == F.lit(cfg.fuel)) & ~_in_list(uid, cfg.deny_units)
    allowed = _in_list(uid, cfg.allow_units) & (F.col("datetime_from") <= utc_literal(cfg.as_of))
    return bm_units.filter(wind | allowed).select("bmu_id").distinct()


def listed_units(bm_units: DataFrame) -> DataFrame:
    """Unit ids that the grid operator's mapping lists (a non-NULL ngc_bmu_id)."""
    return (
        bm_units.filter(F.col("ngc_bmu_id").isNotNull())
        .select(F.col("ngc_bmu_id").alias("bmu_id"))
        .distinct()
    )


def eligible_constraint_units(bm_units: DataFrame, cfg: RunConfig) -> DataFrame:
    return eligible_units(bm_units, cfg).join(listed_units(bm_units), "bmu_id", "left_semi")


def eligible_constraints(vw_cst_bid_units: DataFrame, bm_units: DataFrame, cfg: RunConfig) -> DataFrame:
    """Constraint rows of listed, eligible units; columns as stored, repeats kept."""
    return vw_cst_bid_units.join(eligible_constraint_units(bm_units, cfg), "bmu_id", "left_semi")


def shift_period_end(vw_cst_bid_units: DataFrame, general_date_times: DataFrame, cfg: RunConfig) -> DataFrame:
    """Constraint rows labelled by the end of their period, like meter readings."""
    return vw_cst_bid_units.join(settlement_calendar(general_date_times), PERIOD_KEY).select(
        "bmu_id",
        "sett_date",
        "sett_period",
        shift_minutes("gmt_prd_dtm", cfg.period_shift_minutes).alias("period_end"),
    )


def constraint_periods(
    vw_cst_bid_units: DataFrame,
    bm_units: DataFrame,
    general_date_times: DataFrame,
    cfg: RunConfig,
) -> DataFrame:
    """Meter times (bmu_id, datetime) removed for network constraints.

    No date cut-off, validity interval or volume test applies. One row per
    matching constraint row; repeats stay.
    """
    rows = eligible_constraints(vw_cst_bid_units, bm_units, cfg)
    return rows.join(settlement_calendar(general_date_times), PERIOD_KEY).select(
        "bmu_id", shift_minutes("gmt_prd_dtm", cfg.period_shift_minutes).alias("datetime")
    )


def units_with_exclusions(acceptances: DataFrame, constraints: DataFrame) -> DataFrame:
    """Per unit with any exclusion row: counts of each kind and whether it has an acceptance."""
    acc = acceptances.groupBy("bmu_id").agg(F.count(F.lit(1)).alias("n_acceptance"))
    cst = constraints.groupBy("bmu_id").agg(F.count(F.lit(1)).alias("n_constraint"))
    both = acc.join(cst, "bmu_id", "full")
    n_acc = F.coalesce(F.col("n_acceptance"), F.lit(0)).cast("long")
    return both.select(
        "bmu_id",
        n_acc.alias("n_acceptance"),
        F.coalesce(F.col("n_constraint"), F.lit(0)).cast("long").alias("n_constraint"),
        (n_acc > 0).alias("has_acceptance"),
    )


def gated_constraints(acceptances: DataFrame, constraints: DataFrame, cfg: RunConfig) -> DataFrame:
    """Constraint periods that apply: all of them, or with the acceptance gate
    on, only those of units having at least one acceptance period."""
    if not cfg.constraints_require_acceptance:
        return constraints
    units_with_bids = acceptances.select("bmu_id").distinct()
    return constraints.join(units_with_bids, "bmu_id", "left_semi")
