"""Quality checks and analyses over the extracts and the clean history.

Reports over the clean history aggregate it by generator, month, day or
wind-speed bin; each group is bounded by one generator's half-hours, and
every aggregate is combined on the map side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunConfig
from ..functions import correlation, decode_packed_time, month_label, nan_to_null, parse_meter_time, trim_unicode
from ..functions import whole_hours_between, whole_minutes_between
from ..operators import catalogue as cat
from ..operators import series as ser
from ..operators.cleaning import align_pairs, build_history, history_rows, mapping_pair_counts, wind_last
from ..operators.sequence import equal_runs, sequence_context
from ..sinks.workspace import written
from ..sources import read_parquet_sources

# Wind-speed bin width of the power-curve reports, m/s.
BIN_WIDTH = 0.5


def _cfg(cfg: RunConfig | None) -> RunConfig:
    return cfg if cfg is not None else RunConfig()


def _history(spark: SparkSession, base_dir: str, cfg: RunConfig | None) -> DataFrame:
    src = read_parquet_sources(spark, base_dir)
    return history_rows(build_history(src, _cfg(cfg)))


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num / den)


def speed_bin(ws: str = "ws", width: float = BIN_WIDTH) -> F.Column:
    return F.floor(F.col(ws) / F.lit(float(width))).cast("int")


# Source quality -------------------------------------------------------------


def source_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows failing each basic validity check of the raw extracts.

    Publishing a snapshot runs these checks first, warning on failures and
    stopping on chosen ones (see :func:`windledger.plans.publish.check_sources`).
    """
    return source_checks(read_parquet_sources(spark, base_dir))


def source_checks(src) -> DataFrame:
    """(check, n_bad) over the given sources."""
    cal = src.general_date_times.select("sett_date", "sett_period").distinct()
    meter = src.gen_metered_data.agg(
        F.count(F.when(parse_meter_time("metered_datetime").isNull(), 1)).alias("meter_time_unparseable"),
        F.count(F.when(nan_to_null("gen_mw").isNull(), 1)).alias("meter_value_missing"),
        F.count(F.when(F.col("gen_mw") < 0, 1)).alias("meter_value_negative"),
    )
    obs = src.vactweather.agg(
        F.count(F.when(decode_packed_time("gdate", "gtime").isNull(), 1)).alias("obs_time_invalid"),
        F.count(F.when(nan_to_null("ws").isNull(), 1)).alias("obs_speed_missing"),
    )
    fc = src.weather_frcst_data.agg(
        F.count(F.when(nan_to_null("f_ws_mean").isNull(), 1)).alias("forecast_speed_missing")
    )
    map_unknown = src.gen_frcstr_loc_map.join(src.weather_locations, "loc_id", "left_anti").agg(
        F.count(F.lit(1)).alias("map_location_unknown")
    )
    stations = src.spf_frcstr_loc_station_map.filter(F.col("station_id").isNotNull())
    st_unknown = stations.join(
        src.vweath_dict.select(F.col("stnum").alias("station_id")), "station_id", "left_anti"
    ).agg(F.count(F.lit(1)).alias("station_unknown"))
    periods = src.baar_bidoffer_acceptance.select("sett_date", "sett_period").unionByName(
        src.vw_cst_bid_units.select("sett_date", "sett_period")
    )
    per_unknown = periods.join(cal, ["sett_date", "sett_period"], "left_anti").agg(
        F.count(F.lit(1)).alias("period_unknown")
    )
    unit_ids = src.bm_units.select("bmu_id").distinct()
    unit_unknown = src.baar_bidoffer_acceptance.join(unit_ids, "bmu_id", "left_anti").agg(
        F.count(F.lit(1)).alias("unit_unknown")
    )
    gen_unknown = src.wind_generator.join(
        unit_ids.withColumnRenamed("bmu_id", "gen_name"), "gen_name", "left_anti"
    ).agg(F.count(F.lit(1)).alias("generator_unit_unknown"))
    parts = [meter, obs, fc, map_unknown, st_unknown, per_unknown, unit_unknown, gen_unknown]
    out = None
    for p in parts:
        stack = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in p.columns)
        rows = p.selectExpr(f"stack({len(p.columns)}, {stack}) AS (check, n_bad)")
        out = rows if out is None else out.unionByName(rows)
    return out


def quarantine_bad_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meter rows that cannot be used, with a reason; the rest flow on unchanged.

    bad_time: NULL or unparseable time text; unknown_generator: no generator
    record. Rows before the history start are not bad. The rows are written to
    a table of their own and returned as read back.
    """
    return written(quarantine(read_parquet_sources(spark, base_dir)), "quarantine")


def quarantine(src) -> DataFrame:
    """The unusable meter rows of ``src`` with their reason."""
    gens = src.wind_generator.select("gen_id").withColumn("_known", F.lit(True))
    rows = src.gen_metered_data.join(gens, "gen_id", "left")
    reason = F.when(parse_meter_time("metered_datetime").isNull(), "bad_time").when(
        F.col("_known").isNull(), "unknown_generator"
    )
    return rows.select(
        "src_seq", "gen_id", "metered_datetime", "gen_mw", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def duplicate_readings(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Generator half-hours with several readings: how many, how many values, which one is kept."""
    meter = ser.metered_output(read_parquet_sources(spark, base_dir).gen_metered_data, _cfg(cfg))
    grouped = meter.groupBy("gen_id", "datetime").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (
            F.count_distinct("gen_mw") + F.max(F.when(F.col("gen_mw").isNull(), 1).otherwise(0))
        ).cast("long").alias("n_values"),
        F.max_by("gen_mw", "src_seq").alias("kept_gen_mw"),
    )
    return grouped.filter(F.col("n_rows") >= 2)


def stuck_meter_runs(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Maximal runs of two or more consecutive equal non-NULL readings per generator.

    A run may span months; see :func:`equal_runs`.
    """
    src = read_parquet_sources(spark, base_dir)
    meter = ser.meter_last(src.gen_metered_data, _cfg(cfg)).select("gen_id", "datetime", "gen_mw")
    caps = src.wind_generator.select("gen_id", "capacity")
    return equal_runs(meter, ["gen_id"], "datetime", "gen_mw").join(caps, "gen_id", "left").select(
        "gen_id", "run_start", "run_end", "n_rows", "gen_mw", (F.col("gen_mw") == F.col("capacity")).alias("at_capacity")
    )


def generator_unit_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each generator's unit name matches a balancing unit exactly, nearly, or not at all."""
    src = read_parquet_sources(spark, base_dir)
    exact = src.bm_units.groupBy(F.col("bmu_id").alias("gen_name")).agg(
        F.count(F.lit(1)).alias("n_versions")
    )
    near = src.bm_units.select(F.upper(trim_unicode("bmu_id")).alias("_norm")).distinct().withColumn(
        "_near", F.lit(True)
    )
    gens = src.wind_generator.select("gen_id", "gen_name").withColumn(
        "_norm", F.upper(trim_unicode("gen_name"))
    )
    joined = gens.join(exact, "gen_name", "left").join(near, "_norm", "left")
    link = (
        F.when(F.col("n_versions").isNotNull(), "exact")
        .when(F.col("_near").isNotNull(), "near")
        .otherwise("missing")
    )
    return joined.select(
        "gen_id", "gen_name", link.alias("link"),
        F.coalesce(F.col("n_versions"), F.lit(0)).cast("long").alias("n_versions"),
    )


def mapping_conflicts(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Generators with several catalogue mappings and how many of them pair with output."""
    cfg = _cfg(cfg)
    src = read_parquet_sources(spark, base_dir)
    maps = cat.generator_catalogue(src, cfg).select("gen_id", *cat.MAPPING_KEY).distinct()
    counts = maps.groupBy("gen_id").agg(F.count(F.lit(1)).alias("n_mappings")).filter(
        F.col("n_mappings") >= 2
    )
    maps = cat.history_mappings(src, cfg)
    aligned = align_pairs(maps, ser.meter_last(src.gen_metered_data, cfg), wind_last(src, cfg, maps))
    with_data = mapping_pair_counts(aligned).groupBy("gen_id").agg(F.count(F.lit(1)).alias("n_with_data"))
    return counts.join(with_data, "gen_id", "left").select(
        "gen_id", "n_mappings", F.coalesce(F.col("n_with_data"), F.lit(0)).cast("long").alias("n_with_data")
    )


def unit_version_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of versions of one unit whose closed validity intervals share an instant.

    Two versions overlap exactly when the one that sorts later (by start,
    then end with NULL last) starts inside the other. So each version is
    spread over the calendar months it covers and each version meets only
    the versions covering its own start month: a unit with many versions
    costs comparisons per month, not all pairs. An open end is treated as
    reaching the latest start in the table, beyond which no version starts.

    Exact repeats are distinct versions: rows are grouped by full content
    with a multiplicity k; two different contents give k_a * k_b rows and a
    content with itself k (k - 1) / 2 rows.
    """
    units = read_parquet_sources(spark, base_dir).bm_units
    cols = ["bmu_id", "ngc_bmu_id", "fuel_i", "datetime_from", "datetime_to"]
    rows = units.groupBy(*cols).agg(F.count(F.lit(1)).alias("k"))
    order = F.struct(
        F.col("datetime_from"),
        F.col("datetime_to").isNull().alias("_open"),
        F.col("datetime_to"),
        F.col("ngc_bmu_id"),
        F.col("fuel_i"),
    )
    rows = rows.withColumn("_o", order)
    # The latest start in the table: one value, the end of every open interval.
    h = units.agg(F.max("datetime_from")).first()[0]
    last = F.least(F.coalesce(F.col("datetime_to"), F.lit(h)), F.lit(h))
    months = F.sequence(
        F.date_trunc("month", "datetime_from"), F.date_trunc("month", last), F.expr("INTERVAL 1 MONTH")
    )
    a = rows.filter(F.col("datetime_from") <= last).select(
        *[F.col(c).alias(f"a_{c}") for c in cols], F.col("k").alias("ka"), F.col("_o").alias("oa"),
        F.explode(months).alias("_month"),
    )
    b = rows.select(
        *[F.col(c).alias(f"b_{c}") for c in cols], F.col("k").alias("kb"), F.col("_o").alias("ob"),
        F.date_trunc("month", "datetime_from").alias("_month"),
    )
    # b starts inside a, and b is not empty (an inverted interval holds no instant).
    starts_inside = (
        (F.col("a_datetime_from") <= F.col("b_datetime_from"))
        & (F.col("a_datetime_to").isNull() | (F.col("b_datetime_from") <= F.col("a_datetime_to")))
        & (F.col("b_datetime_to").isNull() | (F.col("b_datetime_from") <= F.col("b_datetime_to")))
    )
    pairs = a.join(b, [a["a_bmu_id"] == b["b_bmu_id"], a["_month"] == b["_month"]]).filter(
        starts_inside & (F.col("oa") <= F.col("ob"))
    )
    # Equal order keys can only be the same content (the key covers every column).
    same = F.col("oa") == F.col("ob")
    mult = F.when(same, (F.col("ka") * (F.col("ka") - 1) / 2).cast("long")).otherwise(
        (F.col("ka") * F.col("kb")).cast("long")
    )
    out = pairs.select(
        F.col("a_bmu_id").alias("bmu_id"),
        F.col("a_datetime_from").alias("from_a"),
        F.col("a_datetime_to").alias("to_a"),
        F.col("b_datetime_from").alias("from_b"),
        F.col("b_datetime_to").alias("to_b"),
        mult.alias("_m"),
    ).filter(F.col("_m") > 0)
    return out.select(
        "bmu_id", "from_a", "to_a", "from_b", "to_b",
        F.explode(F.array_repeat(F.lit(1), F.col("_m").cast("int"))).alias("_r"),
    ).drop("_r")


def calendar_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per settlement day: period count, first and last start, and whether periods are contiguous."""
    cal = read_parquet_sources(spark, base_dir).general_date_times
    # A contiguous day has start - 30 min * (period - 1) equal for every period.
    offset = F.unix_micros("gmt_prd_dtm") - (F.col("sett_period").cast("long") - 1) * F.lit(1_800_000_000)
    g = cal.groupBy("sett_date").agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.min("gmt_prd_dtm").alias("first_start"),
        F.max("gmt_prd_dtm").alias("last_start"),
        F.count_distinct("sett_period").alias("_np"),
        F.min("sett_period").alias("_p0"),
        F.max("sett_period").alias("_p1"),
        F.min(offset).alias("_o0"),
        F.max(offset).alias("_o1"),
    )
    contiguous = (
        (F.col("_np") == F.col("n_periods"))
        & (F.col("_p0") == 1)
        & (F.col("_p1") == F.col("n_periods"))
        & (F.col("_o0") == F.col("_o1"))
    )
    return g.select("sett_date", "n_periods", "first_start", "last_start", contiguous.alias("contiguous"))


def station_gaps(
    spark: SparkSession, base_dir: str, max_gap_minutes: int = 60, cfg: RunConfig | None = None
) -> DataFrame:
    """Gaps longer than ``max_gap_minutes`` between consecutive de-duplicated observations."""
    obs = ser.observed_last(read_parquet_sources(spark, base_dir).vactweather, _cfg(cfg))
    ctx = sequence_context(obs.select("stnum", "datetime"), ["stnum"], "datetime", lag_cols=["datetime"])
    gaps = ctx.select(
        "stnum",
        F.col("prev_datetime").alias("gap_start"),
        F.col("datetime").alias("gap_end"),
        whole_minutes_between("prev_datetime", "datetime").alias("gap_minutes"),
    )
    over = F.unix_micros("gap_end") - F.unix_micros("gap_start") > F.lit(max_gap_minutes * 60_000_000)
    return gaps.filter(F.col("gap_start").isNotNull() & over)


def forecast_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location and target time: issues, rows, latest issue and speed range over all leads."""
    fc = read_parquet_sources(spark, base_dir).weather_frcst_data
    ws = nan_to_null("f_ws_mean")
    return fc.groupBy("loc_id", "target_datetime").agg(
        F.count_distinct("frcst_datetime").alias("n_issues"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("frcst_datetime").alias("latest_issue"),
        F.min(ws).alias("min_ws"),
        F.max(ws).alias("max_ws"),
    )


def forecast_error_by_lead(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Forecast minus observed wind speed by whole hours of lead, against mapped stations."""
    cfg = _cfg(cfg)
    src = read_parquet_sources(spark, base_dir)
    fc = src.weather_frcst_data.filter(F.col("target_datetime") >= F.col("frcst_datetime"))
    fc = ser.keep_last(
        fc.withColumn("f_ws_mean", nan_to_null("f_ws_mean")),
        ["loc_id", "target_datetime", "frcst_datetime"],
        ["f_ws_mean"],
    )
    stations = (
        src.spf_frcstr_loc_station_map.filter(F.col("station_id").isNotNull())
        .select("loc_id", F.col("station_id").alias("stnum"))
        .distinct()
    )
    obs = ser.observed_last(src.vactweather, cfg).select(
        "stnum", F.col("datetime").alias("target_datetime"), F.col("ws").alias("obs_ws")
    )
    pairs = (
        fc.join(stations, "loc_id")
        .join(obs, ["stnum", "target_datetime"])
        .filter(F.col("f_ws_mean").isNotNull() & F.col("obs_ws").isNotNull())
    )
    err = F.col("f_ws_mean") - F.col("obs_ws")
    return pairs.groupBy(
        whole_hours_between("frcst_datetime", "target_datetime").cast("int").alias("lead_hour")
    ).agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias"))


# Clean-history analyses -----------------------------------------------------


def capacity_factor_monthly(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    h = _history(spark, base_dir, cfg).filter(F.col("gen_mw").isNotNull())
    g = h.groupBy("gen_id", month_label("datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("gen_mw").alias("mean_mw"), F.max("capacity").alias("_cap")
    )
    return g.select("gen_id", "month", "n_rows", "mean_mw", _ratio(F.col("mean_mw"), F.col("_cap")).alias("capacity_factor"))


def fleet_output_by_period(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    h = _history(spark, base_dir, cfg)
    return h.groupBy("datetime").agg(
        F.sum("gen_mw").alias("total_mw"), F.count(F.lit(1)).alias("n_generators"), F.avg("ws").alias("mean_ws")
    )


def daily_energy(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Energy per generator and day; a half-hour counts on the day it starts."""
    h = _history(spark, base_dir, cfg).filter(F.col("gen_mw").isNotNull())
    day = F.to_date(F.col("datetime") - F.expr("INTERVAL 30 MINUTES"))
    return h.groupBy("gen_id", day.alias("day")).agg(
        F.sum(F.col("gen_mw") * F.lit(0.5)).alias("energy_mwh"), F.count(F.lit(1)).alias("n_periods")
    )


def wind_output_correlation(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    h = _history(spark, base_dir, cfg).filter(F.col("ws").isNotNull() & F.col("gen_mw").isNotNull())
    g = h.groupBy("gen_id").agg(
        F.count(F.lit(1)).alias("n"),
        correlation("ws", "gen_mw").alias("_r"),
        F.var_pop("ws").alias("_vw"),
        F.var_pop("gen_mw").alias("_vp"),
    )
    ok = (F.col("n") >= 3) & (F.col("_vw") > 0) & (F.col("_vp") > 0)
    return g.select("gen_id", "n", F.when(ok, F.col("_r")).alias("r"))


def power_curve_bins(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    h = _history(spark, base_dir, cfg).filter(F.col("ws").isNotNull() & F.col("gen_mw").isNotNull())
    g = h.groupBy("gen_id", speed_bin().alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("ws").alias("mean_ws"),
        F.avg("gen_mw").alias("mean_mw"),
        F.max("capacity").alias("_cap"),
    )
    return g.select("gen_id", "bin", "n", "mean_ws", "mean_mw", _ratio(F.col("mean_mw"), F.col("_cap")).alias("cf"))


def approx_output_quantiles(
    spark: SparkSession, base_dir: str, accuracy: int = 10_000, cfg: RunConfig | None = None
) -> DataFrame:
    """10th, 50th and 90th percentile of clean output per generator, rank error at most n / accuracy."""
    h = _history(spark, base_dir, cfg).filter(F.col("gen_mw").isNotNull())
    q = h.groupBy("gen_id").agg(F.percentile_approx("gen_mw", [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return q.select("gen_id", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


def approx_distinct_periods(
    spark: SparkSession, base_dir: str, rsd: float = 0.01, cfg: RunConfig | None = None
) -> DataFrame:
    """Approximate distinct half-hours with any reading per generator (HyperLogLog++)."""
    meter = ser.metered_output(read_parquet_sources(spark, base_dir).gen_metered_data, _cfg(cfg))
    return meter.groupBy("gen_id").agg(F.approx_count_distinct("datetime", rsd).cast("long").alias("n_periods"))


def power_curve_anomalies(
    spark: SparkSession, base_dir: str, threshold: float = 0.25, cfg: RunConfig | None = None
) -> DataFrame:
    """Clean readings further than ``threshold`` x capacity from their bin's median output."""
    h = _history(spark, base_dir, cfg).filter(
        F.col("ws").isNotNull() & F.col("gen_mw").isNotNull() & F.col("capacity").isNotNull()
    ).withColumn("bin", speed_bin())
    medians = h.groupBy("gen_id", "bin").agg(F.median("gen_mw").alias("median_mw"))
    joined = h.join(medians, ["gen_id", "bin"])
    far = F.abs(F.col("gen_mw") - F.col("median_mw")) > F.lit(float(threshold)) * F.col("capacity")
    return joined.filter(far).select("gen_id", "datetime", "ws", "gen_mw", "median_mw")


def power_curve_sigma_clip(
    spark: SparkSession,
    base_dir: str,
    n_sigma: float = 3.0,
    max_rounds: int = 20,
    cfg: RunConfig | None = None,
) -> DataFrame:
    """Readings left after repeatedly removing those more than ``n_sigma``
    population standard deviations from their (generator, speed bin) mean.

    Each round is a grouped aggregate joined back to the rows; the surviving
    rows are checkpointed to the session's checkpoint folder each round, so
    the lineage stays one round deep and a lost executor recomputes at most
    one round.
    """
    from ..sinks.workspace import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    rows = (
        _history(spark, base_dir, cfg)
        .filter(F.col("ws").isNotNull() & F.col("gen_mw").isNotNull())
        .select("gen_id", "datetime", "ws", "gen_mw", speed_bin().alias("bin"))
        .checkpoint()
    )
    n = rows.count()
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        stats = rows.groupBy("gen_id", "bin").agg(
            F.avg("gen_mw").alias("_mean"), F.stddev_pop("gen_mw").alias("_sd")
        )
        keep = F.abs(F.col("gen_mw") - F.col("_mean")) <= F.lit(float(n_sigma)) * F.col("_sd")
        kept = (
            rows.join(stats, ["gen_id", "bin"])
            .filter(keep | (F.col("_sd") == 0))
            .select(*rows.columns)
            .checkpoint()
        )
        left = kept.count()
        rows = kept
        if left == n:
            break
        n = left
    return rows.select("gen_id", "datetime", "ws", "gen_mw", F.lit(rounds).cast("int").alias("rounds"))


def power_curve_model(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """A logistic power curve per generator, fitted to its binned median output.

    The history is first reduced by Spark to one row per (generator, speed
    bin); each generator's few dozen bins are then fitted in pandas, one
    group per task.
    """
    from ..operators.curve import fit_logistic_curves

    h = _history(spark, base_dir, cfg).filter(F.col("ws").isNotNull() & F.col("gen_mw").isNotNull())
    bins = h.groupBy("gen_id", speed_bin().alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("ws").alias("mean_ws"),
        F.median("gen_mw").alias("median_mw"),
        F.max("capacity").alias("capacity"),
    )
    return fit_logistic_curves(bins)


def monthly_clean_yield(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Per generator and month: de-duplicated readings, clean rows, and the share kept.

    A falling share points at feed outages, stuck meters or heavy curtailment
    in that month; the stage counts say which. Retired generators have no
    clean history and are left out.
    """
    cfg = _cfg(cfg)
    src = read_parquet_sources(spark, base_dir)
    st = build_history(src, cfg)
    month = month_label("datetime").alias("month")
    dedup = ser.meter_last(src.gen_metered_data, cfg).groupBy("gen_id", month).agg(
        F.count(F.lit(1)).alias("n_readings")
    )
    clean = st.final.groupBy("gen_id", month).agg(F.count(F.lit(1)).alias("n_clean"))
    active = cat.active_generators(src.wind_generator, cfg)
    joined = dedup.join(active, "gen_id", "left_semi").join(clean, ["gen_id", "month"], "left")
    n_clean = F.coalesce(F.col("n_clean"), F.lit(0)).cast("long")
    return joined.select(
        "gen_id", "month", "n_readings", n_clean.alias("n_clean"),
        (n_clean / F.col("n_readings")).alias("clean_share"),
    )


def curtailed_energy_estimate(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Energy lost to curtailment per generator and month, from its fitted power curve.

    Curtailed readings are those that pass the stuck-meter test but fall in an
    accepted-bid or (gated) constraint period. The output the wind could have
    given is the generator's logistic curve at the reading's wind speed; the
    loss is the shortfall below it over the half-hour, never negative.
    """
    from ..operators.curve import fit_logistic_curves

    cfg = _cfg(cfg)
    src = read_parquet_sources(spark, base_dir)
    st = build_history(src, cfg)
    clean = st.final.filter(F.col("ws").isNotNull() & F.col("gen_mw").isNotNull())
    bins = clean.groupBy("gen_id", speed_bin().alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("ws").alias("mean_ws"),
        F.median("gen_mw").alias("median_mw"),
        F.max("capacity").alias("capacity"),
    )
    curves = fit_logistic_curves(bins).filter(F.col("k").isNotNull()).select("gen_id", "v0", "k")
    curtailed = st.flat.filter(
        F.coalesce(F.col("in_acceptance"), F.lit(False)) | F.coalesce(F.col("in_constraint"), F.lit(False))
    ).filter(F.col("ws").isNotNull() & F.col("gen_mw").isNotNull())
    possible = F.col("capacity") / (1 + F.exp(-F.col("k") * (F.col("ws") - F.col("v0"))))
    shortfall = F.greatest(possible - F.col("gen_mw"), F.lit(0.0)) * F.lit(0.5)
    rows = curtailed.join(curves, "gen_id").withColumn("_lost", shortfall)
    return rows.groupBy("gen_id", month_label("datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("n_curtailed"),
        F.sum(F.col("gen_mw") * F.lit(0.5)).alias("metered_mwh"),
        F.sum("_lost").alias("lost_mwh"),
    )


def generator_availability(spark: SparkSession, base_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Per generator and month of its feed: half-hours expected, half-hours with a
    reading, and the share present.

    A generator's feed spans its first to its last de-duplicated reading;
    every month in that span gets a row (also a month with no reading at all),
    and expected half-hours are the 30-minute labels of the span inside that
    month, so gaps in the feed show up as a share below one. The month grid is
    generated per generator from its span, a handful of rows per generator.
    """
    cfg = _cfg(cfg)
    meter = ser.meter_last(read_parquet_sources(spark, base_dir).gen_metered_data, cfg)
    present = meter.groupBy("gen_id", F.date_trunc("month", "datetime").alias("_m")).agg(
        F.count(F.lit(1)).alias("n_present")
    )
    span = meter.groupBy("gen_id").agg(F.min("datetime").alias("_first"), F.max("datetime").alias("_last"))
    months = span.select(
        "gen_id", "_first", "_last",
        F.explode(
            F.sequence(
                F.date_trunc("month", "_first"), F.date_trunc("month", "_last"), F.expr("INTERVAL 1 MONTH")
            )
        ).alias("_m"),
    )
    joined = months.join(present, ["gen_id", "_m"], "left")
    next_month = F.col("_m") + F.expr("INTERVAL 1 MONTH")
    lo = F.greatest(F.col("_first"), F.col("_m"))
    hi = F.least(F.col("_last"), next_month - F.expr("INTERVAL 30 MINUTES"))
    # Labels on the half-hour grid from lo to hi inclusive.
    expected = (F.floor((F.unix_seconds(hi) - F.unix_seconds(lo)) / F.lit(1800)) + 1).cast("long")
    n_present = F.coalesce(F.col("n_present"), F.lit(0)).cast("long")
    return joined.select(
        "gen_id", month_label("_m").alias("month"), expected.alias("n_expected"),
        n_present.alias("n_present"), (n_present / expected).alias("share_present"),
    )


def constraint_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unit and month: constrained periods, constrained energy and its
    volume-weighted price, from the network constraint rows.

    A period counts in the UTC month of its calendar start; rows without a
    calendar match are left out. Energy is the constrained volume (MW, held
    for the half-hour) times 0.5 h, as a positive figure; the price is
    weighted by volume over rows that have both. Repeated rows are copies and
    count once; NaN counts as missing.
    """
    from ..operators.curtailment import settlement_calendar

    src = read_parquet_sources(spark, base_dir)
    limits = src.vw_cst_bid_units.distinct().withColumns({c: nan_to_null(c) for c in ("cvol", "vwa_pb")})
    rows = limits.join(settlement_calendar(src.general_date_times), ["sett_date", "sett_period"])
    vol = F.abs(F.col("cvol"))
    priced = F.col("cvol").isNotNull() & F.col("vwa_pb").isNotNull()
    g = rows.groupBy("bmu_id", month_label("gmt_prd_dtm").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(vol * F.lit(0.5)).alias("constrained_mwh"),
        F.sum(F.when(priced, vol * F.col("vwa_pb"))).alias("_pv"),
        F.sum(F.when(priced, vol)).alias("_v"),
    )
    return g.select("bmu_id", "month", "n_rows", "constrained_mwh", _ratio(F.col("_pv"), F.col("_v")).alias("vw_price"))
