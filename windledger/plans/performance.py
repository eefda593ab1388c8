"""Reports on how wind farms perform: ramps of the fleet, lasting shifts, and peers with the same turbines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import RunConfig
from ..functions import nan_to_null, shift_hours, shift_minutes, trim_unicode
from ..operators.cleaning import build_history, history_rows
from ..operators.series import meter_last
from ..sources import read_generator_turbines, read_parquet_sources

BIN_WIDTH = 0.5
# Wind rises with height by this power law; stations measure at ten metres.
SHEAR = 1 / 7
STATION_HEIGHT = 10.0


def _bin(speed: Column, width: float) -> Column:
    return F.floor(speed / F.lit(float(width))).alias("bin")


def fleet_ramp_events(
    spark: SparkSession, base_dir: str, window_hours: int = 4, min_share: float = 0.1, cfg: RunConfig | None = None
) -> DataFrame:
    """Spells in which the fleet's output rose or fell by ``min_share`` of capacity within a window.

    Each time is compared with the one a window earlier, over the generators that have a
    reading at both, so gaps in the feed make no ramps.
    """
    src = read_parquet_sources(spark, base_dir)
    capacities = src.wind_generator.select("gen_id", nan_to_null("capacity").alias("capacity")).where("capacity > 0")
    readings = meter_last(src.gen_metered_data, cfg or RunConfig()).where("gen_mw is not null").join(capacities, "gen_id")
    # A reading counts at its own time and, as the earlier one, a window later.
    none = F.lit(None).cast("double")
    at = lambda time, now, earlier: F.struct(time.alias("datetime"), now.alias("now"), earlier.alias("earlier"))
    here = at(F.col("datetime"), F.col("gen_mw"), none)
    later = at(shift_hours("datetime", window_hours), none, F.col("gen_mw"))
    changes = (
        readings.select("gen_id", "capacity", F.inline(F.array(here, later)))
        .groupBy("gen_id", "datetime")
        .agg(F.max("now").alias("now"), F.max("earlier").alias("earlier"), F.first("capacity").alias("capacity"))
        .where("now is not null and earlier is not null")
        .groupBy("datetime")
        .agg((F.sum("now") - F.sum("earlier")).alias("mw"), F.sum("capacity").alias("capacity"), F.count("*").alias("n"))
        .withColumn("share", F.col("mw") / F.col("capacity"))
        .where(F.abs("share") >= min_share)
    )
    # Times half an hour apart have consecutive numbers, and so the same distance to their place in line.
    half_hours = F.expr("unix_micros(datetime) div 1800000000")
    line = Window.partitionBy("direction", F.unix_micros("datetime") % 1_800_000_000).orderBy("datetime")
    runs = changes.withColumn("direction", F.when(F.col("share") > 0, "up").otherwise("down")).withColumns({
        "run": half_hours - F.row_number().over(line), "offset": F.unix_micros("datetime") % 1_800_000_000,
    })
    steepest = F.max_by(
        F.struct("datetime", "mw", "share", "n"), F.struct(F.abs("share"), -F.unix_micros("datetime"))
    )
    return runs.groupBy("direction", "offset", "run").agg(
        F.min("datetime").alias("first"), F.max("datetime").alias("ramp_end"), steepest.alias("peak")
    ).select(
        "direction", shift_hours("first", -window_hours).alias("ramp_start"), "ramp_end",
        F.col("peak.datetime").alias("peak_time"), F.col("peak.mw").alias("peak_mw"),
        F.col("peak.share").alias("peak_share"), F.col("peak.n").alias("n_generators"),
    )


def _measured(src, cfg: RunConfig) -> DataFrame:
    return history_rows(build_history(src, cfg)).where("ws is not null and gen_mw is not null")


def performance_shifts(
    spark: SparkSession, base_dir: str, bin_width: float = BIN_WIDTH, min_days: int = 7, cfg: RunConfig | None = None
) -> DataFrame:
    """The day from which each generator's output in the same wind differs most from before.

    Days are compared by how far output lay from the generator's mean at that wind. The
    chosen day splits them so that the squared distances from both parts' means are least.
    """
    day = F.to_date(shift_minutes("datetime", -30)).alias("day")
    readings = _measured(read_parquet_sources(spark, base_dir), cfg or RunConfig())
    sums = readings.groupBy("gen_id", day, _bin(F.col("ws"), bin_width)).agg(F.sum("gen_mw").alias("mw"), F.count("*").alias("n"))
    in_wind = Window.partitionBy("gen_id", "bin")
    expected = F.col("n") * F.sum("mw").over(in_wind) / F.sum("n").over(in_wind)
    days = (
        sums.withColumn("expected", expected).groupBy("gen_id", "day")
        .agg(((F.sum("mw") - F.sum("expected")) / F.sum("n")).alias("off"))
    )
    all_days = Window.partitionBy("gen_id")
    before = all_days.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    splits = days.select(
        "gen_id", "day",
        F.count("*").over(before).alias("n1"), F.sum("off").over(before).alias("s1"),
        F.count("*").over(all_days).alias("n"), F.sum("off").over(all_days).alias("s"),
        (F.var_pop("off").over(all_days) * F.count("*").over(all_days)).alias("spread"),
    ).where((F.col("n1") >= min_days) & (F.col("n") - F.col("n1") >= min_days))
    one, two = F.col("s1") / F.col("n1"), (F.col("s") - F.col("s1")) / (F.col("n") - F.col("n1"))
    # What a split takes off the squared distances follows from how far its means lie apart.
    gained = F.col("n1") * (F.col("n") - F.col("n1")) / F.col("n") * (one - two) * (one - two)
    best = splits.withColumns({"one": one, "two": two, "gained": gained}).groupBy("gen_id").agg(
        F.max_by(F.struct("day", "one", "two", "gained", "spread"), F.struct("gained", -F.unix_date("day"))).alias("best")
    )
    return best.select(
        "gen_id", F.col("best.day").alias("shift_day"), F.col("best.one").alias("mw_before"),
        F.col("best.two").alias("mw_after"),
        F.when(F.col("best.spread") > 0, F.col("best.gained") / F.col("best.spread")).alias("explained"),
    )


def turbine_peer_comparison(
    spark: SparkSession, base_dir: str, bin_width: float = BIN_WIDTH, cfg: RunConfig | None = None
) -> DataFrame:
    """Each generator's load beside what others with its turbine model make in the same wind at hub height.

    Every peer counts once in a wind bin, however many readings it has there.
    """
    model = F.lower(trim_unicode("turbine_model"))
    turbines = read_generator_turbines(spark, base_dir).select(
        "gen_id", model.alias("model"), nan_to_null("hub_height").alias("hub_height")
    ).where("model <> '' and hub_height > 0")
    readings = _measured(read_parquet_sources(spark, base_dir), cfg or RunConfig())
    readings = readings.where((F.col("capacity") > 0) & ~F.isnan("capacity")).join(turbines, "gen_id")
    hub_wind = F.col("ws") * F.pow(F.col("hub_height") / STATION_HEIGHT, F.lit(SHEAR))
    own = readings.groupBy("gen_id", "model", _bin(hub_wind, bin_width)).agg(
        F.sum(F.col("gen_mw") / F.col("capacity")).alias("load"), F.count("*").alias("n")
    ).withColumn("mean_load", F.col("load") / F.col("n"))
    alike = Window.partitionBy("model", "bin")
    compared = own.withColumns({
        "peers": F.count("*").over(alike) - 1, "peer_load": F.sum("mean_load").over(alike) - F.col("mean_load"),
    }).where("peers > 0")
    means = compared.groupBy("gen_id", "model").agg(
        F.sum("n").alias("n_readings"),
        (F.sum("load") / F.sum("n")).alias("load"),
        (F.sum(F.col("peer_load") / F.col("peers") * F.col("n")) / F.sum("n")).alias("expected_load"),
    )
    # The generators of each bin as bits; a generator's peers are all bits set in any of its bins.
    numbers = compared.select("gen_id", "model").distinct().withColumn(
        "number", F.row_number().over(Window.partitionBy("model").orderBy("gen_id"))
    )
    numbered = compared.select("gen_id", "model", "bin").join(numbers.drop("model"), "gen_id")
    bits = numbered.groupBy("model", "bin", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")
    )
    peers = (
        compared.select("gen_id", "model", "bin").join(bits, ["model", "bin"])
        .groupBy("gen_id", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
        .groupBy("gen_id").agg((F.sum("n") - 1).alias("n_peers"))
    )
    return means.join(peers, "gen_id").select(
        "gen_id", "model", "n_readings", "n_peers", "load", "expected_load",
        F.when(F.col("expected_load") != 0, F.col("load") / F.col("expected_load")).alias("ratio"),
    )
