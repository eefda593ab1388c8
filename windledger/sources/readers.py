"""Landing the source relations as typed DataFrames.

Two ways in: Parquet extracts in one folder (one ``<table>.parquet`` per
relation), or the live databases through JDBC. Either way each relation gets
its declared schema (see :mod:`windledger.sources.schemas`), so jobs downstream
never depend on what a driver or a file happens to infer.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SOURCE_DDL, SOURCE_TABLES, TURBINES_DDL, source_schema


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    All source times are UTC instants and all text times are UTC, so the
    session zone must be UTC. Adaptive execution lets Spark replace a
    shuffle join by a broadcast when a side turns out small at run time,
    split skewed join partitions and coalesce tiny shuffle partitions.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


@dataclass(frozen=True)
class Sources:
    """The twelve source relations of one run."""

    wind_generator: DataFrame
    gen_frcstr_loc_map: DataFrame
    weather_locations: DataFrame
    spf_frcstr_loc_station_map: DataFrame
    vweath_dict: DataFrame
    vactweather: DataFrame
    weather_frcst_data: DataFrame
    gen_metered_data: DataFrame
    general_date_times: DataFrame
    bm_units: DataFrame
    baar_bidoffer_acceptance: DataFrame
    vw_cst_bid_units: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def with_tables(self, **tables: DataFrame) -> "Sources":
        """A copy with some relations replaced, e.g. a meter feed with late rows."""
        return replace(self, **tables)

    def of_generators(self, gen_ids: DataFrame) -> "Sources":
        """The sources cut down to the generators of ``gen_ids`` (a column gen_id).

        Weather follows from the mappings that are left, so a rebuild of some
        generators reads on only what they use.
        """
        ids = gen_ids.select("gen_id")
        return self.with_tables(
            wind_generator=self.wind_generator.join(ids, "gen_id", "left_semi"),
            gen_frcstr_loc_map=self.gen_frcstr_loc_map.join(ids, "gen_id", "left_semi"),
            gen_metered_data=self.gen_metered_data.join(ids, "gen_id", "left_semi"),
        )

    def meter_arrived_through(self, max_seq: int) -> "Sources":
        """The sources as they stood when meter row ``max_seq`` had arrived.

        ``src_seq`` is the arrival order of meter rows, so this replays an
        earlier state of the feed, e.g. to rebuild what a past run saw.
        """
        return self.with_tables(
            gen_metered_data=self.gen_metered_data.filter(F.col("src_seq") <= F.lit(max_seq))
        )


def read_parquet_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one relation from ``base_dir/<name>.parquet`` with its declared schema."""
    path = os.path.join(base_dir, f"{name}.parquet")
    return spark.read.schema(source_schema(name)).parquet(path)


def read_generator_turbines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turbine model and hub height of the generators, from a folder of Parquet extracts."""
    return spark.read.schema(TURBINES_DDL).parquet(os.path.join(base_dir, "generator_turbines.parquet"))


def read_parquet_sources(spark: SparkSession, base_dir: str) -> Sources:
    """All twelve relations from a folder of Parquet extracts."""
    prepare_session(spark)
    size_shuffles(spark, os.path.join(base_dir, "gen_metered_data.parquet"))
    return Sources(**{name: read_parquet_table(spark, base_dir, name) for name in SOURCE_TABLES})


# Target bytes per task, of a scan as of a shuffle, and the assumed growth of Parquet
# bytes once decoded into rows for a shuffle. Readings take 6 bytes each in Parquet and
# 12 in a shuffle, but over 100 in the tables that a task groups and sorts them in.
SHUFFLE_PARTITION_BYTES = 8 * 1024 * 1024
DECODED_GROWTH = 4
MAX_SHUFFLE_PARTITIONS = 200_000
_SIZED_FOR = "spark.windledger.shuffle.sizedFor"
_INITIAL = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def size_shuffles(spark: SparkSession, largest_input: str) -> int | None:
    """Start adaptive shuffles with enough partitions for the largest input.

    ``spark.sql.shuffle.partitions`` is fixed per session, while the history
    at full scale is many terabytes; adaptive execution can only merge small
    partitions, not split large ones. So the initial partition count is set
    from the input's file sizes (a listing job that reads no data), aiming at
    about 8 MB per partition, and adaptive execution coalesces from there.
    Scans are cut into pieces of the same size, as they group readings before
    the shuffle. So a task's memory does not grow with the input. A value set
    by the caller is left alone.
    """
    conf = spark.conf
    mine = conf.get(_SIZED_FOR, None)
    if conf.get(_INITIAL, None) is not None and mine is None:
        return None
    if mine == largest_input:
        return int(conf.get(_INITIAL))
    files = spark.read.format("binaryFile").load(largest_input).select("length")
    total = files.agg(F.sum("length")).first()[0] or 0
    base = int(conf.get("spark.sql.shuffle.partitions"))
    wanted = -(-int(total) * DECODED_GROWTH // SHUFFLE_PARTITION_BYTES)
    n = max(base, min(MAX_SHUFFLE_PARTITIONS, wanted))
    conf.set(_INITIAL, str(n))
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(SHUFFLE_PARTITION_BYTES))
    conf.set("spark.sql.files.maxPartitionBytes", str(SHUFFLE_PARTITION_BYTES))
    conf.set(_SIZED_FOR, largest_input)
    return n


# The relations that describe balancing units and their settlement periods.
BALANCING_TABLES = ("general_date_times", "bm_units", "baar_bidoffer_acceptance", "vw_cst_bid_units")


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read one relation over JDBC and cast it to its declared schema.

    Large relations (meter readings, observations, forecasts) should be read
    in parallel by giving a numeric ``partition_column`` (``src_seq`` or an
    id) with bounds; Spark then issues one range query per partition. Column
    and key filters applied later are pushed into those queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return cast_to_declared(df, name)


def cast_to_declared(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` from ``df``, cast to their types.

    Database drivers report upper-case names and their own numeric types; this
    maps them onto the declared lower-case schema by case-insensitive name.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for fld in source_schema(name).fields:
        src = by_lower.get(fld.name.lower())
        if src is None:
            raise ValueError(f"{name}: source has no column {fld.name!r}")
        cols.append(F.col(src).cast(fld.dataType).alias(fld.name))
    return df.select(*cols)


def read_jdbc_sources(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    partitioning: dict[str, tuple[str, int, int, int]] | None = None,
    balancing_url: str | None = None,
    balancing_properties: dict[str, str] | None = None,
) -> Sources:
    """All twelve relations from a metering database and, if it is apart, a balancing one.

    ``partitioning`` maps a table to ``(column, lower, upper, num_partitions)``
    for parallel reads.
    """
    prepare_session(spark)
    partitioning = partitioning or {}
    tables = {}
    for name in SOURCE_DDL:
        at = (url, name, properties)
        if balancing_url is not None and name in BALANCING_TABLES:
            at = (balancing_url, name, balancing_properties)
        tables[name] = read_jdbc_table(spark, *at, *partitioning.get(name, ()))
    return Sources(**tables)
