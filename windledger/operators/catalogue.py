"""The fleet catalogue: which generators to process and where their wind comes from.

All inputs here are dimension tables whose size follows the fleet, not the
history, except the meter table, which is only reduced to its distinct
generator ids (combined on the map side before any shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RunConfig
from ..functions import trim_unicode, utc_literal
from .sequence import ranked

MAPPING_KEY = ("frcstr_id", "loc_id", "station_id")


def active_generators(wind_generator: DataFrame, cfg: RunConfig) -> DataFrame:
    """Generators with no end date or one strictly after ``as_of``."""
    end = F.col("end_date")
    return wind_generator.filter(end.isNull() | (end > utc_literal(cfg.as_of)))


def metered_ids(gen_metered_data: DataFrame) -> DataFrame:
    """Distinct generator ids with any meter row, whatever the row holds."""
    return gen_metered_data.select("gen_id").distinct()


def metered_generators(wind_generator: DataFrame, gen_metered_data: DataFrame) -> DataFrame:
    """Generators that have at least one meter row; end dates are ignored."""
    return wind_generator.join(metered_ids(gen_metered_data), "gen_id", "left_semi")


def active_metered_generators(
    wind_generator: DataFrame, gen_metered_data: DataFrame, cfg: RunConfig
) -> DataFrame:
    return metered_generators(active_generators(wind_generator, cfg), gen_metered_data)


def select_entities(wind_generator: DataFrame, gen_ids) -> DataFrame:
    """Name and capacity for a caller's generator ids (a list or a DataFrame
    with a ``gen_id`` column); repeated ids count once, unknown ids give nothing."""
    if not isinstance(gen_ids, DataFrame):
        spark = wind_generator.sparkSession
        gen_ids = spark.createDataFrame([(int(g),) for g in gen_ids], "gen_id BIGINT")
    wanted = gen_ids.select("gen_id").distinct()
    return wind_generator.join(wanted, "gen_id", "left_semi").select("gen_id", "gen_name", "capacity")


def generator_locations(
    wind_generator: DataFrame, gen_metered_data: DataFrame, gen_frcstr_loc_map: DataFrame, cfg: RunConfig
) -> DataFrame:
    """Each forecaster-location mapping of each active metered generator;
    repeated mapping rows stay."""
    gens = active_metered_generators(wind_generator, gen_metered_data, cfg).select("gen_id")
    return gen_frcstr_loc_map.join(gens, "gen_id", "left_semi").select("gen_id", "frcstr_id", "loc_id")


def distinct_generators(
    wind_generator: DataFrame, gen_metered_data: DataFrame, gen_frcstr_loc_map: DataFrame, cfg: RunConfig
) -> DataFrame:
    """Active metered generators with their mappings; only whole-row repeats collapse."""
    locs = generator_locations(wind_generator, gen_metered_data, gen_frcstr_loc_map, cfg)
    return (
        locs.join(wind_generator, "gen_id")
        .select("gen_id", "gen_name", "gen_full_name", "capacity", "frcstr_id", "loc_id")
        .distinct()
    )


def all_locations(gen_frcstr_loc_map: DataFrame, spf_frcstr_loc_station_map: DataFrame) -> DataFrame:
    """Distinct location ids used by either forecaster mapping."""
    return (
        gen_frcstr_loc_map.select("loc_id")
        .unionByName(spf_frcstr_loc_station_map.select("loc_id"))
        .distinct()
    )


def named_locations(
    gen_frcstr_loc_map: DataFrame, spf_frcstr_loc_station_map: DataFrame, weather_locations: DataFrame
) -> DataFrame:
    """Used location ids that have a location record, with the stored name."""
    used = all_locations(gen_frcstr_loc_map, spf_frcstr_loc_station_map)
    return weather_locations.join(used, "loc_id", "left_semi").select("loc_id", "loc_name")


def _stations_with_details(spf_frcstr_loc_station_map: DataFrame, vweath_dict: DataFrame) -> DataFrame:
    """Mapped stations (non-NULL station ids; repeats kept) with optional dictionary details."""
    stations = spf_frcstr_loc_station_map.filter(F.col("station_id").isNotNull())
    details = vweath_dict.select("stnum", "stname", "stcode")
    return stations.join(details, stations["station_id"] == details["stnum"], "left").select(
        "loc_id", "station_id", "stnum", "stname", "stcode"
    )


def location_stations(
    weather_locations: DataFrame, spf_frcstr_loc_station_map: DataFrame, vweath_dict: DataFrame
) -> DataFrame:
    """Every location record with each of its stations and raw station details,
    or one row with NULL station columns when it has none."""
    stations = _stations_with_details(spf_frcstr_loc_station_map, vweath_dict)
    return weather_locations.join(stations, "loc_id", "left").select(
        "loc_id", "loc_name", "station_id", "stnum", "stname", "stcode"
    )


def location_directory(
    gen_frcstr_loc_map: DataFrame,
    spf_frcstr_loc_station_map: DataFrame,
    weather_locations: DataFrame,
    vweath_dict: DataFrame,
) -> DataFrame:
    """Used, named locations with their optional stations; station names and
    codes lose edge white space, location names stay as stored."""
    named = named_locations(gen_frcstr_loc_map, spf_frcstr_loc_station_map, weather_locations)
    stations = _stations_with_details(spf_frcstr_loc_station_map, vweath_dict)
    return named.join(stations, "loc_id", "left").select(
        "loc_id",
        "loc_name",
        "stnum",
        trim_unicode("stname").alias("stname"),
        trim_unicode("stcode").alias("stcode"),
        "station_id",
    )


def ordered_locations(directory: DataFrame) -> DataFrame:
    """Directory rows with ``pos``: 1 + rows whose name sorts strictly before
    (code-point order, NULL names last); equal names share a position.
    """
    return ranked(directory, "loc_name", "pos").select("loc_id", "loc_name", "station_id", "pos")


def _directory_of(src) -> DataFrame:
    return location_directory(
        src.gen_frcstr_loc_map, src.spf_frcstr_loc_station_map, src.weather_locations, src.vweath_dict
    )


def generator_catalogue(src, cfg: RunConfig) -> DataFrame:
    """Active metered generators with each mapping, location and optional station."""
    gens = distinct_generators(src.wind_generator, src.gen_metered_data, src.gen_frcstr_loc_map, cfg)
    return gens.join(_directory_of(src), "loc_id").select(
        "gen_id",
        "gen_name",
        trim_unicode("gen_full_name").alias("gen_full_name"),
        "capacity",
        "frcstr_id",
        "loc_id",
        "loc_name",
        "stnum",
        "stname",
        "stcode",
        "station_id",
    )


def join_catalogue(src) -> DataFrame:
    """All generators' distinct mappings, active or not, with the location directory.

    Generator and location names are as stored; station names have no edge white space.
    """
    maps = src.gen_frcstr_loc_map.select("gen_id", "frcstr_id", "loc_id").distinct()
    gens = src.wind_generator.select("gen_id", "gen_name", "capacity")
    return (
        maps.join(gens, "gen_id")
        .join(_directory_of(src), "loc_id")
        .select("gen_id", "gen_name", "capacity", "frcstr_id", "loc_id", "loc_name", "station_id", "stname")
    )


def generator_stations(gen_frcstr_loc_map: DataFrame, spf_frcstr_loc_station_map: DataFrame) -> DataFrame:
    """Older lookup: each mapping row with each station of its location (or a
    NULL station); no location record or dictionary is consulted."""
    stations = spf_frcstr_loc_station_map.filter(F.col("station_id").isNotNull()).select("loc_id", "station_id")
    return gen_frcstr_loc_map.join(stations, "loc_id", "left").select(
        "gen_id", "frcstr_id", "loc_id", "station_id"
    )


def route_wind_source(catalogue: DataFrame) -> DataFrame:
    """Per distinct mapping: 'observed' when it names a station, else 'forecast'."""
    return (
        catalogue.select("gen_id", *MAPPING_KEY)
        .distinct()
        .withColumn(
            "source", F.when(F.col("station_id").isNotNull(), "observed").otherwise("forecast")
        )
    )


def history_mappings(src, cfg: RunConfig, legacy_lookup: bool = False) -> DataFrame:
    """Distinct weather mappings of active generators, with name and capacity.

    The current lookup goes through the location directory, so a mapping to a
    location without a record is dropped. ``legacy_lookup`` uses the older
    lookup that consults only the mapping tables. Generators without meter
    readings are not removed here: they can never pair with any output.
    """
    gens = active_generators(src.wind_generator, cfg).select("gen_id", "gen_name", "capacity")
    if legacy_lookup:
        maps = generator_stations(src.gen_frcstr_loc_map, src.spf_frcstr_loc_station_map)
    else:
        maps = src.gen_frcstr_loc_map.select("gen_id", "frcstr_id", "loc_id").distinct().join(
            _directory_of(src).select("loc_id", "station_id"), "loc_id"
        )
    return (
        maps.select("gen_id", *MAPPING_KEY)
        .distinct()
        .join(gens, "gen_id")
        .select("gen_id", *MAPPING_KEY, "gen_name", "capacity")
    )
