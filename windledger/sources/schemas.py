"""Declared schemas of the twelve source relations and of the job outputs.

Sources are always read with these schemas, never inferred, so a dirty extract
cannot change a column's type. Meter times stay text on purpose: they are
parsed by :func:`windledger.functions.parse_meter_time`, which rejects
layouts the source is known to emit by mistake.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SOURCE_DDL: dict[str, str] = {
    "wind_generator": (
        "gen_id BIGINT, gen_name STRING, gen_full_name STRING, capacity DOUBLE, end_date TIMESTAMP"
    ),
    "gen_frcstr_loc_map": "gen_id BIGINT, frcstr_id INT, loc_id BIGINT",
    "weather_locations": "loc_id BIGINT, loc_name STRING",
    "spf_frcstr_loc_station_map": "loc_id BIGINT, station_id BIGINT",
    "vweath_dict": "stnum BIGINT, stname STRING, stcode STRING",
    "vactweather": "stnum BIGINT, gdate INT, gtime INT, ws DOUBLE, src_seq BIGINT",
    "weather_frcst_data": (
        "loc_id BIGINT, target_datetime TIMESTAMP, frcst_datetime TIMESTAMP, "
        "f_ws_mean DOUBLE, src_seq BIGINT"
    ),
    "gen_metered_data": "gen_id BIGINT, metered_datetime STRING, gen_mw DOUBLE, src_seq BIGINT",
    "general_date_times": "sett_date DATE, sett_period INT, gmt_prd_dtm TIMESTAMP",
    "bm_units": (
        "bmu_id STRING, ngc_bmu_id STRING, fuel_i STRING, "
        "datetime_from TIMESTAMP, datetime_to TIMESTAMP"
    ),
    "baar_bidoffer_acceptance": "bmu_id STRING, sett_date DATE, sett_period INT, qab DOUBLE",
    "vw_cst_bid_units": (
        "bmu_id STRING, sett_date DATE, sett_period INT, cst_group STRING, cvol DOUBLE, vwa_pb DOUBLE"
    ),
}

# Describes the turbines; the history itself does not need it.
TURBINES_DDL = "gen_id BIGINT, turbine_model STRING, hub_height DOUBLE"

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_DDL)

HISTORY_DDL = "datetime TIMESTAMP, ws DOUBLE, gen_mw DOUBLE, gen_id BIGINT, capacity DOUBLE"
HISTORY_COLUMNS: tuple[str, ...] = ("datetime", "ws", "gen_mw", "gen_id", "capacity")

STATUS_DDL = "gen_id BIGINT, status STRING, n_rows BIGINT"

SNAPSHOT_COLUMNS: tuple[str, ...] = (
    "snapshot_date", "gen_id", "datetime", "ws", "gen_mw", "capacity",
)


def source_schema(name: str) -> StructType:
    return StructType.fromDDL(SOURCE_DDL[name])


def history_schema() -> StructType:
    return StructType.fromDDL(HISTORY_DDL)


def status_schema() -> StructType:
    return StructType.fromDDL(STATUS_DDL)
