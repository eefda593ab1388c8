"""Streaming jobs: meter upserts, latest forecasts, exclusion periods and the clean history.

Each ``start_*`` function takes a streaming DataFrame of raw source rows
(e.g. ``spark.readStream.schema(...).parquet(landing_folder)``), a table
folder and a checkpoint folder, and returns the running
:class:`~pyspark.sql.streaming.StreamingQuery`. Each ``read_*`` function
returns the maintained table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..config import RunConfig
from ..operators import curtailment as cur
from ..operators import series as ser
from ..sinks.snapshots import SnapshotStore
from ..sources import Sources, source_schema

UPSERT_DDL = "gen_id BIGINT, datetime TIMESTAMP, gen_mw DOUBLE, src_seq BIGINT"
FORECAST_DDL = "loc_id BIGINT, datetime TIMESTAMP, frcst_datetime TIMESTAMP, ws DOUBLE, src_seq BIGINT"
PERIOD_DDL = "bmu_id STRING, datetime TIMESTAMP"


def _start(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # nothing appended yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# Meter upserts ---------------------------------------------------------------


def start_metered_upsert(
    meter_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    cfg: RunConfig | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the latest typed reading per (gen_id, datetime) from a stream of raw meter rows.

    A batch is typed as in the batch history (time parsed, output clamped,
    rows before the history start dropped) and reduced to its own last
    reading per key, which is appended; :func:`read_metered_upsert` keeps the
    greatest src_seq per key across batches, however late a row arrived.
    """
    cfg = cfg or RunConfig()

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = ser.metered_output(batch, cfg)
        ser.keep_last(typed, ["gen_id", "datetime"], ["gen_mw"]).select(
            "gen_id", "datetime", "gen_mw", "src_seq"
        ).write.mode("append").parquet(table_dir)

    return _start(meter_stream, handle, checkpoint_dir, available_now, "metered_upsert")


def read_metered_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = _read_or_empty(spark, table_dir, UPSERT_DDL)
    return ser.keep_last(rows, ["gen_id", "datetime"], ["gen_mw"]).select("gen_id", "datetime", "gen_mw", "src_seq")


# Latest forecasts --------------------------------------------------------------


def _forecast_winners(rows: DataFrame) -> DataFrame:
    """Per (loc_id, datetime) the row of the latest issue, then of the greatest src_seq."""
    order = F.struct("frcst_datetime", "src_seq")
    best = F.max_by(F.struct("frcst_datetime", "ws", "src_seq"), order)
    return rows.groupBy("loc_id", "datetime").agg(best.alias("_b")).select(
        "loc_id", "datetime", "_b.frcst_datetime", "_b.ws", "_b.src_seq"
    )


def start_forecast_latest(
    forecast_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    cfg: RunConfig | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the usable latest forecast per location and target time.

    Only rows with lead strictly inside the horizon count; a later issue
    replaces an earlier one whenever either arrives.
    """
    cfg = cfg or RunConfig()

    def handle(batch: DataFrame, batch_id: int) -> None:
        usable = ser.forecast_horizon(batch, cfg).select(
            "loc_id", F.col("target_datetime").alias("datetime"), "frcst_datetime",
            F.col("f_ws_mean").alias("ws"), "src_seq",
        )
        _forecast_winners(usable).write.mode("append").parquet(table_dir)

    return _start(forecast_stream, handle, checkpoint_dir, available_now, "forecast_latest")


def read_forecast_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    return _forecast_winners(_read_or_empty(spark, table_dir, FORECAST_DDL)).select(
        "loc_id", "datetime", "frcst_datetime", "ws"
    )


# Exclusion periods -------------------------------------------------------------


@dataclass(frozen=True)
class ExclusionTables:
    """Folders of the two maintained period tables."""

    acceptances: str
    constraints: str


def exclusion_stream(acceptance_stream: DataFrame, constraint_stream: DataFrame) -> DataFrame:
    """Both raw streams in one shape, tagged by kind, so one query handles them."""
    acc = acceptance_stream.select(
        F.lit("acceptance").alias("kind"), "bmu_id", "sett_date", "sett_period", "qab",
        F.lit(None).cast("string").alias("cst_group"),
        F.lit(None).cast("double").alias("cvol"),
        F.lit(None).cast("double").alias("vwa_pb"),
    )
    cst = constraint_stream.select(
        F.lit("constraint").alias("kind"), "bmu_id", "sett_date", "sett_period",
        F.lit(None).cast("double").alias("qab"), "cst_group", "cvol", "vwa_pb",
    )
    return acc.unionByName(cst)


def start_exclusion_periods(
    acceptance_stream: DataFrame,
    constraint_stream: DataFrame,
    bm_units: DataFrame,
    general_date_times: DataFrame,
    tables: ExclusionTables,
    checkpoint_dir: str,
    cfg: RunConfig | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain acceptance and constraint periods from streams of raw rows.

    Units and the calendar are static. Constraint periods of every eligible
    unit are kept; the acceptance gate is applied when the table is read, so
    a constraint that arrives before its unit's first acceptance still
    counts once that acceptance arrives.
    """
    cfg = cfg or RunConfig()

    def handle(batch: DataFrame, batch_id: int) -> None:
        acc_rows = batch.filter(F.col("kind") == "acceptance").select("bmu_id", "sett_date", "sett_period", "qab")
        cst_rows = batch.filter(F.col("kind") == "constraint").select(
            "bmu_id", "sett_date", "sett_period", "cst_group", "cvol", "vwa_pb"
        )
        cur.acceptance_periods(acc_rows, bm_units, general_date_times, cfg).distinct().write.mode(
            "append"
        ).parquet(tables.acceptances)
        cur.constraint_periods(cst_rows, bm_units, general_date_times, cfg).distinct().write.mode(
            "append"
        ).parquet(tables.constraints)

    stream = exclusion_stream(acceptance_stream, constraint_stream)
    return _start(stream, handle, checkpoint_dir, available_now, "exclusion_periods")


def read_exclusion_periods(spark: SparkSession, tables: ExclusionTables, gated: bool = True) -> DataFrame:
    """Distinct (bmu_id, datetime, source) of both kinds; constraints only for
    units with any acceptance period when ``gated``."""
    acc = _read_or_empty(spark, tables.acceptances, PERIOD_DDL).distinct()
    cst = _read_or_empty(spark, tables.constraints, PERIOD_DDL).distinct()
    if gated:
        cst = cst.join(acc.select("bmu_id").distinct(), "bmu_id", "left_semi")
    return acc.withColumn("source", F.lit("acceptance")).unionByName(cst.withColumn("source", F.lit("constraint")))


# Clean history ---------------------------------------------------------------


def start_clean_history(
    meter_stream: DataFrame,
    static: Sources,
    meter_log_dir: str,
    store: SnapshotStore,
    checkpoint_dir: str,
    cfg: RunConfig | None = None,
    max_layers: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a clean-history snapshot current while meter rows arrive.

    Each batch appends its rows, reduced to the last per generator and time
    text, to the meter log (partitioned by generator), then rebuilds only the
    generators it touched, from their whole log and the static tables, and
    commits them as a backfill layer (see
    :class:`~windledger.sinks.snapshots.SnapshotStore`). Late and re-sent
    readings thus win by src_seq and the stuck-meter test is judged again
    around them. Every ``max_layers`` layers the snapshot is compacted into
    one full run so reads stay cheap.
    """
    from ..plans.publish import backfill_run, history_and_status

    cfg = cfg or RunConfig()
    meter_schema = source_schema("gen_metered_data")
    date = cfg.snapshot_date

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Rows with the same generator and time text parse alike, so only the
        # last to arrive of each can matter: a feed that re-sends readings
        # adds one log row per reading and batch, not one per copy. The log is
        # partitioned by generator, so a rebuild reads only the touched
        # generators' folders; each batch adds one file to a folder. A replayed batch only repeats rows that the
        # keep-last reduction of the history collapses.
        reduced = ser.keep_last(batch, ["gen_id", "metered_datetime"], ["gen_mw"]).select(
            "gen_id", "metered_datetime", "gen_mw", "src_seq"
        )
        reduced.repartition("gen_id").write.mode("append").partitionBy("gen_id").parquet(meter_log_dir)
        log = batch.sparkSession.read.schema(meter_schema).option("basePath", meter_log_dir).parquet(meter_log_dir)
        src = static.with_tables(gen_metered_data=log)
        if store.latest_commit(date) is None:
            history, status = history_and_status(src, cfg)
            store.publish(date, history, status)
            return
        backfill_run(store, src, cfg, batch.select("gen_id").distinct())
        commit = store.latest_commit(date)
        if len(store.layers(date, commit)) > max_layers:
            store.compact(date)

    return _start(meter_stream, handle, checkpoint_dir, available_now, "clean_history")

