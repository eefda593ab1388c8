"""Streaming jobs on hand-built batches (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import os

from windledger import streaming
from windledger.config import RunConfig
from windledger.sources import source_schema

from .builders import calendar_rows, ts

CFG = RunConfig(as_of=dt.datetime(2020, 1, 1))


def _land(spark, folder, name, batches):
    """Write each batch as its own file, in order, and return a file stream over them."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, source_schema(name)).coalesce(1).write.parquet(
            os.path.join(folder, f"part={i:04d}")
        )
    return (
        spark.readStream.schema(source_schema(name))
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def test_meter_upsert_keeps_the_last_arrival_across_batches_and_restarts(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, d) for d in ("landing", "table", "ckpt"))
    batches = [
        [(1, "2011-01-05 00:30:00", 1.0, 1), (1, "2011-01-05 01:00:00", 2.0, 2)],
        [(1, "2011-01-05 00:30:00.0", 5.0, 7), (2, "junk", 1.0, 3)],      # re-sent, corrected
        [(1, "2011-01-05 01:00:00", None, 9), (1, "2011-01-05 00:30:00", 4.0, 4)],  # late and older
    ]
    stream = _land(spark, landing, "gen_metered_data", batches[:2])
    streaming.start_metered_upsert(stream, table, ckpt, CFG).awaitTermination()
    # Stop, a new file arrives, restart from the same checkpoint.
    spark.createDataFrame(batches[2], source_schema("gen_metered_data")).coalesce(1).write.parquet(
        os.path.join(landing, "part=0002")
    )
    stream = (
        spark.readStream.schema(source_schema("gen_metered_data"))
        .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing)
    )
    streaming.start_metered_upsert(stream, table, ckpt, CFG).awaitTermination()
    got = sorted(tuple(r) for r in streaming.read_metered_upsert(spark, table).collect())
    assert got == [
        (1, ts("2011-01-05 00:30:00"), 5.0, 7),
        (1, ts("2011-01-05 01:00:00"), None, 9),
    ]


def test_forecast_latest_ignores_older_issues_arriving_late(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, d) for d in ("landing", "table", "ckpt"))
    t = ts("2011-01-05 06:00:00")
    batches = [
        [(7, t, ts("2011-01-05 03:00:00"), 3.0, 1)],
        [(7, t, ts("2011-01-05 00:00:00"), 9.0, 2),     # older issue, arrives later
         (7, t, ts("2011-01-05 06:00:00"), 1.0, 3)],    # lead 0: unusable
        [(7, t, ts("2011-01-05 03:00:00"), 4.0, 4)],    # same issue re-sent: replaces
    ]
    stream = _land(spark, landing, "weather_frcst_data", batches)
    streaming.start_forecast_latest(stream, table, ckpt, CFG).awaitTermination()
    got = [tuple(r) for r in streaming.read_forecast_latest(spark, table).collect()]
    assert got == [(7, t, ts("2011-01-05 03:00:00"), 4.0)]


def test_constraint_before_first_acceptance_still_counts(spark, scratch):
    day = dt.date(2011, 1, 5)
    units = spark.createDataFrame(
        [("U1", "U1", "WIND", ts("2010-01-01 00:00:00"), ts("2030-01-01 00:00:00")),
         ("U2", "U2", "WIND", ts("2010-01-01 00:00:00"), ts("2030-01-01 00:00:00"))],
        source_schema("bm_units"),
    )
    cal = spark.createDataFrame(calendar_rows(day), source_schema("general_date_times"))
    acc_stream = _land(spark, os.path.join(scratch, "acc"), "baar_bidoffer_acceptance",
                       [[("U1", day, 5, -1.0)]])
    cst_stream = _land(spark, os.path.join(scratch, "cst"), "vw_cst_bid_units",
                       [[("U1", day, 2, "CG1", -3.0, 10.0), ("U2", day, 2, "CG1", -3.0, 10.0)]])
    tables = streaming.ExclusionTables(os.path.join(scratch, "ta"), os.path.join(scratch, "tc"))
    streaming.start_exclusion_periods(
        acc_stream, cst_stream, units, cal, tables, os.path.join(scratch, "ckpt"), CFG
    ).awaitTermination()
    got = sorted(tuple(r) for r in streaming.read_exclusion_periods(spark, tables).collect())
    assert got == [
        ("U1", ts("2011-01-05 01:00:00"), "constraint"),
        ("U1", ts("2011-01-05 02:30:00"), "acceptance"),
    ]
