"""Small hand-built source tables for unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from windledger.sources import SOURCE_TABLES, Sources, source_schema


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def make_sources(spark: SparkSession, **tables) -> Sources:
    """Sources with the given rows per table (tuples in declared column order); others empty."""
    frames = {}
    for name in SOURCE_TABLES:
        rows = tables.get(name, [])
        frames[name] = spark.createDataFrame(rows, source_schema(name))
    return Sources(**frames)


def calendar_rows(day: dt.date, periods: int = 48):
    start = dt.datetime(day.year, day.month, day.day)
    return [(day, p, start + dt.timedelta(minutes=30 * (p - 1))) for p in range(1, periods + 1)]
