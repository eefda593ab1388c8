"""Landing sources: declared schemas for Parquet and database result sets."""

from __future__ import annotations

import os

import pytest

from windledger.sources import SOURCE_TABLES, cast_to_declared, read_parquet_sources, source_schema


def test_parquet_sources_get_declared_types(spark, data_root):
    src = read_parquet_sources(spark, os.path.join(data_root, "sf0.001"))
    for name, df in src.items():
        assert df.schema == source_schema(name), name
    assert len(src.items()) == len(SOURCE_TABLES) == 12


def test_result_set_columns_are_matched_by_name_and_cast(spark):
    # Made-up rows shaped like a database driver's result: upper-case names,
    # decimal ids and text numbers.
    df = spark.createDataFrame(
        [("7000000001", "2011-01-05 10:30:00", "1.5", 3, "extra")],
        "GEN_ID STRING, METERED_DATETIME STRING, GEN_MW STRING, SRC_SEQ INT, OTHER STRING",
    )
    out = cast_to_declared(df, "gen_metered_data")
    assert out.schema == source_schema("gen_metered_data")
    assert tuple(out.first()) == (7000000001, "2011-01-05 10:30:00", 1.5, 3)


def test_missing_result_set_column_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "GEN_ID BIGINT")
    with pytest.raises(ValueError):
        cast_to_declared(df, "gen_metered_data")
