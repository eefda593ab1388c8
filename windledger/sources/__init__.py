"""Reading the source relations with declared schemas."""

from .readers import (
    Sources,
    cast_to_declared,
    prepare_session,
    read_generator_turbines,
    read_jdbc_sources,
    read_jdbc_table,
    read_parquet_sources,
    read_parquet_table,
)
from .schemas import SOURCE_DDL, SOURCE_TABLES, source_schema

__all__ = [
    "SOURCE_DDL",
    "SOURCE_TABLES",
    "Sources",
    "cast_to_declared",
    "prepare_session",
    "read_generator_turbines",
    "read_jdbc_sources",
    "read_jdbc_table",
    "read_parquet_sources",
    "read_parquet_table",
    "source_schema",
]
