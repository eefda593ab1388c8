"""Copies of the source tables that grow by what is new.

Tables whose rows are numbered in order of arrival only gain the rows above their
high-water mark; the others, which are small, are replaced. A landing counts from the
moment its record is in the ledger: one that stops before has landed nothing, and the
next reads on from the same marks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import SOURCE_TABLES, Sources, source_schema
from .ledger import Ledger

RECORD_DDL = (
    "table_name STRING, landing INT, n_landed BIGINT, n_stored BIGINT, high_mark BIGINT, folders ARRAY<STRING>"
)


class LandingStore:
    """Landed source tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger = Ledger(spark, f"{self.root}/_ledger", RECORD_DDL)

    def write_new(self, src: Sources, tables: tuple[str, ...] = SOURCE_TABLES) -> dict[str, str]:
        """Write what is new in ``tables`` to new folders, which do not count yet."""
        marks = {row["table_name"]: row["high_mark"] for row in self.ledger.latest()}
        folders = {}
        for name in tables:
            rows = getattr(src, name)
            if "src_seq" in rows.columns and marks.get(name) is not None:
                rows = rows.where(F.col("src_seq") > marks[name])
            folders[name] = f"{self.root}/{name}/{uuid.uuid4().hex}"
            rows.write.parquet(folders[name])
        return folders

    def land(self, src: Sources) -> None:
        """Land all tables of ``src`` in one step."""
        before = {row["table_name"]: row for row in self.ledger.latest()}
        record = []
        for name, folder in self.write_new(src).items():
            rows = self.spark.read.schema(source_schema(name)).parquet(folder)
            numbered = "src_seq" in rows.columns
            n, mark = rows.agg(F.count("*"), F.max("src_seq") if numbered else F.lit(None)).first()
            old = before.get(name) if numbered else None
            record.append({
                "table_name": name,
                "landing": self.ledger.version + 1,
                "n_landed": n,
                "n_stored": n + (old["n_stored"] if old else 0),
                "high_mark": mark if mark is not None or not old else old["high_mark"],
                "folders": [*(old["folders"] if old else []), folder],
            })
        self.ledger.commit(record)

    def read(self, name: str) -> DataFrame:
        """All landed rows of a table."""
        folders = [folder for row in self.ledger.latest() if row["table_name"] == name for folder in row["folders"]]
        return self.spark.read.schema(source_schema(name)).parquet(*folders)
