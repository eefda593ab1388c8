"""The latest meter readings, kept in few pieces while batches keep arriving.

Every batch is reduced to its last reading for each generator and half-hour and becomes a
piece of level 0. Two pieces of one level are merged into one of the next, so after n
batches there are at most log2(n) + 1 pieces to read, and no reading has been written
more often than that. A merge and the batch that causes it are one write.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators.series import keep_last
from .ledger import Ledger, delete_folder

READING_DDL = "gen_id BIGINT, datetime TIMESTAMP, gen_mw DOUBLE, src_seq BIGINT"
_KEY, _VALUES = ["gen_id", "datetime"], ["gen_mw"]


class ReadingStore:
    """Latest readings (gen_id, datetime, gen_mw, src_seq) under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger = Ledger(spark, f"{self.root}/_ledger", "folder STRING, level INT, batch INT")
        self._made: set[str] = set()

    @property
    def last_batch(self) -> int:
        """The number of the last batch that is stored, 0 before the first."""
        return max((piece["batch"] for piece in self.ledger.latest()), default=0)

    def _read(self, pieces: list[dict]) -> list[DataFrame]:
        return [self.spark.read.schema(READING_DDL).parquet(piece["folder"]) for piece in pieces]

    def write_piece(self, readings: DataFrame, batch: int) -> list[dict]:
        """Write ``readings`` merged with the pieces they complete; returns what would then be live."""
        live, merged, level = self.ledger.latest(), [], 0
        while live and live[-1]["level"] == level:
            merged.append(live.pop())
            level += 1
        folder = f"{self.root}/pieces/{uuid.uuid4().hex}"
        self._made.add(folder)
        rows = reduce(DataFrame.unionByName, self._read(merged), readings.select(*_KEY, *_VALUES, "src_seq"))
        keep_last(rows, _KEY, _VALUES).write.parquet(folder)
        return [*live, {"folder": folder, "level": level, "batch": batch}]

    def append(self, readings: DataFrame, batch: int) -> None:
        """Add the readings of a batch; batches are numbered from 1 in order of arrival.

        A batch that is stored already is left alone, so whoever goes on after a stop may
        begin with the last batch he knows of.
        """
        if batch > self.last_batch:
            self.ledger.commit(self.write_piece(readings, batch))

    def read(self) -> DataFrame:
        """The latest reading of each generator and half-hour."""
        pieces = self._read(self.ledger.latest())
        if not pieces:
            return self.spark.createDataFrame([], READING_DDL)
        return keep_last(reduce(DataFrame.unionByName, pieces), _KEY, _VALUES)

    def expire(self) -> int:
        """Delete the pieces that this object wrote and that have been merged since.

        Call it while nobody still reads them. Returns how many went.
        """
        merged = self._made - {piece["folder"] for piece in self.ledger.latest()}
        for folder in merged:
            delete_folder(self.spark, folder)
        self._made -= merged
        return len(merged)
