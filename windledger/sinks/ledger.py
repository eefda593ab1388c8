"""A log of small records that says which files of a store count.

A store writes its files first and then one record of what is live. Readers start
from the last record, so a writer that stops on the way leaves nothing visible, and
whoever goes on starts from the last record too.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class Ledger:
    """Numbered records under ``root``, each a list of rows (dicts) of one ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._version: int | None = None
        self._rows: list[dict[str, Any]] = []

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _load(self) -> None:
        folder, files = self._path("")
        names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
        versions = sorted(name for name in names if name.startswith("version="))
        self._version = int(versions[-1].removeprefix("version=")) if versions else 0
        self._rows = []
        if versions:
            found = self.spark.read.schema(self.schema).json(f"{self.root}/{versions[-1]}").collect()
            self._rows = [row.asDict() for row in found]

    @property
    def version(self) -> int:
        """The number of the last record, 0 before the first."""
        if self._version is None:
            self._load()
        return self._version

    def latest(self) -> list[dict[str, Any]]:
        """The rows of the last record."""
        return [] if self.version == 0 else [dict(row) for row in self._rows]

    def commit(self, rows: list[dict[str, Any]]) -> int:
        """Add the next record; fails if another writer has added it already.

        The record is written aside and put in place by one rename.
        """
        version = self.version + 1
        draft, files = self._path(f"_draft-{version:08d}")
        final, _ = self._path(f"version={version:08d}")
        text = "".join(json.dumps(row) + "\n" for row in rows)
        out = files.create(self.spark._jvm.org.apache.hadoop.fs.Path(draft, "rows.json"), True)
        out.write(bytearray(text.encode()))
        out.close()
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"record {version} of {self.root} was written by somebody else")
        self._version, self._rows = version, [dict(row) for row in rows]
        return version

    def history(self) -> DataFrame:
        """The rows of every record with its ``version``."""
        if self.version == 0:
            return self.spark.createDataFrame([], f"{self.schema}, version INT")
        return self.spark.read.schema(f"{self.schema}, version INT").json(self.root)
