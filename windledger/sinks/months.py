"""The history stored by generator and month, each differing month once.

A version of the history is an index: for each generator and month the run that holds
its rows, how many they are, and a digest of them that does not depend on their order.
A new version stores only the months whose digest is new and points to earlier runs for
the rest, so a daily archive grows with what changes and not with the history.

Layout under a store root::

    rows/stored_date=D/run_id=R/month=M/part-*.parquet
    index/run_id=R/part-*.parquet
    tables/<name>/run_id=R/part-*.parquet
    _ledger/version=N/rows.json
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import month_label
from .ledger import Ledger
from .workspace import written

MONTH = ["gen_id", "month"]
VALUES = ["ws", "gen_mw", "capacity"]
_DIGEST = ["n_rows", "digest_1", "digest_2"]
_HOLDER = ["stored_date", "run_id"]
INDEX_DDL = (
    "gen_id BIGINT, month STRING, n_rows BIGINT, digest_1 BIGINT, digest_2 BIGINT, stored_date STRING, run_id STRING"
)
ROWS_DDL = (
    "gen_id BIGINT, datetime TIMESTAMP, ws DOUBLE, gen_mw DOUBLE, capacity DOUBLE, "
    "stored_date STRING, run_id STRING, month STRING"
)


def month_digests(history: DataFrame) -> DataFrame:
    """gen_id, month, n_rows and two digests of each generator's month.

    Equal sets of rows have equal digests, in whatever order they come. NULL equals NULL
    and differs from every value.
    """
    # Hashing skips NULLs, so where they are goes in as well.
    content = ["datetime", *(c for v in VALUES for c in (F.col(v).isNull(), v))]
    return history.groupBy(*MONTH).agg(
        F.count("*").alias("n_rows"),
        F.bit_xor(F.xxhash64(*content)).alias("digest_1"),
        F.bit_xor(F.xxhash64(F.lit(1), *content)).alias("digest_2"),
    )


class MonthStore:
    """Versions of the history under one root folder, named by their snapshot date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger = Ledger(spark, f"{self.root}/_ledger", "snapshot_date STRING, index_run STRING")

    def snapshot_dates(self) -> list[str]:
        return sorted(row["snapshot_date"] for row in self.ledger.latest())

    def _run_of(self, snapshot_date: str) -> str | None:
        return {row["snapshot_date"]: row["index_run"] for row in self.ledger.latest()}.get(snapshot_date)

    def index(self, snapshot_date: str) -> DataFrame:
        """Which run holds each generator's month in a version; empty for an unknown date."""
        run = self._run_of(snapshot_date)
        if run is None:
            return self.spark.createDataFrame([], INDEX_DDL)
        return self.spark.read.schema(INDEX_DDL).parquet(f"{self.root}/index/run_id={run}")

    def table(self, name: str, snapshot_date: str) -> DataFrame:
        """A side table that was published with a version."""
        return self.spark.read.parquet(f"{self.root}/tables/{name}/run_id={self._run_of(snapshot_date)}")

    def read(self, snapshot_date: str) -> DataFrame:
        """All history rows of a version, with their month and the date they are stored under.

        The index picks the folders, so months of other versions are not read.
        """
        if not self.snapshot_dates():
            return self.spark.createDataFrame([], ROWS_DDL).drop("run_id")
        rows = self.spark.read.schema(ROWS_DDL).parquet(f"{self.root}/rows")
        return rows.join(self.index(snapshot_date).select(*MONTH, *_HOLDER), [*MONTH, *_HOLDER], "left_semi").drop("run_id")

    def publish(self, snapshot_date: str, history: DataFrame, tables: dict[str, DataFrame] | None = None) -> None:
        """Make ``history``, all of it, the version of ``snapshot_date``.

        Months that the newest earlier version or an earlier run of this date holds with
        equal rows are not stored again. ``tables`` are written in full beside the index;
        one may be a function of the written history.
        """
        rows = written(history.select("gen_id", "datetime", *VALUES, month_label("datetime").alias("month")), "history")
        earlier = [date for date in self.snapshot_dates() if date < snapshot_date][-1:]
        known = self.index(snapshot_date)
        for date in earlier:
            known = known.union(self.index(date))
        held = known.groupBy(*MONTH, *_DIGEST).agg(F.min(F.struct(*_HOLDER)).alias("holder"))
        digests = month_digests(rows).join(held, [*MONTH, *_DIGEST], "left")
        self._commit(snapshot_date, rows, digests, None, tables)

    def replace(
        self, snapshot_date: str, months: DataFrame, history: DataFrame, tables: dict[str, DataFrame] | None = None
    ) -> None:
        """Store the generator months of ``months`` anew from ``history``, which holds all their rows.

        Months of ``months`` without rows are dropped from the version; all others stay
        as they are stored.
        """
        rows = written(history.select("gen_id", "datetime", *VALUES, month_label("datetime").alias("month")), "history")
        kept = self.index(snapshot_date).join(months.select(*MONTH), MONTH, "left_anti")
        nowhere = F.lit(None).cast("struct<stored_date:string,run_id:string>")
        self._commit(snapshot_date, rows, month_digests(rows).withColumn("holder", nowhere), kept, tables)

    def _commit(
        self, snapshot_date: str, rows: DataFrame, digests: DataFrame, kept: DataFrame | None, tables: dict | None
    ) -> None:
        """Write the months without a holder, then the index and tables, then the record."""
        run = f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:12]}"
        own = F.struct(F.lit(snapshot_date).alias("stored_date"), F.lit(run).alias("run_id"))
        digests = written(digests, "month-digests")
        fresh = digests.where("holder is null").select(*MONTH)
        (
            rows.join(fresh, MONTH, "left_semi")
            .repartitionByRange("month", "gen_id")
            .sortWithinPartitions("month", "gen_id", "datetime")
            .write.partitionBy("month")
            .parquet(f"{self.root}/rows/stored_date={snapshot_date}/run_id={run}")
        )
        index = digests.withColumn("holder", F.coalesce("holder", own)).select(*MONTH, *_DIGEST, "holder.*")
        if kept is not None:
            index = index.unionByName(kept)
        index.write.parquet(f"{self.root}/index/run_id={run}")
        for name, table in (tables or {}).items():
            table = table(rows) if callable(table) else table
            table.write.parquet(f"{self.root}/tables/{name}/run_id={run}")
        others = [row for row in self.ledger.latest() if row["snapshot_date"] != snapshot_date]
        self.ledger.commit([*others, {"snapshot_date": snapshot_date, "index_run": run}])
