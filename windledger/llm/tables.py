"""Reading the corpus tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windledger.sinks.workspace import new_work_dir


# Rows that go to a Python worker at once. Whole texts can be long, and several
# copies of a batch are in memory at a time.
ROWS_IN_BATCH = 500


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``base_dir``, wherever Spark can read.

    Also lowers the session's Arrow batches to ``ROWS_IN_BATCH`` rows.
    """
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(limit)) <= ROWS_IN_BATCH:
        spark.conf.set(limit, ROWS_IN_BATCH)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then start from files that outlive any executor, instead of
    repeating the work that made the rows.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
