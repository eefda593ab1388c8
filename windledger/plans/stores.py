"""Jobs that keep tables current while rows arrive: landed sources and latest readings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import RunConfig
from ..operators.arrival import seq_at, split_by_arrival
from ..operators.series import metered_output
from ..sinks.landing import LandingStore
from ..sinks.readings import READING_DDL, ReadingStore
from ..sinks.workspace import new_work_dir
from ..sources import SOURCE_TABLES, read_parquet_sources


def incremental_landing(
    spark: SparkSession, base_dir: str, shares: Sequence[float] = (0.5, 0.9, 1.0), store_dir: str | None = None
) -> DataFrame:
    """Land the sources as they stand when these shares of their rows have arrived.

    The second landing is stopped with part of its tables written and then run again.
    Returns per table_name and landing the rows landed, the rows stored and the high mark.
    """
    store = LandingStore(spark, store_dir or new_work_dir(spark, "landing"))
    src = read_parquet_sources(spark, base_dir)
    numbered = [name for name, rows in src.items() if "src_seq" in rows.columns]
    for landing, share in enumerate(shares, 1):
        arrived = src.with_tables(**{name: split_by_arrival(getattr(src, name), share)[0] for name in numbered})
        if landing == 2:
            store.write_new(arrived, SOURCE_TABLES[: len(SOURCE_TABLES) // 2 + 2])  # stopped here
            store = LandingStore(spark, store.root)
        store.land(arrived)
    return store.ledger.history().select("table_name", "landing", "n_landed", "n_stored", "high_mark")


def written_by_batch(readings: DataFrame, marks: Sequence[int]) -> DataFrame:
    """``readings`` with the batch they arrived in, in a folder for each batch.

    Batches count from 1; ``marks`` holds the last src_seq of each. All readings are
    typed and dealt out in one pass, and whoever asks for one batch reads only its folder.
    """
    ends = list(enumerate(marks, 1))
    first = F.when(F.col("src_seq") <= ends[0][1], ends[0][0])
    batch = reduce(lambda found, end: found.when(F.col("src_seq") <= end[1], end[0]), ends[1:], first).otherwise(1)
    spark = readings.sparkSession
    path = new_work_dir(spark, "batches")
    readings.withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    return spark.read.schema(f"{READING_DDL}, batch INT").parquet(path)


def meter_store_compaction(
    spark: SparkSession, base_dir: str, batches: int = 100, store_dir: str | None = None, cfg: RunConfig | None = None
) -> DataFrame:
    """Append the meter feed to a store of latest readings in ``batches`` parts, as it arrived.

    Half-way a batch is stopped after its files are written and then appended again.
    Returns per batch the readings the store then gives, those it replaced, and the
    pieces it is read from.
    """
    store = ReadingStore(spark, store_dir or new_work_dir(spark, "readings"))
    feed = read_parquet_sources(spark, base_dir).gen_metered_data
    n = feed.count()
    marks = seq_at(feed, [n * batch // batches for batch in range(batches + 1)])
    marks = [mark if mark is not None else -(1 << 63) for mark in marks]
    readings = written_by_batch(metered_output(feed, cfg or RunConfig()), marks[1:])
    for batch in range(1, batches + 1):
        arrived = readings.where(F.col("batch") == batch)
        if batch == batches // 2:
            store.write_piece(arrived, batch)  # stopped here
            store = ReadingStore(spark, store.root)
        store.append(arrived, batch)

    # A reading counts from the first batch that has it; each later one replaces it.
    seen = readings.select("gen_id", "datetime", "batch").distinct()
    first = F.min("batch").over(Window.partitionBy("gen_id", "datetime")) == F.col("batch")
    counts = seen.withColumn("first", first).groupBy("batch").agg(
        F.count_if("first").alias("n_new"), F.count_if(~F.col("first")).alias("n_replaced")
    )
    pieces = store.ledger.history().groupBy(F.col("version").alias("batch")).agg(F.count("*").alias("n_pieces"))
    so_far = Window.partitionBy(F.lit(0)).orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    return pieces.join(counts, "batch", "left").select(
        "batch", F.sum(F.coalesce("n_new", F.lit(0))).over(so_far).alias("n_readings"),
        F.coalesce("n_replaced", F.lit(0)).alias("n_replaced"), "n_pieces",
    )
