"""Order-dependent features of long per-entity series, without hot partitions.

Several steps look at a series in time order: the stuck-meter test compares a
reading with the previous one, positions number readings, gap reports look at
consecutive observations. The direct window, ``partitionBy(entity)``, puts a
whole entity's history in one task, and one generator or station can hold a
large share of all rows.

:func:`sequence_context` partitions instead by entity *and* a time bucket
(a calendar month by default), so every task holds at most one entity-month.
It then stitches bucket edges with a small per-bucket summary: the last value
of the previous non-empty bucket and the running row count before each bucket.
The summary has one row per entity-month, and only it is windowed by entity.
The result is exactly the whole-series window result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sinks.workspace import written

BUCKET = "_bucket"


def month_bucket(order_col: str) -> Column:
    return F.date_trunc("month", F.col(order_col))


def sequence_context(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    lag_cols: Sequence[str] = (),
    running_sum_cols: Sequence[str] = (),
    bucket: Column | None = None,
    position_col: str = "position",
    prev_prefix: str = "prev_",
) -> DataFrame:
    """Add, for each row of ``df``:

    - ``position_col``: 1-based position in ``order_col`` order within ``keys``;
    - ``prev_<c>`` for each ``c`` in ``lag_cols``: the previous row's value
      (NULL for the first row, as with ``lag``);
    - ``cum_<c>`` for each ``c`` in ``running_sum_cols``: running sum of ``c``
      up to and including the row.

    ``(keys, order_col)`` must be unique, as after de-duplication; ties would
    make "previous" ambiguous.
    """
    keys = list(keys)
    bucket = month_bucket(order_col) if bucket is None else bucket
    data = df.withColumn(BUCKET, bucket)

    local_w = Window.partitionBy(*keys, BUCKET).orderBy(order_col)
    running_w = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_cols = [F.row_number().over(local_w).alias("_rn_local")]
    local_cols += [F.lag(c).over(local_w).alias(f"_lag_{c}") for c in lag_cols]
    local_cols += [F.sum(c).over(running_w).alias(f"_cum_{c}") for c in running_sum_cols]
    local = data.select("*", *local_cols)

    # One row per entity and bucket: its size, its last values and its sums.
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.max_by(F.col(c), F.col(order_col)).alias(f"_last_{c}") for c in lag_cols]
    aggs += [F.sum(c).alias(f"_sum_{c}") for c in running_sum_cols]
    summary = data.groupBy(*keys, BUCKET).agg(*aggs)

    bucket_w = Window.partitionBy(*keys).orderBy(BUCKET)
    before_w = bucket_w.rowsBetween(Window.unboundedPreceding, -1)
    edges = summary.select(
        *keys,
        BUCKET,
        F.coalesce(F.sum("_n").over(before_w), F.lit(0)).alias("_offset"),
        *[F.lag(f"_last_{c}").over(bucket_w).alias(f"_edge_{c}") for c in lag_cols],
        *[
            F.coalesce(F.sum(f"_sum_{c}").over(before_w), F.lit(0)).alias(f"_base_{c}")
            for c in running_sum_cols
        ],
    )

    joined = local.join(edges, on=[*keys, BUCKET], how="inner")
    first_local = F.col("_rn_local") == 1
    out = [F.col(c) for c in df.columns]
    out.append((F.col("_offset") + F.col("_rn_local")).cast("long").alias(position_col))
    out += [
        F.when(first_local, F.col(f"_edge_{c}")).otherwise(F.col(f"_lag_{c}")).alias(prev_prefix + c)
        for c in lag_cols
    ]
    out += [(F.col(f"_base_{c}") + F.col(f"_cum_{c}")).alias(f"cum_{c}") for c in running_sum_cols]
    return joined.select(*out)


def equal_runs(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str) -> DataFrame:
    """Maximal runs of two or more neighbouring rows with equal, non-NULL ``value_col``.

    Returns the keys, run_start, run_end, n_rows and the value. Runs are first found within
    each entity-month. Only the first and last run of a month can go on in another; these
    few, two for each month, are then joined up along the entity's months.
    """
    keys, value = list(keys), F.col(value_col)
    in_month = Window.partitionBy(*keys, BUCKET)
    in_order = in_month.orderBy(order_col)
    changes = F.coalesce(value != F.lag(value).over(in_order), F.lit(True)).cast("int")
    pieces = (
        df.withColumn(BUCKET, month_bucket(order_col))
        .withColumn("_changes", changes)
        .withColumn("_run", F.sum("_changes").over(in_order))
        .groupBy(*keys, BUCKET, "_run")
        .agg(
            F.min(order_col).alias("run_start"),
            F.max(order_col).alias("run_end"),
            F.count("*").alias("n_rows"),
            F.first(value).alias(value_col),
        )
        .withColumn("_first", F.col("_run") == 1)
        .withColumn("_edge", F.col("_first") | (F.col("_run") == F.max("_run").over(in_month)))
        .where("_edge or n_rows > 1")
    )
    # Inner runs stand alone; edge runs of an entity follow each other in time.
    along = Window.partitionBy(*keys, F.when(~F.col("_edge"), F.col("run_start"))).orderBy("run_start")
    goes_on = F.col("_first") & F.coalesce(value == F.lag(value).over(along), F.lit(False))
    return (
        pieces.where(value.isNotNull() | F.col("_edge"))
        .withColumn("_starts", (~goes_on).cast("int"))
        .withColumn("_joined", F.sum("_starts").over(along))
        .where(value.isNotNull())
        .groupBy(*keys, F.when(~F.col("_edge"), F.col("run_start")).alias("_inner"), "_joined")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("n_rows").alias("n_rows"),
            F.first(value).alias(value_col),
        )
        .where("n_rows > 1")
        .drop("_inner", "_joined")
    )


def ranked(df: DataFrame, order_col: str, rank_col: str) -> DataFrame:
    """``df`` with ``rank_col``: 1 + the rows whose ``order_col`` sorts strictly before, NULLs last.

    Distinct values are dealt into sorted ranges. The rows in the ranges before and those
    before within the range add up to the rank, so no task sees all values.
    """
    values = df.groupBy(order_col).agg(F.count("*").alias("_n"))
    dealt = values.repartitionByRange(F.col(order_col).asc_nulls_last()).withColumn("_range", F.spark_partition_id())
    dealt = written(dealt, "ranges")  # the ranges must stay as they were first cut
    earlier = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = dealt.groupBy("_range").agg(F.sum("_n").alias("_n"))
    before = sizes.select("_range", earlier(Window.partitionBy(F.lit(0)).orderBy("_range")).alias("_before"))
    within = earlier(Window.partitionBy("_range").orderBy(F.col(order_col).asc_nulls_last()))
    places = dealt.withColumn("_within", within).join(before, "_range").select(
        F.col(order_col).alias("_value"), (F.col("_before") + F.col("_within") + 1).cast("long").alias(rank_col)
    )
    return df.join(places, F.col(order_col).eqNullSafe(F.col("_value"))).drop("_value")
