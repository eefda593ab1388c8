"""Mixing sources to target weights that change over the course of training.

Each source has a schedule of weights over training time. Its integral is the
source's share of all words; inverting the cumulated demand gives the moment at
which training has used up any given word of the source, and so the position of
each document. A source asked for more than it has repeats, three times at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table

MOST_REPEATS = 3
# Weights at equally spaced moments of training, dealt to the sources in turn.
# They integrate to 5, 2 and 1; the second fades out and the third grows.
SCHEDULES = ((5.0, 5.0), (3.0, 2.0, 1.0), (0.5, 1.0, 1.5))
# Documents summed up in one task, so that no source's order needs a single one.
ROWS_IN_BUCKET = 20_000


def count_words(text: str | Column = "text") -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _integral(schedule: Column) -> Column:
    """Average of a piecewise linear schedule of one or more weights."""
    inner = F.aggregate(schedule, F.lit(0.0), lambda total, w: total + w)
    ends = (F.element_at(schedule, 1) + F.element_at(schedule, -1)) / 2
    return F.when(F.size(schedule) == 1, F.element_at(schedule, 1)).otherwise((inner - ends) / (F.size(schedule) - 1))


def _moment(schedule: Column, share: Column) -> Column:
    """When, from 0 to 1, a source has used up ``share`` of what its schedule takes in all."""
    pieces = F.size(schedule) - 1
    wanted = share * _integral(schedule) * pieces
    # Walk the pieces, keeping the area still wanted and the moment reached in the last.
    start = F.struct(wanted.alias("left"), F.lit(0.0).alias("moment"))

    def walk(state: Column, i: Column) -> Column:
        a, b = F.element_at(schedule, i), F.element_at(schedule, i + 1)
        area, left = (a + b) / 2, state["left"]
        root = F.sqrt(F.greatest(a * a + 2 * (b - a) * left, F.lit(0.0)))
        inside = F.least(2 * left / (a + root), F.lit(1.0))
        return F.struct(
            (left - area).alias("left"),
            F.when(left > 0, i - 1 + F.coalesce(inside, F.lit(1.0))).otherwise(state["moment"]).alias("moment"),
        )

    walked = F.aggregate(F.sequence(F.lit(1), pieces), start, walk)["moment"] / pieces
    return F.when(pieces == 0, share).otherwise(walked)


def source_targets(sizes: DataFrame, schedules: tuple[tuple[float, ...], ...] = SCHEDULES) -> DataFrame:
    """Words to take from each source of ``sizes`` (source, source_size), one row per source.

    Schedules go round the sources in the order of their names' code points, null
    last. All words together are shared by weight; what a source cannot give even
    ``MOST_REPEATS`` times over is shared out again among the others.
    """
    dealt = F.array(*(F.array(*map(F.lit, weights)) for weights in schedules))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = (
        sizes.withColumn("schedule", F.element_at(dealt, ((F.row_number().over(by_name) - 1) % len(schedules) + 1).cast("int")))
        .withColumn("weight", _integral(F.col("schedule")))
        .withColumn("most", (MOST_REPEATS * F.col("source_size")).cast("double"))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    # Sources fill up in the order of full_at. With those before it full, each
    # source tells how much a unit of weight gets. The first that this does not
    # fill tells the truth, and those after it tell less.
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    per_weight = (F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        weighed.withColumn("per_weight", per_weight)
        .withColumn("level", F.max(F.when(F.col("per_weight") <= F.col("full_at"), F.col("per_weight"))).over(whole))
        .select(
            "source", "source_size", "schedule",
            F.least("most", F.col("weight") * F.coalesce("level", F.lit(0.0))).alias("target"),
        )
    )


def mix_sources(documents: DataFrame, schedules: tuple[tuple[float, ...], ...] = SCHEDULES) -> DataFrame:
    """``documents`` (doc_id, text, source) with what the mix takes of each, in training order.

    The rows are range-partitioned and sorted by the moment training first reads them;
    documents that the mix does not take come last. For the columns see :func:`_taken`.
    """
    first = F.try_element_at("positions", F.lit(1)).asc_nulls_last()
    return _taken(documents, schedules).repartitionByRange(first, "doc_id").sortWithinPartitions(first, "doc_id")


def _taken(documents: DataFrame, schedules: tuple[tuple[float, ...], ...]) -> DataFrame:
    """What the mix takes of each of ``documents``, in no order.

    Adds, in place of columns of the same names, size (words), source_size,
    target (words to take from the source), taken (size times the number of
    repeats) and positions, the moment from 0 to 1 of each repeat in training. A
    source is read in an order set by a hash, over and over, until its target is
    reached; a document is taken if its middle word is. Documents without words
    take no room and appear as often as their neighbours. Reruns agree.
    """
    buckets = -(-documents.count() // ROWS_IN_BUCKET) or 1
    sized = documents.drop("size", "source_size", "target", "taken", "positions").select(
        "*", count_words().alias("size"), F.xxhash64("doc_id", "text").alias("_order")
    ).withColumn("_bucket", F.floor((F.col("_order") / 2.0**64 + 0.5) * buckets))
    sums = sized.groupBy("source", "_bucket").agg(F.sum("size").alias("size"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("size").alias("source_size")), schedules)
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("source", "_bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_offset"))
    plan = offsets.join(targets, offsets["source"].eqNullSafe(targets["source"])).drop(targets["source"]).select(
        F.col("source").alias("_source"), F.col("_bucket").alias("_in"), "_offset", "source_size", "schedule", "target"
    )

    within = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("_offset") + F.coalesce(F.col("_before"), F.lit(0)) + F.col("size") / 2
    reached = lambda i: i * F.col("source_size") + F.col("_middle")
    return (
        sized.withColumn("_before", F.sum("size").over(within))
        .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_in")))
        .withColumn("_middle", middle)
        .withColumn("positions", F.transform(
            F.filter(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda i: reached(i) <= F.col("target")),
            lambda i: _moment(F.col("schedule"), F.coalesce(F.try_divide(reached(i), F.col("target")), F.lit(0.0))),
        ))
        .withColumn("taken", F.col("size") * F.size("positions"))
        .drop("_order", "_bucket", "_before", "_source", "_in", "_offset", "_middle", "schedule")
    )


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of all documents takes of each: doc_id, size, source_size, target, taken and positions."""
    return mix_sources(read_table(spark, base_dir, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken", "positions"
    )


def in_training_order(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The documents as the mix takes them, repeats as rows of their own, sorted by their position in training.

    Written as they are, the rows keep this order in the names of the files and within
    each file. They also hold it as ``position``, from 0 to 1, unless the documents have a
    column of that name themselves.
    """
    # Within one column the documents' own names cannot clash with those of the mix.
    rows = documents.select("doc_id", "text", "source", F.struct("*").alias("row"))
    # A source without any word has no target; its documents are taken once.
    times = F.when(F.col("source_size") > 0, F.col("positions")).otherwise(F.slice("positions", 1, 1))
    placed = _taken(rows, SCHEDULES).select("doc_id", "row", F.explode(times).alias("position"))
    own = "position" in map(str.lower, documents.columns)
    return placed.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id").select(
        "row.*", *([] if own else ["position"])
    )
