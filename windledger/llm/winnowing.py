"""Document fingerprints by winnowing.

Every run of a few words has a hash. Of each window of neighbouring hashes the
smallest is kept, the rightmost of equal ones, with its position. Two texts that
share a passage of at least window + run - 1 words are then sure to share a kept
hash, and the positions tell where.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table

RUN_WORDS = 5
WINDOW = 4
# Documents whose successors are found in one task.
ROWS_IN_RANGE = 5_000
# A kept hash and its position share a bigint: 40 bits and 24 bits.
_POSITION_BITS = 24
_POSITIONS = (1 << _POSITION_BITS) - 1


def with_fingerprint(
    documents: DataFrame, text: str, name: str, run_words: int = RUN_WORDS, window: int = WINDOW
) -> DataFrame:
    """``documents`` with the fingerprint of the column ``text`` as ``name``.

    A fingerprint is an array of bigints in the order of the text, each holding a
    40-bit hash above the complement of a 24-bit word position (positions start
    again after 16.7 million words). Words are lower-cased and end at ASCII white
    space. Fewer words than a run form one together; null and empty texts have an
    empty fingerprint. Equal texts have equal fingerprints.
    """
    words, runs = f"_{name}_words", f"_{name}_runs"
    split = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    word = lambda i: F.get(words, i)
    starts = F.slice(words, 1, F.greatest(F.size(words) - run_words + 1, F.least(F.size(words), F.lit(1))))
    hashed = F.transform(
        starts,
        lambda first, i: F.xxhash64(first, *(word(i + k) for k in range(1, run_words)))
        .bitwiseAND(F.lit(~_POSITIONS))
        .bitwiseOR(F.lit(_POSITIONS) - i.bitwiseAND(F.lit(_POSITIONS))),
    )
    windows = F.slice(runs, 1, F.greatest(F.size(runs) - window + 1, F.least(F.size(runs), F.lit(1))))
    kept = F.array_distinct(F.transform(windows, lambda _, i: F.array_min(F.slice(runs, i + 1, F.lit(window)))))
    return (
        documents.withColumn(words, split).withColumn(runs, hashed).withColumn(name, kept).drop(words, runs)
    )


def hashes(fingerprint: str | Column) -> Column:
    """The kept hashes without their positions."""
    return F.transform(fingerprint, lambda kept: F.shiftright(kept, _POSITION_BITS))


def likeness(one: Column, other: Column) -> Column:
    """Share of distinct hashes that two fingerprints have in common, 1 for two empty ones."""
    either = F.size(F.array_union(one, other))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / either)


def readable(fingerprint: str | Column) -> Column:
    """A fingerprint as text: ``hash@position`` in hexadecimal and decimal, comma-joined."""
    return F.array_join(
        F.transform(fingerprint, lambda kept: F.concat_ws(
            "@",
            F.lower(F.hex(F.shiftrightunsigned(kept, _POSITION_BITS))),
            F.lit(_POSITIONS) - kept.bitwiseAND(F.lit(_POSITIONS)),
        )),
        ",",
    )


def with_next(documents: DataFrame, derived: str, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each of ``documents`` (doc_id, text) with its successor's text and ``derived`` column.

    The next document is the one with the next smaller doc_id, and the first
    follows the last. Equal ids follow each other by a hash of their text; a null doc_id
    comes last. ``derive`` adds the derived column, once for each row. The columns of
    the next document begin with ``next_``. No documents give no rows.

    Ranges of ids are sorted apart from each other. The first row of each range is
    lent to the end of the one before, so that every row finds its successor.
    """
    carried = ["text", derived]
    rows = documents.count()
    if not rows:
        return derive(documents).select("doc_id", *carried, *(F.col(c).alias(f"next_{c}") for c in carried))
    ranges = max(2, -(-rows // ROWS_IN_RANGE))
    keyed = documents.select(
        "doc_id", "text",
        F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)).alias("_id"),
        F.struct(F.coalesce(-F.col("doc_id").cast("decimal(20,0)"), F.lit(1e19).cast("decimal(20,0)")).alias("id"), F.xxhash64("text").alias("tie")).alias("_order"),
    )
    cut = QuantileDiscretizer(numBuckets=ranges, inputCol="_id", outputCol="_range", relativeError=0.1 / ranges)
    cuts = cut.fit(keyed.select("_id"))
    ranged = cuts.transform(keyed).drop("_id")
    firsts = ranged.groupBy("_range").agg(F.min_by(F.struct("doc_id", "text"), "_order").alias("row"))
    by_range = Window.orderBy(F.desc("_range"))
    before = firsts.select("_range").select(
        F.col("_range").alias("_own"),
        F.coalesce(F.lag("_range").over(by_range), F.min("_range").over(Window.partitionBy())).alias("_range"),
    )
    lent = firsts.withColumnRenamed("_range", "_own").join(before, "_own").select(
        "row.*", "_range", F.lit(True).alias("_lent")
    )
    follows = Window.partitionBy("_range").orderBy("_lent", "_order")
    return (
        derive(ranged.withColumn("_lent", F.lit(False)).unionByName(lent, allowMissingColumns=True))
        .select("*", *(F.lead(c).over(follows).alias(f"next_{c}") for c in carried))
        .where("not _lent")
        .drop("_range", "_order", "_lent")
    )


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy ends in the beginning of the next document instead of its own
    second half. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next, the likeness of the document's
    fingerprint to that of its edited copy and of the next document. Null texts count
    as empty; no documents give no rows.
    """
    documents = read_table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(documents, "print", lambda rows: with_fingerprint(rows, "text", "print"))
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    printed = with_fingerprint(paired.withColumn("edited", edited), "edited", "edited_print")
    return printed.select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        readable("print").alias("fingerprint"),
        readable("edited_print").alias("edited_fingerprint"),
        likeness(hashes("print"), hashes("edited_print")).alias("near_edited"),
        likeness(hashes("print"), hashes("next_print")).alias("near_next"),
    )
