"""Names that are nearly alike, found without comparing every pair.

Two names are as similar as the share of their distinct pairs of adjacent characters that
they have in common. If that share is to reach a bound, the names' sizes cannot lie far
apart, and among the rarest few pairs of one name there must be one of the rarest few of
the other. Only names that meet in such a pair are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import trim_unicode


def _with_pairs(names: DataFrame) -> DataFrame:
    """Distinct ``name`` and its distinct ``pairs``, without outer white space and in lower case."""
    plain = F.lower(trim_unicode("name"))
    pairs = F.transform(F.sequence(F.lit(1), F.length(plain) - 1), lambda i: F.substring(plain, i, F.lit(2)))
    return names.where("name is not null").distinct().where(F.length(plain) > 1).select("name", F.array_distinct(pairs).alias("pairs"))


def similar_names(names: DataFrame, others: DataFrame, at_least: float = 0.5) -> DataFrame:
    """name, other and similarity for each of ``names`` and ``others`` (name) that are alike.

    All with a similarity of ``at_least`` (above 0) are found. A name of fewer than two
    characters is like no other.
    """
    names, others = _with_pairs(names), _with_pairs(others)
    uses = others.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))

    def rarest(rows: DataFrame) -> DataFrame:
        # With n pairs, a partner misses at most n - at_least * n of them.
        each = rows.select("name", F.size("pairs").alias("size"), F.explode("pairs").alias("pair")).join(uses, "pair", "left")
        by_use = Window.partitionBy("name").orderBy(F.coalesce("n", F.lit(0)), "pair")
        enough = F.col("size") - F.ceil(F.col("size") * at_least - 1e-9) + 1
        return each.withColumn("place", F.row_number().over(by_use)).where(F.col("place") <= enough).select("pair", "name", "size")

    one, two = rarest(names), rarest(others).toDF("pair", "other", "other_size")
    near = F.least("size", "other_size") >= F.greatest("size", "other_size") * at_least - 1e-9
    met = one.join(two, "pair").where(near).select("name", "other").distinct()
    shared = F.size(F.array_intersect("pairs", "other_pairs"))
    return (
        met.join(names, "name")
        .join(others.toDF("other", "other_pairs"), "other")
        .select("name", "other", (shared / F.size(F.array_union("pairs", "other_pairs"))).alias("similarity"))
        .where(F.col("similarity") >= at_least)
    )
