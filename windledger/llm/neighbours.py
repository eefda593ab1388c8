"""Approximate nearest neighbours by counting collisions of projections.

A block of vectors is indexed by many single projections, each kept as a sorted
array. Around a query's own projection a window opens in every array, and all
windows widen together round by round (virtual rehashing). A vector that lies in
enough windows is verified with its exact cosine. A query ends once the windows
are as wide as the distance of its last neighbour found: nearer vectors would
have collided often enough by then, except for a small share set below.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table, saved

NEIGHBOURS = 5
PROJECTIONS = 64
# Half the width of a window, in units of the distance searched.
HALF_WIDTH = 1.0
# A vector at exactly the distance searched collides in each window with the
# normal probability of one half width, and passes the threshold unless its
# count falls this many standard deviations short.
SLACK = 1.6
FIRST_DISTANCE = 0.1
TIE_MARGIN = 1.1
WIDENING = 1.5
VECTORS_IN_BLOCK = 16_384
QUERIES_IN_BLOCK = 16_384


@lru_cache(maxsize=4)
def _projections(size: int, count: int) -> np.ndarray:
    """``count`` directions in sets of orthogonal ones, scaled so that a projected
    difference varies as much as the difference is long."""
    random = np.random.default_rng(42)
    sets = [np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(-(-count // size))]
    return np.concatenate(sets)[:count].T * np.sqrt(size)


class CollisionIndex:
    """Sorted projections of unit vectors, one array for each direction."""

    def __init__(self, vectors: np.ndarray, projections: int = PROJECTIONS):
        self.vectors = vectors
        self.directions = _projections(vectors.shape[1], projections)
        projected = (vectors @ self.directions).T
        self.order = projected.argsort(axis=1, kind="stable")
        self.sorted = np.take_along_axis(projected, self.order, axis=1)
        chance = 0.6827  # of a normal value within one standard deviation
        mean, spread = chance * projections, np.sqrt(chance * (1 - chance) * projections)
        self.threshold = int(mean - SLACK * spread)

    def _places(self, values: np.ndarray, side: str) -> np.ndarray:
        return np.array([a.searchsorted(value, side) for a, value in zip(self.sorted, values)])

    def search(self, query: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``wanted`` nearest found (all, if fewer)."""
        wanted = min(wanted, len(self.vectors))
        centre = query @ self.directions
        low = high = self._places(centre, "left")
        collisions = np.zeros(len(self.vectors), np.int64)
        cosine = np.full(len(self.vectors), -np.inf)
        distance = FIRST_DISTANCE
        while True:
            reach = HALF_WIDTH * distance
            new_low, new_high = self._places(centre - reach, "left"), self._places(centre + reach, "right")
            added = [o[a:b] for o, a, b in zip(self.order, new_low, low)]
            added += [o[a:b] for o, a, b in zip(self.order, high, new_high)]
            collisions += np.bincount(np.concatenate(added), minlength=len(collisions))
            low, high = new_low, new_high
            # Unit vectors are at most 2 apart, so windows this wide leave nothing out.
            passed = collisions >= (self.threshold if distance < 2 else 0)
            fresh = np.flatnonzero(passed & np.isneginf(cosine))
            cosine[fresh] = np.einsum("ij,j->i", self.vectors[fresh], query)
            found = np.flatnonzero(passed)
            if len(found) >= wanted:
                last = np.partition(cosine[found], -wanted)[-wanted]
                # A little wider, so that vectors just as near as the last one are hardly ever missed.
                needed = TIE_MARGIN * np.sqrt(max(0.0, 2 - 2 * last)) + 1e-9
                if distance >= min(needed, 2.0):
                    best = found[np.argsort(-cosine[found], kind="stable")[:wanted]]
                    return best, cosine[best]
                distance = min(distance * WIDENING, needed)
            else:
                distance = min(distance * WIDENING, 2.0)


def _search_block(vectors: pd.DataFrame, queries: pd.DataFrame, wanted: int) -> pd.DataFrame:
    columns = ["query_key", "vector_key", "score"]
    if vectors.empty or queries.empty:
        return pd.DataFrame({c: [] for c in columns})
    found = []
    for size, group in vectors.groupby(vectors["unit"].map(len)):
        asked = queries[queries["unit"].map(len) == size]
        group = group.sort_values("vec_id")  # of equally near vectors the first ones stay
        keys = group["vector_key"].to_numpy()
        index = CollisionIndex(np.stack(group["unit"].to_numpy()))
        for key, query in zip(asked["query_key"], asked["unit"]):
            at, cosine = index.search(query, wanted)
            found.append(pd.DataFrame({"query_key": key, "vector_key": keys[at], "score": cosine}))
    return pd.concat(found) if found else pd.DataFrame({c: [] for c in columns})


def nearest_neighbours(
    embeddings: DataFrame, is_query: str, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """The nearest other rows of ``embeddings`` (vec_id, embedding) for those that meet ``is_query``.

    Returns query_id, rank (from 1), vec_id and score, the cosine. Ties go to the
    smaller vec_id. Vectors that are null, empty, zero or hold null or non-finite
    components take no part, nor do rows with a null vec_id; exactly repeated rows
    count once. Vectors are compared with those of the same length.

    Equal vectors are searched as one and only then stand for all their rows. Each
    block of queries meets each block of vectors in a task of its own.
    """
    parts = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(parts, F.lit(0.0), lambda total, x: total + x * x))
    rows = (
        embeddings.select("vec_id", parts.alias("vector"), norm.alias("norm"))
        .where("vec_id is not null and norm > 0 and norm < double('Infinity')")
        .select("vec_id", F.transform("vector", lambda x: x / F.col("norm")).alias("unit"))
        .distinct()
        .withColumn("vector_key", F.xxhash64("unit"))
    )
    rows = saved(rows, "vectors")
    # A row further down its equals' order of ids can never be among the nearest.
    place = F.row_number().over(Window.partitionBy("vector_key").orderBy("vec_id"))
    equals = rows.select("vector_key", "vec_id").withColumn("place", place).where(F.col("place") <= neighbours + 1)
    distinct = rows.groupBy("vector_key").agg(F.first("unit").alias("unit"), F.min("vec_id").alias("vec_id"))
    asked = rows.where(is_query)
    queries = asked.groupBy("vector_key").agg(F.first("unit").alias("unit"))

    vector_blocks = -(-rows.count() // VECTORS_IN_BLOCK) or 1
    query_blocks = -(-asked.count() // QUERIES_IN_BLOCK) or 1
    block = lambda n, salt: F.pmod(F.xxhash64("vector_key", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = distinct.select(
        "vector_key", "vec_id", "unit", block(vector_blocks, 1).alias("vectors"),
        every(query_blocks).alias("queries"),
    )
    searches = queries.select(
        F.col("vector_key").alias("query_key"), "unit", block(query_blocks, 2).alias("queries"),
        every(vector_blocks).alias("vectors"),
    )
    wanted = neighbours + 1  # the query itself is found too
    found = (
        index.groupBy("vectors", "queries")
        .cogroup(searches.groupBy("vectors", "queries"))
        .applyInPandas(
            lambda vectors, queries: _search_block(vectors, queries, wanted),
            "query_key long, vector_key long, score double",
        )
    )
    nearest = found.withColumn("place", F.rank().over(Window.partitionBy("query_key").orderBy(F.desc("score"))))
    nearest = nearest.where(F.col("place") <= wanted).select("query_key", "vector_key", "score")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.select(F.col("vec_id").alias("query_id"), F.col("vector_key").alias("query_key"))
        .join(nearest, "query_key")
        .join(equals, "vector_key")
        .where("query_id <> vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors for every fiftieth embedding, by vec_id."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), "vec_id % 50 = 0")
