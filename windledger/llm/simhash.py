"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Two fingerprints that differ in at most ``d`` bits meet in the middle: some
value lies within half of ``d`` of both. So every fingerprint emits all values
in the ball of half the radius, the values are shuffled, and fingerprints that
arrive at the same value are linked. Work grows with the number of distinct
fingerprints, never with the number of pairs.

An odd ``d`` splits into a smaller and a larger half. Two fingerprints at an odd
distance differ in the parity of their set bits, so it is enough that those of
even parity emit the larger ball. That ball is big (2,081 values for ``d`` = 3),
so a first pass over much smaller balls finds the fingerprints that can have a
partner at all, and only those emit the full ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import connected_components
from .tables import read_table, saved

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LOWER_CASE = bytes.maketrans(_UPPER, _UPPER.lower())
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a whole text, as a signed integer.

    A-Z are lower-cased and words end at ASCII white space. Each shingle votes
    with the bits of its XXH64 (seed 42); a bit is set if over half the shingles
    set it. Fewer words than a shingle form one together; none give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER_CASE).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    votes = np.zeros(64, np.int64)
    for start in range(0, count, _SHINGLES_AT_ONCE):
        part = words[start : min(start + _SHINGLES_AT_ONCE, count) + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.int64)[0])


def simhash(text: str | Column = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each whole text, as bigint."""

    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint_text(x, shingle_words) for x in batch], dtype="int64")

    return fingerprint(text)


def _ball(bits: list[int], radius: int) -> list[int]:
    """Every mask that flips at most ``radius`` of ``bits``."""
    return [
        sum(1 << b for b in flipped) for n in range(radius + 1) for flipped in combinations(bits, n)
    ]


def _long(value: int) -> str:
    """``value`` as the SQL literal of the bigint with the same bits."""
    return f"{value - (1 << 64) if value >> 63 else value}BD"


def _longs(values: list[int]) -> Column:
    return F.expr(f"cast(array({', '.join(map(_long, values))}) as array<bigint>)")


def _with_possible_partner(prints: DataFrame, max_distance: int) -> DataFrame:
    """The fingerprints that may have another within ``max_distance``; none that has is missed.

    For an odd distance the bits form three bands, and each is left out in turn:
    of up to ``max_distance`` differing bits one view drops at least one, and
    balls of the smaller half meet in what remains.
    """
    bands = [range(0, 22), range(22, 43), range(43, 64)] if max_distance % 2 else [range(0)]
    kept, flips = [], []
    for left_out in bands:
        bits = [b for b in range(64) if b not in left_out]
        ball = _ball(bits, max_distance // 2)
        kept += [sum(1 << b for b in bits)] * len(ball)
        flips += ball
    met = Window.partitionBy("value")
    return (
        prints.select("fingerprint", F.explode(F.arrays_zip(_longs(kept), _longs(flips))).alias("view"))
        .select(
            "fingerprint",
            F.col("fingerprint").bitwiseAND(F.col("view")["0"]).bitwiseXOR(F.col("view")["1"]).alias("value"),
        )
        .withColumn("least", F.min("fingerprint").over(met))
        .withColumn("most", F.max("fingerprint").over(met))
        .where("least <> most")
        .select("fingerprint")
        .distinct()
    )


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within ``max_distance`` bits.

    Every link holds by itself. Not every close pair gets its own link, but the
    links connect exactly what all close pairs would connect: at each value the
    arrivals are linked to one that lies within the smaller half, which is
    close enough to all of them.
    """
    smaller, larger = max_distance // 2, max_distance - max_distance // 2
    bits = list(range(64))
    even = F.bit_count("fingerprint") % 2 == 0
    flips = F.when(even, _longs(_ball(bits, larger))).otherwise(_longs(_ball(bits, smaller)))
    emitted = (
        _with_possible_partner(prints, max_distance)
        .select("fingerprint", F.explode(flips).alias("flip"))
        .select(
            "fingerprint",
            F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"),
            (F.bit_count("flip") <= smaller).alias("central"),
        )
    )
    centre = F.min(F.when(F.col("central"), F.col("fingerprint"))).over(Window.partitionBy("value"))
    return (
        emitted.withColumn("b", centre)
        .select(F.col("fingerprint").alias("a"), "b")
        .where("a <> b")
        .distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The group of each of ``documents`` (doc_id, text).

    Returns doc_id, fingerprint (bigint) and component_id, the smallest doc_id
    reachable over fingerprints within ``max_distance`` bits. Repeated rows stay
    repeated; a null doc_id belongs to a group but never names one that has
    another id. Null texts count as empty; all empty texts are one group.
    """
    found = saved(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint")), "simhash"
    )
    return _with_group(found, max_distance).select("doc_id", "fingerprint", "component_id")


def _with_group(found: DataFrame, max_distance: int) -> DataFrame:
    """``found`` (doc_id, fingerprint and others) with component_id and group, which no two groups share."""
    prints = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(near_links(prints, max_distance))
    linked = members.join(prints, members["node"] == prints["fingerprint"]).select(
        "fingerprint", "component", "first_id"
    )
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("group_id"))
    grouped = linked.join(smallest, "component").select("fingerprint", "component", "group_id")
    named = prints.join(grouped, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("group_id", "first_id").alias("component_id"),
        F.coalesce("component", "fingerprint").alias("group"),
    )
    return found.join(named, "fingerprint")


def group_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint as 16 hex digits and its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, a null id only if there is no other.

    Of several texts with that id in the group, a hash chooses one, so that reruns agree.
    """
    text_hash = F.xxhash64("text")
    found = saved(documents.select("doc_id", text_hash.alias("_hash"), simhash("text").alias("fingerprint")), "simhash")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), "_hash"))
    kept = _with_group(found, MAX_DISTANCE).groupBy("group").agg(least.alias("least")).select("least.id", "least._hash")
    # Within one column the documents' own names cannot clash with those used here.
    rows = documents.select(
        F.col("doc_id").alias("id"), text_hash.alias("_hash"), F.struct("*").alias("row"), F.xxhash64("*").alias("tie")
    )
    # Rows that repeat both the id and the text are all found by the join; one of them stays.
    return (
        rows.join(kept, rows["id"].eqNullSafe(kept["id"]) & (rows["_hash"] == kept["_hash"]), "left_semi")
        .groupBy("id", "_hash")
        .agg(F.min_by("row", "tie").alias("row"))
        .select("row.*")
    )
