"""The trie of conversations that begin alike, with totals of every subtree.

A node is a distinct beginning of conversations, named by its smallest conversation and
its depth. Totals of subtrees are summed in bands of ``HEIGHT`` levels: a node adds its
amounts to its ancestors down from the top of its band, at most ``HEIGHT`` of them. The
tops of all bands form a smaller trie, whose totals are found in the same way and are
then added to the ancestors in the band before. So the number of rounds grows with the
logarithm of the longest conversation, and no conversation or node is ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.sequence import sequence_context
from .tables import saved

HEIGHT = 16
# Turns and conversation ids that are put in order at once.
_TURNS = 1024
_IDS = 4096
NODE = ["conv_id", "depth"]


def numbered(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation, and what identifies its content.

    ``turns`` has conv_id, turn, role and text. They are ordered by turn, null first, and
    equal turns by role and text. A null role or text counts as empty; rows with a null
    conv_id are left out. Returns conv_id, depth (from 1), one and two (hashes of role and
    text together) and words, the words of the text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id",
        F.struct("turn", role, text).alias("order"),
        F.coalesce(F.floor(F.col("turn") / _TURNS), F.lit(-(1 << 60))).alias("range"),
        F.xxhash64(role, text).alias("one"),
        F.xxhash64(F.lit(1), text, role).alias("two"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    placed = sequence_context(rows, ["conv_id"], "order", bucket=F.col("range"), position_col="depth")
    return placed.select("conv_id", "depth", "one", "two", "words")


def _beginnings(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """conv_id, depth, one, two and words of every beginning of every conversation, the empty
    one included. Equal beginnings have equal hashes: those of their turns and places combined."""
    at = lambda hash: F.xxhash64(hash, "depth").alias(hash)
    steps = turns.select("conv_id", "depth", at("one"), at("two"), "words", F.floor(F.col("depth") / _TURNS).alias("range"))
    so_far = Window.partitionBy("conv_id", "range").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = steps.groupBy("conv_id", "range").agg(F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
    before = ranges.select(
        "conv_id", "range", F.bit_xor("one").over(earlier).alias("before_one"), F.bit_xor("two").over(earlier).alias("before_two")
    ).where("before_one is not null")
    whole = lambda hash: F.col(hash).bitwiseXOR(F.coalesce(f"before_{hash}", F.lit(0))).alias(hash)
    within = steps.withColumns({hash: F.bit_xor(hash).over(so_far) for hash in ("one", "two")})
    begun = within.join(before, ["conv_id", "range"], "left").select("conv_id", "depth", whole("one"), whole("two"), "words")
    nothing = F.lit(0).cast("long")
    return begun.union(conversations.select("conv_id", nothing, nothing, nothing, nothing))


def _below(depth: str) -> Column:
    """The band whose top a node hangs from; a band's own top hangs from the band before."""
    return F.floor(F.greatest(F.col(depth) - 1, F.lit(0)) / HEIGHT)


def _with_ancestors(passed: DataFrame) -> DataFrame:
    """conv_id, depth and above, the ancestors' conv_ids from the top of the band on, of each node.

    ``passed`` has conv_id, depth and node, the conv_id that names the node there.
    """
    bands = F.array_distinct(F.array(F.floor(F.col("depth") / HEIGHT), _below("depth")))
    higher = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    return (
        passed.withColumn("band", F.explode(bands))
        .withColumn("above", F.collect_list("node").over(higher))
        .where((F.col("conv_id") == F.col("node")) & (F.col("band") == _below("depth")))
        .select(*NODE, "above")
    )


def _added_above(nodes: DataFrame, amounts: list[str]) -> DataFrame:
    """The amounts of ``nodes``, once for each ancestor in ``above``."""
    return nodes.select(
        F.posexplode("above").alias("place", "ancestor"), "depth", F.size("above").alias("levels"), *amounts
    ).select(F.col("ancestor").alias("conv_id"), (F.col("depth") - F.col("levels") + F.col("place")).alias("depth"), *amounts)


def subtree_totals(passed: DataFrame, own: DataFrame, amounts: list[str], deepest: int) -> DataFrame:
    """The sums of ``amounts`` over each node's subtree, itself included.

    ``passed`` has conv_id, depth and node for every beginning, ``own`` conv_id, depth and
    the amounts of every node; ``deepest`` is the greatest depth.
    """
    total = lambda rows: rows.groupBy(*NODE).agg(*(F.sum(a).alias(a) for a in amounts))
    nodes = saved(_with_ancestors(passed).join(own, NODE), "trie-nodes")
    is_top = F.col("depth") % HEIGHT == 0
    within = saved(
        total(own.select(*NODE, *amounts).union(_added_above(nodes.where(~is_top), amounts))), "trie-bands"
    )
    if deepest < HEIGHT:
        return within
    band = (F.col("depth") / HEIGHT).cast("long")
    tops = subtree_totals(
        passed.where(is_top).withColumn("depth", band), within.where(is_top).withColumn("depth", band), amounts, deepest // HEIGHT
    ).withColumn("depth", F.col("depth") * HEIGHT)
    entering = nodes.where(is_top).select(*NODE, "above").join(tops, NODE)
    return total(within.union(_added_above(entering, amounts)))


def _digested(ends: DataFrame) -> DataFrame:
    """ends_sha256 of each node of ``ends`` (node, depth, conv_id): the digest of its conversations
    in order, comma-joined. The ids come in runs, which stream through the digest."""
    runs = (
        ends.groupBy("node", "depth", F.floor(F.col("conv_id") / _IDS).alias("run"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        .select("node", "depth", "run", "ids")
        .repartition("node", "depth")
        .sortWithinPartitions("node", "depth", "run")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = []
        for (node, depth), own in groupby(rows, lambda row: row[:2]):
            joined = sha256()
            for place, (*_, ids) in enumerate(own):
                joined.update((("," if place else "") + ids).encode())
            found.append({"conv_id": node, "depth": depth, "ends_sha256": joined.hexdigest()})
            if len(found) == _IDS:
                yield pa.RecordBatch.from_pylist(found)
                found = []
        if found:
            yield pa.RecordBatch.from_pylist(found)

    return runs.mapInArrow(digest, "conv_id bigint, depth bigint, ends_sha256 string")


def prefix_trie(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Every node of the trie of ``turns``, as ``numbered`` gives them.

    ``conversations`` lists every conv_id once, those without turns too. Columns:
    conv_id and depth, which name the node; parent_conv_id (null for the root); n_convs, the
    conversations that begin so; n_children; n_leaves, the childless nodes of the subtree;
    saved_tokens, the words of the subtree's turns that need no second reading if shared
    beginnings are read once; and ends_sha256, the digest of the conversations that end here.
    Without any conversation there is no node.
    """
    begun = saved(_beginnings(conversations, turns), "trie-beginnings")
    hashes = ["depth", "one", "two"]
    shared = begun.groupBy(*hashes).agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("words").alias("words")
    )
    passed = saved(begun.select("conv_id", *hashes).join(shared, hashes).drop("one", "two"), "trie-paths")
    deepest = passed.agg(F.max("depth")).first()[0] or 0

    named = passed.where("conv_id = node").select(*NODE, "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    # Only a node's own conversation is followed up; the one above it may have a smaller one.
    step = passed.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    nodes = saved(named.join(step, NODE, "left"), "trie-named")
    children = nodes.where("depth > 0").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")
    ).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = nodes.select(*NODE, (F.col("n_children") == 0).cast("long").alias("n_leaves"), "saved_tokens")
    totals = subtree_totals(passed.select(*NODE, "node"), own, ["n_leaves", "saved_tokens"], deepest)
    ends = passed.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("conv_id", "last.*")
    return (
        nodes.drop("saved_tokens").join(totals, NODE).join(_digested(ends), NODE, "left")
        .select(
            *NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
