"""Nearest neighbours, source mixing and tool calls on small rows made up for the tests."""

import json

import numpy as np

from windledger.llm import mixing, neighbours, tables, tool_calls


def test_neighbours_against_all_pairs(spark):
    random = np.random.default_rng(7)
    vectors = random.normal(size=(600, 24))
    vectors[50:80] = vectors[0]  # ties
    rows = [(i, v.tolist(), 0.0) for i, v in enumerate(vectors)]
    rows += [(600, None, 0.0), (650, [0.0] * 24, 0.0), (700, [float("nan")] * 24, 0.0), rows[5]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double")
    found = {}
    for r in neighbours.nearest_neighbours(frame, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 600, 50))
    assert found[0] == [50, 51, 52, 53, 54] and found[50] == [0, 51, 52, 53, 54]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, ids in found.items():
        nearness = unit @ unit[query]
        nearness[query] = -2
        hits += len(set(ids) & set(np.lexsort((np.arange(600), -nearness.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(found)
    assert neighbours.nearest_neighbours(frame.limit(0), "true").count() == 0


def test_targets_fill_up_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, ((5.0,), (2.0,), (1.0,))).collect()}
    assert got["a"] == 30 and abs(got["b"] - 380) < 1e-6 and abs(got[None] - 190) < 1e-6


def test_mix_meets_targets_and_the_schedule(spark):
    rows = [(i, "word " * (1 + i % 7), "late" if i % 2 else "early", "x") for i in range(2000)]
    rows += [(5000, None, "early", "x"), (5001, "", None, "x"), (None, "a b", "late", "x"), rows[0]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mixed = mixing.mix_sources(documents, ((2.0, 1.0, 0.0), (0.0, 1.0, 2.0), (1.0,))).collect()
    assert len(mixed) == len(rows)
    for source, before_half in (("early", 0.75), ("late", 0.25)):
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 10
        early = sum(r["size"] for r in own for p in r.positions if p < 0.5)
        assert abs(early / own[0].target - before_half) < 0.02
    again = mixing.mix_sources(documents.repartition(7), ((2.0, 1.0, 0.0), (0.0, 1.0, 2.0), (1.0,))).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_mixed_sources_come_in_training_order(spark):
    rows = [(i, "word " * (1 + i * 37 % 400), "abc"[i % 3]) for i in range(500)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    order = [(r.positions[0] if r.positions else 2.0, r.doc_id) for r in mixed]
    assert len(order) == 500 and order == sorted(order)


def test_training_order_outlasts_files(spark):
    rows = [(i, "word " * (1 + i * 37 % 400), "late" if i % 2 else "early") for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = mixing.in_training_order(spark, documents, "").repartitionByRange(8, "position", "doc_id")
    mixed = tables.saved(order.sortWithinPartitions("position", "doc_id"), "mixed")
    assert len(mixed.inputFiles()) == 8
    placed = mixing.mix_sources(documents).select("doc_id", "positions").collect()
    expected = [i for _, i in sorted((p, r.doc_id) for r in placed for p in r.positions)]
    assert [r.doc_id for r in mixed.orderBy("position", "doc_id").collect()] == expected


def test_tool_calls_are_ordered_checked_and_canonical(spark):
    calls = [
        (1, "b", 1, "add", '{"y": {"$result": "a"}, "x": 1}'),
        (1, "a", 2, "add", '{"y":2,"x":"one"}'),
        (1, "c", 3, "add", '{"x": {"$result": "d"}}'),
        (1, "d", 4, "add", '{"x": {"$result": "c"}, "z": 0}'),
        (2, "a", 0, "none", "no json"),
        (2, None, 1, "add", "{}"),
    ]
    results = [(1, "b", 5, "3"), (1, "a", 5, "2"), (1, "a", 6, "again"), (3, "q", 1, "lost")]
    schemas = [("add", "x", "integer", True), ("add", "y", "number", False)]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, result string"),
        spark.createDataFrame(schemas, "tool string, field string, type string, required boolean"),
    )
    again, rows = [], linked.collect()
    got = {(r.conv_id, r.call_id): r for r in rows if r.nth == 1 or again.append(r)}
    assert [r.problems for r in again] == [["repeated result"]] and '"result":"again"' in again[0].linked
    assert {k: r.level for k, r in got.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): None, (1, "d"): None, (2, "a"): 0, (3, "q"): None
    }
    assert got[1, "b"].problems == []
    assert got[1, "b"].linked == '{"arguments":{"x":1,"y":{"$result":"a"}},"id":"b","name":"add","result":"3"}'
    assert got[1, "a"].problems == ["wrong type of x"]
    assert got[1, "d"].problems == ["no result", "circular", "unknown z"]
    assert got[2, "a"].problems == ["no result", "unknown tool", "arguments are no object"]
    assert got[3, "q"].problems == ["no call"] and json.loads(got[3, "q"].linked)["result"] == "lost"


def _linked(spark, calls, results):
    """Linked calls of a tool whose schema asks for nothing. All turns are made up."""
    return tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, result string, tool string"),
        spark.createDataFrame([("add", "x", "integer", False)], "tool string, field string, type string, required boolean"),
    )


def test_repeated_and_unreadable_calls_are_all_kept(spark):
    calls = [(1, "a", 1, "add", '{"x":1}'), (1, "a", 3, "add", '{"x":2}'), (1, "a", None, "add", '{"x":1,"x":3}'), (1, "b", 5, "add", "not json")]
    calls += [(1, "c", 6, "add", None), (1, "b", 5, "add", "not json")]
    results = [(1, "a", 2, "one", "-"), (1, "a", 4, "two", "-"), (1, "b", 6, "three", "-"), (2, "a", 1, "", "-")]
    rows = _linked(spark, calls, results).collect()
    found = [(r.call_id, r.nth, json.loads(r.linked).get("arguments"), json.loads(r.linked).get("result")) for r in rows]
    assert sorted(found, key=str) == sorted([
        ("a", 1, '{"x":1,"x":3}', "one"), ("a", 2, {"x": 1}, "two"), ("a", 3, {"x": 2}, None),
        ("b", 1, "not json", "three"), ("b", 2, "not json", None), ("c", 1, None, None), ("a", 1, None, ""),
    ], key=str)


def test_long_chains_are_ordered(spark):
    needs = lambda i: f'{{"x":{{"$result":"{i}"}}}}'
    forward = [(1, str(i), i, "add", needs(i - 1)) for i in range(1, 200)] + [(1, "0", 0, "add", "{}")]
    same_turn = [(2, str(i), 0, "add", needs(i + 1)) for i in range(3)] + [(2, "3", 0, "add", "{}")]
    rows = _linked(spark, forward + same_turn, [(3, "x", 0, "r", "-")]).where("tool is not null").orderBy("level", "turn").collect()
    assert len(rows) == 204
    seen = set()
    for row in rows:
        needed = json.loads(row.linked)["arguments"].get("x")
        assert needed is None or (row.conv_id, needed["$result"]) in seen
        seen.add((row.conv_id, row.call_id))


def test_each_call_is_placed_after_those_it_needs(spark):
    needs = lambda i: f'{{"x":{{"$result":"{i}"}}}}'
    calls = [(1, "a", 1, "add", needs("c")), (1, "b", 2, "add", "{}"), (1, "c", 3, "add", needs("b"))]
    calls += [(1, "d", 4, "add", needs("e")), (1, "e", 5, "add", needs("d")), (1, "b", None, "add", "{}")]
    calls += [(2, "b", 3000, "add", needs("a")), (2, "a", 1, "add", '{"y":1}')]
    rows = _linked(spark, calls, [(1, "q", 1, "r", "-")]).orderBy("conv_id", "place").collect()
    assert [(r.place, r.call_id) for r in rows] == [
        (None, "q"), (1, "b"), (2, "b"), (3, "c"), (4, "a"), (5, "d"), (6, "e"), (1, "a"), (2, "b")
    ]
    assert json.loads(rows[-2].linked)["problems"] == rows[-2].problems == ["no result", "unknown y"]


def test_no_calls_and_results(spark):
    assert _linked(spark, [], []).count() == 0


def test_equally_near_vectors_are_ordered_by_id(spark):
    one_hot = [(i, [float(i == j) for j in range(24)]) for i in range(24)]
    embeddings = spark.createDataFrame(one_hot, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(embeddings, "vec_id in (3, 20)").orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [
        *((3, i, 0.0) for i in (0, 1, 2, 4, 5)), *((20, i, 0.0) for i in range(5))
    ]
