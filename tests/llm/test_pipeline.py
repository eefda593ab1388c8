"""The whole pipeline on a small corpus. Texts, labels and credentials are made up."""

import os
import random
import time

import numpy as np
import pytest

import corpus_pipeline
from windledger.llm import bpe, mixing, secret_scan

WORDS = "river stone garden morning window letter bridge harbour winter silver music paper ink lamp".split()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of vocabularies")
def test_pipeline_keeps_clean_documents_once_and_masked(spark, tmp_path):
    pick = random.Random(1)
    text = lambda: " ".join(pick.choices(WORDS, k=60))
    rows = [(i, text(), "web" if i % 3 else "books") for i in range(60)]
    rows += [(100 + i, text() + " idiot moron", "web") for i in range(20)]
    rows += [(200, rows[5][1], "books"), (201, rows[6][1], "web"), (201, rows[6][1], "web")]
    rows += [(300, text() + " password = hunter2hunter2 end", "web"), (301, "", "silent"), (None, text(), None)]
    documents = spark.createDataFrame(
        [(i, t, s, i, "plan", "x", 0.5) for i, t, s in rows],
        "doc_id long, text string, source string, _id long, schedule string, _hash string, size double",
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i >= 100)) for i in [*range(50), *range(100, 115)]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = documents
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == documents.columns
    kept = {r.doc_id: r for r in kept.collect()}
    assert set(kept) == {*range(60), 300, 301, None}
    assert all(kept[i].text == rows[i][1] and kept[i]._id == i for i in range(60))
    assert kept[300].text.endswith("* end") and "hunter2" not in kept[300].text

    # The mix takes some documents of a source and others not, or several times.
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    codec = bpe.load_codec()
    assert {r.doc_id for r in out} <= set(kept) and len({r.doc_id for r in out}) > 10
    assert all(codec.decode(bytes(r.token_ids)) == kept[r.doc_id].text for r in out)
    assert all(r.n_tokens == len(np.frombuffer(r.token_ids, "<u4")) for r in out)
    assert sum(r.doc_id == 301 for r in out) == 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of vocabularies")
def test_tokens_keep_the_training_order_over_several_files(spark, tmp_path):
    pick = random.Random(2)
    rows = [(i, " ".join(pick.choices(WORDS, k=1 + i % 40)), "abc"[i % 3], f"own {i}") for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, position string")
    mixed = mixing.mix_sources(documents.drop("position")).select("doc_id", "positions").collect()
    expected = [i for _, i in sorted((at, r.doc_id) for r in mixed for at in r.positions)]

    ordered = mixing.in_training_order(spark, documents, "")
    assert ordered.columns == documents.columns
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        ordered.write.parquet(f"{tmp_path}/mixed")
    finally:
        spark.conf.set(coalesce, before)
    assert len(list(tmp_path.glob("mixed/*.parquet"))) > 2
    tokens = bpe.tokenize(spark, spark.read.parquet(f"{tmp_path}/mixed"), "")
    assert [r.doc_id for r in tokens.orderBy("position").collect()] == expected


def test_masking_takes_time_in_line_with_the_text():
    text = "password = hunter2hunter2 " * 100_000
    began = time.monotonic()
    found = secret_scan.masked_text(text, secret_scan.SecretFinder().find([text])[0])
    assert time.monotonic() - began < 20
    assert len(found) == len(text) and "hunter2" not in found
    assert secret_scan.masked_text("abcdef", [("x", 1, 4), ("y", 2, 3), ("z", 3, 5)]) == "a****f"
