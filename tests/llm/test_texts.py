"""SimHash groups, secrets, winnowing and BPE against plain versions. Texts and credentials are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from windledger.llm import bpe, secret_scan, simhash, winnowing


def _plain_simhash(text):
    words = text.translate({c: c + 32 for c in range(65, 91)}).split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_definition():
    for text in ["", "One", "one TWO", "a b  c\td a b c", "É a b c d " * 50]:
        assert simhash.fingerprint_text(text) % (1 << 64) == _plain_simhash(text)
    assert simhash.fingerprint_text(None) == 0


def test_links_connect_what_all_close_pairs_connect(spark):
    pick = random.Random(5)
    prints = []
    for _ in range(40):  # families whose members lie a few bits from each other
        base = pick.getrandbits(64)
        for _ in range(6):
            base ^= sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5)))
            prints.append(base)
    frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in set(prints)], "fingerprint long")
    for distance in (2, 3):
        links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.near_links(frame, distance).collect()]
        assert all((a ^ b).bit_count() <= distance for a, b in links)
        close = [(a, b) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= distance]
        assert close and _groups(prints, links) == _groups(prints, close)


def _groups(nodes, links):
    group = {n: {n} for n in nodes}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {frozenset(g) for g in group.values()}


def test_near_duplicates_with_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, long), (3, long + " end"), (7, "quite another text here"), (9, None), (8, ""), (8, ""), (None, long)]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicate_groups(documents).collect())
    assert got == [(0, 3), (3, 3), (5, 3), (7, 7), (8, 8), (8, 8), (9, 8)]
    assert simhash.near_duplicate_groups(documents.limit(0)).count() == 0
    kept = simhash.keep_one_of_each_group(spark, documents, "")
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 8] and kept.columns == documents.columns


def test_every_near_duplicate_group_keeps_one_document(spark):
    # Made up for the test: missing and repeated ids.
    rows = [(None, "only here, without an id"), (None, "another one that has none"), (None, "shared by two rows")]
    rows += [(4, "shared by two rows"), (5, "first text of five"), (5, "a wholly different second text"), (5, "first text of five")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one_of_each_group(spark, documents, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, {*rows} - {rows[2]}))


def test_secrets_and_their_masks(spark):
    key = "0123456789abcdef"
    texts = [f"é API_Key = '{key}' x", "AKIA" + "Z" * 14, "token: short", "ghp_" + "Z1" * 18, "", None]
    want = [
        [("assign", 2, 29), ("hex", 13, 29)], [("access", 0, 18)], [], [("github", 0, 40)], [], []
    ]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = documents.select("doc_id", secret_scan.secrets_in().alias("s")).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.s] for r in found][1:] == want[1:]
    assert [tuple(s) for s in found[0].s] == want[0]
    masked = [r.text for r in secret_scan.mask_secrets(spark, documents, "").orderBy("doc_id").collect()]
    assert masked[0] == "é " + "*" * 27 + "' x" and masked[2:3] + masked[4:] == [texts[2], "", None]


def test_trigram_queries():
    query = secret_scan.trigram_query
    assert query("abcd+") == {frozenset({"abc"})}
    assert query("(?:abc|xyz)1?") == {frozenset({"abc"}), frozenset({"xyz"})}
    assert query("[0-9a-f]+") == {frozenset()}


def test_winnowing_finds_every_shared_passage(spark):
    pick = random.Random(2)
    words = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    shared = words(winnowing.WINDOW + winnowing.RUN_WORDS - 1)
    rows = [(i, " ".join(words(pick.randrange(60)) + shared + words(pick.randrange(60))), "x") for i in range(20)]
    rows += [(50, None, "x"), (51, "", "x"), (52, "one", "x")]
    documents = winnowing.with_fingerprint(spark.createDataFrame(rows, "doc_id long, text string, p string"), "text", "p")
    prints = {r.doc_id: set(r.h) for r in documents.select("doc_id", winnowing.hashes("p").alias("h")).collect()}
    assert all(prints[a] & prints[b] for a in range(20) for b in range(20))
    assert [len(prints[i]) for i in (50, 51, 52)] == [0, 0, 1]


def test_next_document_goes_down_and_round(spark):
    ids = [3, 10**15, 7, -4, 8]
    documents = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    order = sorted(ids, reverse=True)
    got = {r.doc_id: r.next_text for r in winnowing.with_next(documents, "text_again", lambda rows: rows.withColumn("text_again", F.col("text"))).collect()}
    assert got == {a: str(b) for a, b in zip(order, order[1:] + order[:1])}


@pytest.fixture(scope="module")
def codec():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.load_codec()


def test_bpe_equals_the_tokenizers_library(codec, spark):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(bpe.default_tokenizer())
    pick = random.Random(3)
    letters = " \n\t'’sdtlémv0123²日🙂-_=.,  \x1cABCaeiounrst"
    texts = ["".join(pick.choice(letters) for _ in range(pick.randint(0, 60))) for _ in range(3000)]
    texts += ["a  b", " a", "a ", "a" * 5000, "x<|endoftext|> y", "it's they'll", "", "\x00"]
    for text in texts:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert codec.decode(ids) == text
    assert codec.encode(None) == b""
    frame = spark.createDataFrame([(t,) for t in texts[-50:]], "text string").select("text", bpe.encode(codec).alias("i"))
    assert all(r.text == r.t for r in frame.select("text", bpe.decode(codec, "i").alias("t")).collect())


def test_fingerprints_equal_plain_winnowing(spark):
    pick = random.Random(8)
    texts = [" ".join(pick.choices("a b c dd É".split(), k=k)) for k in (0, 1, 4, 5, 6, 9, 40, 300)] + [None, " A  b\n"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = frame.select("doc_id", F.explode(F.split(F.lit("-"), "-")), "text")  # any further column is kept
    got = {r.doc_id: r.print for r in winnowing.with_fingerprint(runs, "text", "print").collect()}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        size, window = winnowing.RUN_WORDS, winnowing.WINDOW
        first = range(max(len(words) - size + 1, min(len(words), 1)))
        hashed = [_run_hash(words[at : at + size]) for at in first]
        kept = []
        for at in range(max(len(hashed) - window + 1, min(len(hashed), 1))):
            least = min(hashed[at : at + window])
            place = max(k for k in range(at, min(at + window, len(hashed))) if hashed[k] == least)
            if (place, least) not in kept:
                kept.append((place, least))
        assert [(~x & (1 << 24) - 1, x >> 24) for x in got[i]] == kept


def _run_hash(words):
    """The top 40 bits of Spark's hash of several strings: each hash is the seed of the next."""
    seed = 42
    for word in words:
        seed = xxhash.xxh64_intdigest(word, seed=seed)
    return (seed - (1 << 64) if seed >> 63 else seed) >> 24


def test_no_documents_have_no_fingerprints(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert winnowing.fingerprint_documents(spark, str(tmp_path)).count() == 0


def test_rules_may_hold_any_letter():
    finder = secret_scan.SecretFinder((secret_scan.Rule("key", "clé: [a-z]+"), secret_scan.Rule("word", "密码[0-9]+")))
    assert finder.find(["la clé: abc", "cle: abc", "密码77"]) == [[("key", 3, 11)], [], [("word", 0, 4)]]
