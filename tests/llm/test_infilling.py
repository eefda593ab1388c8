"""Rearranged texts against a plain version, and restored from their pieces. All texts are made up."""

from hashlib import sha256

from windledger.llm import infilling

SCHEMA = "doc_id long, text string, form string, place int"


def _plain(doc_id, text):
    text, digits = text or "", "" if doc_id is None else doc_id
    found = sha256(f"1:{digits}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(found[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or h3 % 100 >= 90 or "<P>" in text or "<S>" in text or "<M>" in text:
        return "plain", None, None, text
    first, second = sorted([h1 % (len(text) + 1), h2 % (len(text) + 1)])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if h4 % 100 < 20:
        return "spm", first, len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", first, len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _rows():
    texts = ["", "x", "a small text", "Größe 😀 naïve", "with <S> inside", "line\nline\n" * 30]
    rows = [(i, texts[i % len(texts)]) for i in range(60)]
    rows += [(100, "long text " * 40_000), (101, None), (None, "no id"), (7, "another text for 7")]
    return rows + [(8, "repeated")] * 5 + [rows[2]] * 3


def test_digests_follow_the_definition(spark):
    rows = _rows()
    documents = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)
    got = infilling.digests(infilling.restored(infilling.rearranged(documents))).collect()
    want = []
    for doc_id, text in rows:
        form, prefix, middle, output = _plain(doc_id, text)
        digest = lambda value: sha256(value.encode()).hexdigest()
        want.append((doc_id, len(text or ""), form, prefix, middle, digest(output), digest(text or "")))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert {row[2] for row in want} == {"plain", "psm", "spm"}


def test_pieces_join_to_whole_texts(spark):
    rows = _rows()
    documents = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)
    got = infilling.whole_texts(infilling.rearranged(documents)).collect()
    want = [(doc_id, _plain(doc_id, text)[0], _plain(doc_id, text)[3]) for doc_id, text in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_no_piece_is_longer_than_allowed(spark):
    documents = spark.createDataFrame([(1, "long text " * 40_000)], "doc_id long, text string")
    pieces = infilling.rearranged(documents, infilling.Infilling(changed=100)).collect()
    assert len(pieces) >= 6 and max(len(row.piece) for row in pieces) <= infilling.PIECE + 3


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.digests(infilling.restored(infilling.rearranged(documents))).count() == 0
