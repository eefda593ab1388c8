"""SentencePiece encoding against the library's own. All texts are made up."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from windledger.llm import sentence_pieces

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of vocabularies")
TEXTS = ["", " ", "a  b ", "▁", "a▁ b", "x\0y", "\n\nThe end.", "<s> </s> <0x0A>", "Größe 😀 中文", "word" * 300, "é" * 500]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=sentence_pieces.default_model())


def _random_texts():
    pick = random.Random(11)
    letters = " ▁  aabcdethe\n\0é😀<s>中国ﬃ１\t."
    return ["".join(pick.choices(letters, k=pick.choice([3, 12, 200]))) for _ in range(3000)]


def test_ids_and_texts_equal_the_library(library):
    codec = sentence_pieces.load_pieces()
    for text in TEXTS + _random_texts():
        ids, _ = codec.encode(text)
        assert ids.tolist() == library.encode(text, add_eos=True), text
        assert codec.decode(ids) == library.decode(ids.tolist()), text


def test_spans_hold_the_text_of_their_pieces(library):
    codec = sentence_pieces.load_pieces()
    for text in TEXTS + _random_texts():
        ids, ends = codec.encode(text)
        data, start, covered = text.encode(), 0, []
        for i, end in zip(ids.tolist(), ends.tolist()):
            covered.append(data[start:end].replace("▁".encode(), b" "))
            start = end
        assert start == len(data)
        pieces = [codec.bytes_of[i] for i in ids.tolist()]
        if text:  # the space put before a text covers nothing
            pieces[0] = pieces[0][1:]
        assert covered == pieces, text


def test_character_map_equals_the_library():
    entries = {"ﬃ": "ffi", "１": "1", "é": "é", "ẹ́": "ẹ́", "​": "", "ab": "X", "abcd": "Y"}
    normaliser = SentencePieceNormalizer(
        norm_map=list(entries.items()), add_dummy_prefix=False, escape_whitespaces=False, remove_extra_whitespaces=False
    )
    own, pick = sentence_pieces.CharacterMap(entries), random.Random(2)
    for _ in range(2000):
        text = "".join(pick.choices("ﬃ１ẹ́​abcd x", k=12))
        found, runs = own.normalise(text)
        assert found == normaliser.normalize(text)
        # Runs of unchanged text hold the same bytes in both.
        here, there = found.encode(), text.encode()
        ends = np.append(runs[1:, 0], len(here))
        for (start, source, in_step), end in zip(runs.tolist(), ends.tolist()):
            if in_step:
                assert here[start:end] == there[source : source + end - start]


def test_columns(spark, library):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(99, None, "clash"), (None, "a", "b"), (None, "a", "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    codec = sentence_pieces.load_pieces()
    coded = documents.select("text", sentence_pieces.encode(codec).alias("coded"))
    got = coded.select("text", "coded.ids", sentence_pieces.decode(codec, "coded.ids").alias("decoded")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.ids == library.encode(row.text or "", add_eos=True)
        assert row.decoded == library.decode(row.ids)
    assert coded.limit(0).count() == 0
