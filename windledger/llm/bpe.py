"""Exact byte-level BPE in time linear in the text, and its inverse.

Merging pairs one by one takes long on long words. Here every prefix of a word
stores the last token of its encoding instead. For each prefix an automaton
lists the tokens that end there; exactly one of them can follow the last token
of the prefix before it without any merge across their border, and that one is
stored. Following the stored tokens back from the end gives the encoding.
"""

from __future__ import annotations

import json
import os
import struct
import sys
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
# How a text is split before merging, in the published byte-level format.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Encodings of short words are remembered, up to this many in each Python worker.
REMEMBERED = 250_000
_LONGEST_REMEMBERED = 64
# Next to these, a space may belong to a longer token of white space.
_SPACES = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace() and c not in " \n"]
_SPACES += ["  ", " \n", "\n "]


def default_tokenizer() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_of_character() -> dict[str, int]:
    """The published byte-level format writes each byte as one printable character."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _remember(known: dict[str, bytes], text: str, ids: bytes) -> None:
    if len(text) <= _LONGEST_REMEMBERED:
        if len(known) >= REMEMBERED:
            known.clear()
        known[text] = ids


class BpeCodec:
    """Encodes and decodes with one vocabulary, given as the JSON text of its file."""

    def __init__(self, definition: str):
        self.definition = definition
        self._ready = False

    def __reduce__(self):
        return _shared_codec, (self.definition,)

    def _prepare(self) -> None:
        loaded = json.loads(self.definition)
        as_byte = _byte_of_character()
        vocabulary = loaded["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.bytes_of = {
            i: bytes(map(as_byte.__getitem__, token))
            for token, i in vocabulary.items()
            if token not in self.special
        }
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(loaded["model"]["merges"]):
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.parts.setdefault(vocabulary[left + right], pair)
        self.borders: dict[int, bool] = {}
        self.tokens = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if token not in self.special and self._stands(i):
                data = self.bytes_of[i]
                self.tokens.add_word(data.decode("latin-1"), (i, len(data)))
        self.tokens.make_automaton()
        self.split = regex.compile(SPLIT)
        self.at_special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.apart = regex.compile(r"(?<=[^\s\x1c-\x1f]) (?=[^\s\x1c-\x1f])")
        self.words: dict[str, bytes] = {}
        self.remembered: dict[str, bytes] = {}
        self._ready = True

    def _stands(self, token: int) -> bool:
        """Whether merging the token's own bytes ends in the token itself."""
        pair = self.parts.get(token)
        return pair is None or (self._stands(pair[0]) and self._stands(pair[1]) and self._grows(*pair, self.rank[pair]))

    def _grows(self, left: int, right: int, until: int) -> bool:
        """Whether both tokens stand before any merge over their border, ``until`` aside."""
        return self._first_over_border(left, right) in (None, until)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces at one edge of a growing token, largest first, with the rank that made each."""
        pieces = []
        while (pair := self.parts.get(token)) is not None:
            pieces.append((token, self.rank[pair]))
            token = pair[side]
        return [*pieces, (token, -1)]

    def _first_over_border(self, left: int, right: int) -> int | None:
        """The rank of the first merge across the border as both tokens grow from bytes."""
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        while True:
            a, b = ends[-1][0], starts[-1][0]
            grow_a = ends[-2][1] if len(ends) > 1 else None
            grow_b = starts[-2][1] if len(starts) > 1 else None
            rank = self.rank.get((a, b))
            # Of equal merges the leftmost comes first.
            if rank is not None and (grow_a is None or rank < grow_a) and (grow_b is None or rank <= grow_b):
                return rank
            if grow_a is None and grow_b is None:
                return None
            if grow_b is None or (grow_a is not None and grow_a <= grow_b):
                ends.pop()
            else:
                starts.pop()

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens of one piece of text that merges never leave."""
        last = [-1] * (len(word) + 1)
        borders = self.borders
        for end, (token, length) in self.tokens.iter(word.decode("latin-1")):
            if last[end + 1] >= 0:
                continue
            if start := end + 1 - length:
                border = last[start] << 32 | token
                stays = borders.get(border)
                if stays is None:
                    if len(borders) >= 2 * REMEMBERED:
                        borders.clear()
                    stays = borders[border] = self._first_over_border(last[start], token) is None
                if not stays:
                    continue
            last[end + 1] = token
        tokens, at = [], len(word)
        while at:
            tokens.append(last[at])
            at -= len(self.bytes_of[last[at]])
        return tokens[::-1]

    def _encode_part(self, part: str) -> bytes:
        """Ids of a text that no token of its neighbours reaches into."""
        ids = []
        for word in self.split.findall(part):
            found = self.words.get(word)
            if found is None:
                found = _as_bytes(self.encode_word(word.encode("utf-8", "replace")))
                _remember(self.words, word, found)
            ids.append(found)
        return b"".join(ids)

    def _encode_after_space(self, part: str) -> bytes:
        found = self._encode_part(" " + part)
        _remember(self.remembered, part, found)
        return found

    def _encode_plain(self, text: str) -> bytes:
        # A single space between two other characters always begins a token.
        plain = text[:1] != " " and text[-1:] != " " and not any(c in text for c in _SPACES)
        first, *others = text.split(" ") if plain else self.apart.split(text)
        known = list(map(self.remembered.get, others))
        if None in known:
            known = [ids or self._encode_after_space(part) for ids, part in zip(known, others)]
        return self._encode_part(first) + b"".join(known)

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers.

        Special tokens written out in the text become their ids. None counts as
        empty, and an empty text has no tokens.
        """
        if not self._ready:
            self._prepare()
        if not text:
            return b""
        ids, at = [], 0
        for match in self.at_special.finditer(text) if self.at_special else ():
            ids += [self._encode_plain(text[at : match.start()]), _as_bytes([self.special[match[0]]])]
            at = match.end()
        return b"".join([*ids, self._encode_plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        """The text of token ids, special tokens written out."""
        if not self._ready:
            self._prepare()
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _shared_codec(definition: str) -> BpeCodec:
    """One codec for all tasks of a Python worker, so that its tables are built once."""
    return BpeCodec(definition)


def load_codec(path: str | None = None) -> BpeCodec:
    """The codec of a byte-level BPE vocabulary file, read once by the caller."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return BpeCodec(file.read())


def encode(codec: BpeCodec, text: str | Column = "text") -> Column:
    """Token ids of each whole text, as binary of little-endian unsigned 32-bit integers."""

    @F.pandas_udf("binary")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([codec.encode(x) for x in batch], dtype=object)

    return ids(text)


def decode(codec: BpeCodec, ids: str | Column) -> Column:
    """The text that token ids of ``encode`` stand for."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([codec.decode(x) for x in batch], dtype=object)

    return text(ids)


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text they decode to."""
    codec = load_codec()
    coded = read_table(spark, base_dir, "documents").select("doc_id", encode(codec).alias("ids"))
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(codec, "ids"), 256).alias("decoded_sha256"),
    )


def tokenize(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The documents as training input: position, doc_id, source, n_tokens and the token ids.

    ``documents`` must be read from files that were written in training order. Spark
    does not read files back in that order, so each row's position tells its place: the
    number of the part, the file and the row in it. Training reads the rows by position.
    """
    file = documents.metadataColumn("_metadata")
    part = F.regexp_extract(file["file_name"], r"^part-(\d+)", 1).try_cast("long")
    position = F.struct(part.alias("part"), file["file_name"].alias("file"), file["row_index"].alias("row"))
    return documents.select(
        position.alias("position"), "doc_id", "source", encode(load_codec()).alias("token_ids")
    ).select("position", "doc_id", "source", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")
