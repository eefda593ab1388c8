"""SentencePiece encoding that knows where in the text each piece comes from.

A text is first normalised: at each place the longest entry of the model's compiled
character map that begins there is replaced. Where a replacement begins and ends is
recorded in bytes of both texts, so that every piece of the normalised text can be
projected back to the bytes of the original that it stands for.

Pieces are then merged, best score first and leftmost of equals. No piece holds a
space after another character, so words can be merged apart from each other.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from .tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
# How models write a space.
SPACE = "▁"
# Encodings of short words are remembered. Of these many the ones used last stay.
REMEMBERED = 250_000
_LONGEST_REMEMBERED = 64
_NO_PIECE = float("-inf")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class CharacterMap:
    """Replaces the longest entry at each place and records where the text came from."""

    def __init__(self, entries: dict[str, str]):
        self.entries = entries
        self.longest = max(map(len, entries))
        alone = "".join(map(re.escape, {source for source in entries if len(source) == 1}))
        first = "".join(map(re.escape, {source[0] for source in entries if len(source) > 1}))
        second = "".join(map(re.escape, {source[1] for source in entries if len(source) > 1}))
        options = [f"[{alone}]"] * bool(alone) + [f"[{first}](?=[{second}])"] * bool(first)
        self.candidate = re.compile("|".join(options))

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and its runs: rows of normalised start, original start
        and whether both texts go on in step from there, in bytes."""
        out, runs = [], [(0, 0, 1)]
        at = here = there = 0
        for match in self.candidate.finditer(text):
            start = match.start()
            if start < at:
                continue
            sizes = range(min(self.longest, len(text) - start), 0, -1)
            source = next((s for s in (text[start : start + n] for n in sizes) if s in self.entries), None)
            if source is None:
                continue
            kept, target = text[at:start], self.entries[source]
            out += [kept, target]
            here, there = here + len(kept.encode()), there + len(kept.encode())
            runs.append((here, there, 0))
            here, there = here + len(target.encode()), there + len(source.encode())
            runs.append((here, there, 1))
            at = start + len(source)
        return "".join([*out, text[at:]]), np.array(runs)


class PieceCodec:
    """Encodes and decodes with one model, given as the bytes of its file.

    The model must be of the BPE kind, keep white space, begin texts with a space and
    write unknown characters as bytes; others raise a ValueError.
    """

    def __init__(self, model: bytes):
        self.model = model
        self._ready = False

    def __reduce__(self):
        return _shared_codec, (self.model,)

    def _prepare(self) -> None:
        library = SentencePieceProcessor(model_proto=self.model)
        normaliser = SentencePieceNormalizer(model_proto=self.model)
        every = range(library.get_piece_size())
        byte = {i: int(library.id_to_piece(i)[3:5], 16) for i in every if library.is_byte(i)}
        silent = {i for i in every if library.is_control(i)}
        pieces = {
            i: library.id_to_piece(i)
            for i in every
            if not (i in byte or i in silent or library.is_unknown(i) or library.is_unused(i))
        }
        self.id_of = {piece.replace(SPACE, " "): i for i, piece in pieces.items()}
        self.score = {piece: library.get_score(i) for piece, i in self.id_of.items() if len(piece) > 1}
        inside = any(" " in piece.lstrip(" ") for piece in self.id_of)
        unused = any(map(library.is_unused, every))
        if normaliser.normalize("a  a") != f"{SPACE}a{SPACE * 2}a" or len(byte) < 256 or inside or unused:
            raise ValueError("not a BPE model with byte fallback that keeps white space")
        self.end = library.eos_id()
        self.id_of_byte = {value: i for i, value in byte.items()}
        self.bytes_of = [b""] * len(every)
        for i in every:
            if i in byte:
                self.bytes_of[i] = bytes([byte[i]])
            elif i in pieces:
                self.bytes_of[i] = pieces[i].replace(SPACE, " ").encode()
            elif i not in silent:
                self.bytes_of[i] = " ⁇ ".encode()
        self.width = np.array([0 if i in silent else len(b) for i, b in enumerate(self.bytes_of)], np.int32)
        self.characters = CharacterMap({SPACE: " "} | _character_map(normaliser))
        # Characters of no longer piece are never merged and so part their neighbours.
        merging = "".join(map(re.escape, sorted(set("".join(self.score)))))
        self.apart = re.compile(f"[{merging}]+|[^{merging}]")
        self.words = re.compile(" *[^ ]+| +")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self._ready = True

    def _merged(self, word: str) -> list[str]:
        """Short words: the best pair is looked for anew after each merge."""
        parts, score = list(word), self.score
        scores = [score.get(word[i : i + 2], _NO_PIECE) for i in range(len(parts) - 1)]
        while scores and (best := max(scores)) > _NO_PIECE:
            at = scores.index(best)
            parts[at] += parts.pop(at + 1)
            del scores[at]
            if at:
                scores[at - 1] = score.get(parts[at - 1] + parts[at], _NO_PIECE)
            if at < len(scores):
                scores[at] = score.get(parts[at] + parts[at + 1], _NO_PIECE)
        return parts

    def _merged_long(self, word: str) -> list[str]:
        """Long words: pairs wait in a heap, so that time grows little faster than the word."""
        parts = list(word)
        count = len(parts)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        score = self.score
        waiting = [(-score[pair], i, pair) for i in range(count - 1) if (pair := word[i : i + 2]) in score]
        heapify(waiting)
        while waiting:
            _, left, joined = heappop(waiting)
            right = after[left]
            if not parts[left] or right >= count or parts[left] + parts[right] != joined:
                continue  # one of the two has merged otherwise since
            parts[left], parts[right] = joined, ""
            after[left] = after[right]
            if after[left] < count:
                before[after[left]] = left
            for i in (before[left], left):
                if i >= 0 and after[i] < count and (pair := parts[i] + parts[after[i]]) in score:
                    heappush(waiting, (-score[pair], i, pair))
        return list(filter(None, parts))

    def _ids_of(self, word: str) -> bytes:
        """Ids of a space and ``word`` after it, as 32-bit integers."""
        ids = self.known.get(word) or self.older.get(word)
        if ids is None:
            if len(word) < _LONGEST_REMEMBERED:
                parts = self._merged(" " + word)
            else:
                parts = [piece for part in self.apart.findall(" " + word) for piece in self._merged_long(part)]
            found = list(map(self.id_of.get, parts))
            if None in found:
                as_bytes = lambda part: map(self.id_of_byte.__getitem__, part.encode("utf-8", "replace"))
                found = [i for part, own in zip(parts, found) for i in ([own] if own is not None else as_bytes(part))]
            ids = array("i", found).tobytes()
        if len(word) < _LONGEST_REMEMBERED:
            if len(self.known) >= REMEMBERED:
                self.older, self.known = self.known, {}
            self.known[word] = ids
        return ids

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a whole text, closed by the end id, and where each piece ends.

        A piece covers the original's UTF-8 bytes from the end of the piece before it
        to its own. The space put before each text covers none, nor does the end id.
        None counts as empty, and an empty text has the end id alone.
        """
        if not self._ready:
            self._prepare()
        runs = None
        text = text or ""
        if self.characters.candidate.search(text):
            text, runs = self.characters.normalise(text)
        if not text:
            words = []
        elif "  " in text or text[0] == " " or text[-1] == " ":
            words = [word[1:] for word in self.words.findall(" " + text)]
        else:
            words = text.split(" ")
        found = list(map(self.known.get, words))
        if None in found:
            found = [ids or self._ids_of(word) for ids, word in zip(found, words)]
        ids = np.frombuffer(b"".join([*found, np.int32(self.end).tobytes()]), np.int32)
        ends = np.maximum(np.cumsum(self.width[ids]) - 1, 0)
        if runs is not None:
            run = runs[np.searchsorted(runs[:, 0], ends, "right") - 1]
            ends = run[:, 1] + run[:, 2] * (ends - run[:, 0])
        return ids, ends.astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space put before it."""
        if not self._ready:
            self._prepare()
        text = b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def _character_map(normaliser: SentencePieceNormalizer) -> dict[str, str]:
    """The entries of a model's compiled map; models that change nothing have none."""
    try:
        return dict(normaliser.decompile())
    except RuntimeError as error:
        if "No precompiled charsmap" in str(error):
            return {}
        raise


@lru_cache(maxsize=2)
def _shared_codec(model: bytes) -> PieceCodec:
    """One codec for all tasks of a Python worker, so that its tables are built once."""
    return PieceCodec(model)


def load_pieces(path: str | None = None) -> PieceCodec:
    """The codec of a model file, read once by the caller."""
    with open(path or default_model(), "rb") as file:
        return PieceCodec(file.read())


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *arrays])))


def encode(codec: PieceCodec, text: str | Column = "text") -> Column:
    """A struct of each whole text's ``ids`` and ``ends``, the bytes at which its pieces end."""

    @F.arrow_udf("struct<ids:array<int>,ends:array<int>>")
    def coded(texts: pa.Array) -> pa.Array:
        found = [codec.encode(value.as_py()) for value in texts]
        return pa.StructArray.from_arrays([_lists([x[i] for x in found]) for i in (0, 1)], ["ids", "ends"])

    return coded(text)


def decode(codec: PieceCodec, ids: str | Column) -> Column:
    """The text that ids of ``encode`` stand for."""

    @F.arrow_udf("string")
    def text(batch: pa.Array) -> pa.Array:
        offsets, values = batch.offsets.to_numpy(), batch.values.to_numpy()
        return pa.array([codec.decode(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.string())

    return text(ids)


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's number of ids, and digests of its ids, spans and decoded text.

    Null texts count as empty; an empty table gives no rows, repeated documents
    repeated rows. ``n_bytes`` is the original's length as the last piece's end tells it.
    """
    codec = load_pieces()
    coded = read_table(spark, base_dir, "documents").select("doc_id", encode(codec).alias("coded"))
    joined = lambda numbers: F.array_join(F.col(numbers).cast("array<string>"), " ")
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(joined("coded.ids"), 256).alias("ids_sha256"),
        F.sha2(decode(codec, "coded.ids"), 256).alias("decoded_sha256"),
        F.element_at("coded.ends", -1).cast("long").alias("n_bytes"),
        F.sha2(joined("coded.ends"), 256).alias("ends_sha256"),
    )
