"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut in three and written with markers in another order. Texts of any length
are handled in pieces of at most ``PIECE`` characters: each piece is keyed by its
document and its place in the output, the rows of a document meet in one partition,
sorted by that key, and stream through in order. Only one piece is in memory at a
time. Sorted anew by their places in the original, the same pieces restore the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# The order in which each form writes the parts.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
_ORIGINAL = (PREFIX, MIDDLE, SUFFIX)
# Characters in a piece, and characters of pieces sent on at once.
PIECE = 1 << 16
BATCH = 1 << 22

# These name a document. Repeated rows of one input partition go together and others
# apart, so that no document is too common for one task.
KEY = ["doc_id", "digest", "part"]
PIECES = pa.schema([
    ("doc_id", pa.int64()), ("digest", pa.int64()), ("part", pa.int32()), ("form", pa.string()),
    ("place", pa.int64()), ("piece", pa.string()),
])
RESTORED = PIECES.append(pa.field("copies", pa.int64())).append(pa.field("output_sha256", pa.string()))
TEXTS = pa.schema([("doc_id", pa.int64()), ("form", pa.string()), ("text", pa.string())])
DIGESTS = pa.schema([
    ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
    ("middle_chars", pa.int64()), ("output_sha256", pa.string()), ("restored_sha256", pa.string()),
])
# Places in the original: the part's number above these bits. The row that closes a text comes last.
_PART_BITS = 40
_LAST = 1 << 62


@dataclass(frozen=True)
class Infilling:
    """How documents are rearranged: shares in percent, decided by a hash of seed and doc_id."""

    seed: int = 1
    changed: int = 90
    suffix_first: int = 20

    def cut(self, doc_id: int | None, text: str) -> tuple[str, int, int]:
        """The form of a document and where its prefix and its middle end.

        Empty texts and those that hold a marker stay plain. A null doc_id hashes as
        no digits.
        """
        found = sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        one, two, change, order = (int(found[i : i + 8], 16) for i in range(0, 32, 8))
        if not text or change % 100 >= self.changed or any(marker in text for marker in _ORIGINAL):
            return "plain", len(text), len(text)
        cuts = sorted((one % (len(text) + 1), two % (len(text) + 1)))
        return ("spm" if order % 100 < self.suffix_first else "psm"), *cuts


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``BATCH`` characters."""
    batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ready), schema.types)], schema=schema)
    ready, size = [], 0
    for row in rows:
        ready.append(row)
        size += 100 + sum(len(value) for value in row if isinstance(value, str))
        if size >= BATCH:
            yield batch()
            ready, size = [], 0
    if ready:
        yield batch()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    """The sorted pieces of each document, each place once, with the number of equal rows."""
    for _, own in groupby(_rows(batches), lambda row: row[:3]):
        yield ((*next(same), 1 + sum(1 for _ in same)) for _, same in groupby(own, lambda row: row[4]))


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "bigint", pa.int32(): "int", pa.string(): "string"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def _sorted(pieces: DataFrame) -> DataFrame:
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "place")


def rearranged(documents: DataFrame, infilling: Infilling = Infilling()) -> DataFrame:
    """The pieces of every rearranged text of ``documents`` (doc_id, text), in order.

    Columns: doc_id, digest and part, which name the row; form (plain, psm or spm); place,
    by which the pieces of a row are to be joined; and piece. A part's first piece begins
    with its marker. Null texts count as empty, and an empty text has one empty piece.
    Repeated rows give repeated pieces, an empty table none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def pieces() -> Iterator[tuple]:
            for doc_id, digest, text in _rows(batches):
                form, first, second = infilling.cut(doc_id, text)
                spans = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, len(text))}
                place = 0
                for marker in FORMS.get(form, [""]):
                    start, end = spans.get(marker, (0, len(text)))
                    for at in range(start, max(end, start + 1), PIECE):
                        head = marker if at == start else ""
                        yield doc_id, digest, part, form, place, head + text[at : min(at + PIECE, end)]
                        place += 1

        return _batches(pieces(), PIECES)

    text = F.coalesce("text", F.lit(""))
    keyed = documents.select(F.col("doc_id").cast("bigint"), F.xxhash64(text), text)
    return _sorted(keyed.mapInArrow(cut, _ddl(PIECES)))


def restored(pieces: DataFrame) -> DataFrame:
    """The pieces of ``rearranged`` texts as they stood in the original, without markers.

    Nothing but the output and its form is used. Repeated rows come once, with their
    number in ``copies``. A last, empty piece closes each text and holds the digest of
    the rearranged one, ``output_sha256``.
    """

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def moved() -> Iterator[tuple]:
            for own in _documents(batches):
                output, rank = sha256(), 0
                for doc_id, digest, part, form, place, piece, copies in own:
                    output.update(piece.encode())
                    if form != "plain" and (marker := piece[: len(PREFIX)]) in _ORIGINAL:
                        rank, piece = _ORIGINAL.index(marker), piece[len(marker) :]
                    yield doc_id, digest, part, form, (rank << _PART_BITS) + place, piece, copies, None
                yield doc_id, digest, part, form, _LAST, "", copies, output.hexdigest()

        return _batches(moved(), RESTORED)

    return pieces.mapInArrow(restore, _ddl(RESTORED)).sortWithinPartitions(*KEY, "place")


def whole_texts(pieces: DataFrame) -> DataFrame:
    """doc_id, form and text of each row that ``rearranged`` was given, its pieces joined."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> Iterator[tuple]:
            for own in _documents(batches):
                found = list(own)
                for _ in range(found[0][-1]):
                    yield found[0][0], found[0][3], "".join(row[5] for row in found)

        return _batches(texts(), TEXTS)

    return pieces.mapInArrow(join, _ddl(TEXTS))


def digests(pieces: DataFrame) -> DataFrame:
    """Sizes and digests of ``restored`` texts, one row for each row of the documents.

    Columns: doc_id; n, the characters of the text; form; prefix_chars and middle_chars,
    null for plain texts; output_sha256 and restored_sha256.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for _, own in groupby(_rows(batches), lambda row: row[:3]):
                text, sizes = sha256(), [0, 0, 0]
                for doc_id, _, _, form, place, piece, copies, output in own:
                    text.update(piece.encode())
                    if place < _LAST:
                        sizes[place >> _PART_BITS] += len(piece)
                prefix, middle = (None, None) if form == "plain" else sizes[:2]
                for _ in range(copies):
                    yield doc_id, sum(sizes), form, prefix, middle, output, text.hexdigest()

        return _batches(found(), DIGESTS)

    return pieces.mapInArrow(digest, _ddl(DIGESTS))


def infill_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged for infilling and restored: sizes and digests of both texts."""
    return digests(restored(rearranged(read_table(spark, base_dir, "documents"))))
