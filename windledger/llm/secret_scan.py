"""Finding secrets in texts with patterns that a trigram index narrows down.

From each rule's regular expression follows which trigrams any match must hold,
as a Boolean query. Every batch of texts gets an inverted index of the trigrams
that the rules ask for; intersecting its postings leaves few candidates, and only
those are searched with the expression itself. A rule without mandatory trigrams
searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` (ASCII case rules) whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    # Runs of 16 or more are the same matches as all runs without the short ones.
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Published formats of well-known credentials.
KNOWN_FORMATS = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + KNOWN_FORMATS
# Sets of strings larger than this are not followed any further.
_MOST_STRINGS = 64
# Bytes of text whose trigrams are indexed at once.
_INDEXED_AT_ONCE = 8 << 20


def trigram_query(pattern: str) -> frozenset[frozenset[str]]:
    """The trigrams that a match of ``pattern`` must hold: any one of these sets, whole.

    Trigrams are lower-cased. An empty set among them means that nothing is mandatory.
    """
    return _simplest(_required(parser.parse(pattern, re.ASCII)))


def _simplest(options: set[frozenset[str]]) -> frozenset[frozenset[str]]:
    return frozenset(o for o in options if not any(other < o for other in options))


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def _required(items) -> set[frozenset[str]]:
    """Options for a sequence: trigrams of each run of parts whose strings can be listed."""
    options, run = {frozenset()}, {""}

    def both(left: set[frozenset[str]], right: set[frozenset[str]]) -> set[frozenset[str]]:
        joined = _simplest({a | b for a, b in product(left, right)})
        return set(joined) if len(joined) <= _MOST_STRINGS else left

    for item in items:
        strings = _strings([item])
        if strings is not None and len(strings) * len(run) <= _MOST_STRINGS:
            run = {a + b for a, b in product(run, strings)}
            continue
        options = both(options, {_trigrams(s) for s in run})
        run = strings if strings is not None else {""}
        op, value = item
        if strings is None and op is ops.SUBPATTERN:
            options = both(options, _required(value[3]))
        elif strings is None and op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] > 0:
            options = both(options, _required(value[2]))
        elif strings is None and op is ops.BRANCH:
            options = both(options, set().union(*map(_required, value[1])))
    return both(options, {_trigrams(s) for s in run})


def _indexed(code: int) -> str:
    """A character as the index holds it: its UTF-8 bytes, ASCII letters in lower case."""
    return chr(code).encode("utf-8", "surrogatepass").lower().decode("latin-1")


def _strings(items) -> set[str] | None:
    """All lower-cased strings that a sequence matches, or None if too many or unknown."""
    found = {""}
    for op, value in items:
        if op is ops.LITERAL:
            part = {_indexed(value)}
        elif op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
            part = {_indexed(code) for _, code in value}
        elif op is ops.SUBPATTERN:
            part = _strings(value[3])
        elif op is ops.BRANCH:
            parts = [_strings(option) for option in value[1]]
            part = None if None in parts else set().union(*parts)
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[1] in (1, value[0]) and value[1] <= 8:
            once = _strings(value[2])
            least, most = value[0], value[1]
            part = once and {"".join(p) for n in {least, most} for p in product(once, repeat=n)}
        else:
            part = None
        if part is None or len(part) * len(found) > _MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


class SecretFinder:
    """The rules, compiled, with their trigram queries."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.queries = [trigram_query(rule.pattern) for rule in rules]
        self.trigrams = sorted({t for query in self.queries for option in query for t in option})

    def candidates(self, texts: list[str]) -> np.ndarray:
        """Whether each rule (row) can match each text (column), by the inverted index."""
        postings = self._postings(texts)
        number = {trigram: i for i, trigram in enumerate(self.trigrams)}
        return np.array([
            np.any([
                np.all(postings[[number[t] for t in option]], axis=0) for option in query
            ], axis=0)
            for query in self.queries
        ]).reshape(len(self.rules), len(texts))

    def _postings(self, texts: list[str]) -> np.ndarray:
        postings = np.zeros((len(self.trigrams), len(texts)), bool)
        known = np.zeros(1 << 24, np.uint8)
        codes = [int.from_bytes(t.encode("latin-1", "replace")) for t in self.trigrams]
        known[codes] = 1
        first = 0
        while first < len(texts):
            parts, size = [], 0
            while first + len(parts) < len(texts) and (not parts or size < _INDEXED_AT_ONCE):
                parts.append(texts[first + len(parts)].encode("utf-8", "surrogatepass").lower())
                size += len(parts[-1]) + 2
            ends = np.cumsum([len(p) + 2 for p in parts])
            data = np.frombuffer(b"\0\0".join(parts), np.uint8)
            if len(data) > 2:
                code = data[:-2].astype(np.uint32) << np.uint32(16)
                code |= data[1:-1].astype(np.uint32) << np.uint32(8)
                code |= data[2:]
                at = np.flatnonzero(known[code])
                owner = first + np.searchsorted(ends, at, side="right")
                for row, trigram in enumerate(codes):
                    postings[row, owner[code[at] == trigram]] = True
            first += len(parts)
        return postings

    def find(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Per text the (kind, start, end) of each secret, by start and then in order of the rules."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for number, possible in enumerate(self.candidates(texts)):
            rule, search = self.rules[number], self.patterns[number].finditer
            for i in np.flatnonzero(possible):
                for match in search(texts[i]):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        found[i].append((match.start(), number, match.end()))
        return [
            [(self.rules[n].kind, start, end) for start, n, end in sorted(spans)] for spans in found
        ]


def secrets_in(text: str | Column = "text", rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of (kind, start, end) for each whole text, in code points, end exclusive.

    Null and empty texts give an empty array.
    """
    finder = SecretFinder(rules)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            spans = finder.find([text or "" for text in batch])
            yield pd.Series([
                [{"kind": k, "start": s, "end": e} for k, s, e in found] for found in spans
            ], dtype=object)

    return find(text)


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def scan_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets in every document: counts and a digest of the base kinds, and all spans.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the base spans
    written as ``kind:start:end`` and joined by commas) and spans, all of them
    written likewise.
    """
    found = read_table(spark, base_dir, "documents").select("doc_id", secrets_in().alias("found"))
    base = [rule.kind for rule in BASE_RULES]
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(_joined(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
    )


def mask_secrets(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The documents with every character of a secret replaced by ``*``.

    Null texts stay null, repeated rows stay repeated, and no documents give no rows.
    """
    finder = SecretFinder()

    @F.pandas_udf("string")
    def masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = finder.find([text or "" for text in batch])
            yield pd.Series([masked_text(text, spans) if spans else text for text, spans in zip(batch, found)], dtype=object)

    return documents.withColumn("text", masked("text"))


def masked_text(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with ``*`` for every character in ``spans``, which are ordered by start and may overlap."""
    parts, at = [], 0
    for _, start, end in spans:
        if end > at:
            parts += [text[at:start], "*" * (end - max(start, at))]
            at = end
    return "".join([*parts, text[at:]])
