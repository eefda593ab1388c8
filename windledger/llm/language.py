"""Language identification by sparse multinomial logistic regression.

A text becomes the TF-IDF vector of its hashed character n-grams. Weights are
trained online with follow-the-regularised-leader, whose elastic-net penalty
leaves most of them at exactly zero, and the probabilities are then calibrated
with one temperature on texts kept from the training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .ngrams import NgramHasher
from .tables import read_table, saved

NGRAM_SIZES = (1, 2, 3)
HASH_BITS = 15
# The weights are fitted on at most this many texts of each language.
ROWS_PER_LANGUAGE = 1_500
# A language may hold most documents; its texts are chosen in this many parts.
PARTS = 64
EPOCHS = 2
LEARNING_RATE = 0.5
L1 = 0.02
L2 = 0.1
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the idf of each n-gram bucket, weights by bucket and language."""

    hasher: NgramHasher
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability.

        A text that is None or has no letter is ``und`` with probability 0, as
        is every text if no language was learned.
        """
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        counts = np.bincount(self.hasher.buckets(text), minlength=len(self.idf))
        vector = counts * self.idf
        vector /= max(np.sqrt(vector @ vector), 1e-12)
        chances = _softmax((vector @ self.weights + self.intercepts) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def learn_languages(
    documents: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE
) -> LanguageModel:
    """Fit a model on ``documents`` (doc_id, text, lang).

    Document frequencies cover all rows with text and a language. The weights
    are fitted on at most ``rows_per_language`` of them for each language,
    chosen by a hash of doc_id; a fifth of those only calibrates.
    """
    hasher = NgramHasher(NGRAM_SIZES, HASH_BITS)
    known = documents.where("text is not null and lang is not null").select("doc_id", "text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(1 << HASH_BITS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                total[hasher.distinct(text.as_py())] += 1
            rows += batch.num_rows
        buckets = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(buckets, -1)), pa.array(np.append(total[buckets], rows))],
            ["bucket", "n"],
        )

    counted = (
        known.select("text")
        .mapInArrow(frequencies, "bucket long, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
        .set_index("bucket")["n"]
    )
    idf = np.full(1 << HASH_BITS, np.log(1.0 + counted.get(-1, 0)) + 1.0)
    seen = counted[counted.index >= 0]
    idf[seen.index] = np.log((1.0 + counted.get(-1, 0)) / (1.0 + seen.to_numpy())) + 1.0

    @F.pandas_udf("binary")
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda text: np.stack(np.unique(hasher.buckets(text), return_counts=True)).astype(np.uint32).tobytes())

    order = F.xxhash64("doc_id")
    # The first of each language are among the first of its parts.
    part = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(PARTS))
    chosen = known.where("doc_id is not null").select("doc_id", "lang").distinct().withColumn("part", part)
    for group in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(order, "doc_id"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= rows_per_language)
    chosen = saved(chosen.select("doc_id", "lang"), "languages")
    rows = (
        known.join(F.broadcast(chosen), ["doc_id", "lang"])
        .select(order.alias("place"), "doc_id", "lang", features("text").alias("features"))
        .limit(max(1, chosen.count()))  # an id can have several texts
        .toArrow()
        .sort_by([("place", "ascending"), ("doc_id", "ascending"), ("lang", "ascending")])
    )
    names = rows["lang"].to_pylist()
    languages = tuple(sorted(set(names)))
    truth = np.array([languages.index(name) for name in names], int)
    vectors = []
    for value in rows["features"]:
        buckets, counts = np.frombuffer(value.as_buffer(), np.uint32).reshape(2, -1)
        x = counts * idf[buckets]
        vectors.append((buckets, x / max(np.sqrt(x @ x), 1e-12)))
    held = np.arange(len(truth)) % 5 == 4
    weights, intercepts = _follow_the_leader(
        [v for v, h in zip(vectors, held) if not h], truth[~held], len(idf), len(languages)
    )
    logits = np.array([x @ weights[b] + intercepts for (b, x), h in zip(vectors, held) if h])
    return LanguageModel(
        hasher, languages, idf, weights, intercepts, _temperature(logits, truth[held])
    )


def _follow_the_leader(
    vectors: list[tuple[np.ndarray, np.ndarray]], truth: np.ndarray, buckets: int, languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and intercepts; the intercepts are the weights of a feature that is always 1."""
    leader = np.zeros((buckets + 1, languages))
    squares = np.zeros((buckets + 1, languages))

    def solved(rows) -> np.ndarray:
        z = leader[rows]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0.0)
        return -shrunk / ((1.0 + np.sqrt(squares[rows])) / LEARNING_RATE + L2)

    for _ in range(EPOCHS):
        for (found, x), language in zip(vectors, truth):
            rows, values = np.append(found, buckets), np.append(x, 1.0)
            weights = solved(rows)
            error = _softmax(values @ weights)
            error[language] -= 1.0
            slope = values[:, None] * error
            grown = squares[rows] + slope**2
            leader[rows] += slope - (np.sqrt(grown) - np.sqrt(squares[rows])) / LEARNING_RATE * weights
            squares[rows] = grown
    weights = solved(slice(None))
    return weights[:-1], weights[-1]


def _temperature(logits: np.ndarray, truth: np.ndarray) -> float:
    """The divisor of the logits under which the held-out languages are likeliest."""
    if not len(truth):
        return 1.0
    choices = np.geomspace(0.05, 20.0, 121)

    def surprise(t: float) -> float:
        chances = _softmax(logits / t)[np.arange(len(truth)), truth]
        return float(-np.log(np.maximum(chances, 1e-12)).mean())

    return float(min(choices, key=surprise))


def language_of(model: LanguageModel, text: str | Column = "text") -> Column:
    """Struct of ``lang_pred`` and ``score`` for each whole text."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.predict(text) for text in batch], columns=["lang_pred", "score"])

    return predict(text)


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    Returns doc_id, held_out (whether the document was kept from the fit),
    lang_pred and score, its calibrated probability.
    """
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(documents.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), language_of(model).alias("found")
    ).select("doc_id", "held_out", "found.lang_pred", "found.score")
