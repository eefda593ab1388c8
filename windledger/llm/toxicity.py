"""Toxicity scores from a linear classifier over character n-grams.

The features of a text are the distinct hashed character n-grams it holds. Each
is scaled by its naive Bayes log-count ratio, the log of how much more often it
occurs in toxic than in other labelled texts, and a logistic regression is
fitted on the scaled features. Words common to both classes get a ratio near
zero and so stay silent even in very long texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .ngrams import NgramHasher
from .tables import read_table

NGRAM_SIZES = (2, 3, 4)
HASH_BITS = 18
# The classifier is fitted on at most this many labelled texts.
TRAINING_ROWS = 10_000
# N-grams that each thread of the fit takes at once; more take more memory.
NGRAMS_IN_BLOCK = 250_000
FIT_THREADS = 4
STEPS = 60
STEP_SIZE = 0.02
PENALTY = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each n-gram bucket, and the log-odds of a text without any."""

    hasher: NgramHasher
    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """How likely the text is toxic, from 0 to 1. None counts as empty."""
        odds = self.intercept + float(self.weights[self.hasher.distinct(text)].sum())
        return float(1.0 / (1.0 + np.exp(-np.clip(odds, -500, 500))))


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model on ``documents`` (doc_id, text) marked by ``labels`` (doc_id, toxic).

    At most ``training_rows`` labelled texts take part, chosen by a hash of doc_id, so
    reruns choose the same. Rows with a null doc_id or label are ignored; of
    contradicting labels the toxic one holds. Without labels of both classes every text
    later scores the share of toxic labels, 0 if there are none.
    """
    hasher = NgramHasher(NGRAM_SIZES, HASH_BITS)
    marked = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )

    @F.pandas_udf("binary")
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda text: _packed(hasher.distinct(text)))

    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(marked), "doc_id")
        .select("doc_id", "toxic", features("text").alias("features"))
        .limit(training_rows)  # an id can have several texts
        .toArrow()
    )
    order = np.argsort(np.asarray(rows["doc_id"]), kind="stable")
    toxic = np.asarray(rows["toxic"], float)[order]
    found = [_unpacked(rows["features"][int(i)].as_buffer()) for i in order]
    del rows
    return ToxicityModel(hasher, *_fit(found, toxic, 1 << HASH_BITS))


def _packed(buckets: np.ndarray) -> bytes:
    """Buckets in order as the small steps between them, which compress well on their way."""
    return zlib.compress(np.diff(np.sort(buckets), prepend=np.uint32(0)).astype(np.uint32).tobytes(), 1)


def _unpacked(packed: pa.Buffer) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(packed), np.uint32), dtype=np.uint32)


class _Block:
    """The n-grams of some texts, each text after the other, held once."""

    def __init__(self, found: list[np.ndarray]):
        self.lengths = np.array([len(x) for x in found])
        self.ngrams = np.concatenate(found)
        self.texts = np.flatnonzero(self.lengths)
        self.text_starts = (np.cumsum(self.lengths) - self.lengths)[self.texts]

    def sum_of_texts(self, of_ngrams: np.ndarray) -> np.ndarray:
        """For each text, the sum of ``of_ngrams`` over the n-grams it holds."""
        total = np.zeros(len(self.lengths))
        if len(self.texts):
            total[self.texts] = np.add.reduceat(of_ngrams[self.ngrams], self.text_starts)
        return total

    def add_to_ngrams(self, total: np.ndarray, of_texts: np.ndarray) -> None:
        """Add to each n-gram's ``total`` the sum of ``of_texts`` over the texts that hold it."""
        total += np.bincount(self.ngrams, np.repeat(of_texts, self.lengths), len(total))


def _fit(found: list[np.ndarray], toxic: np.ndarray, buckets: int) -> tuple[np.ndarray, float]:
    """Weights and intercept from the n-grams ``found`` in each text. Empties ``found`` on the way."""
    rows = len(toxic)
    share = float(toxic.mean()) if rows else 0.0
    if share in (0.0, 1.0):
        return np.zeros(buckets, np.float32), 500.0 if share else -500.0
    # Whole texts, together about as many n-grams as a block may hold.
    ends = np.cumsum([len(x) for x in found])
    cuts = np.searchsorted(ends, np.arange(NGRAMS_IN_BLOCK, ends[-1], NGRAMS_IN_BLOCK)) + 1
    spans = [(a, b) for a, b in zip([0, *cuts], [*cuts, rows]) if a < b]
    blocks = []
    for a, b in reversed(spans):
        blocks.append((_Block(found[a:b]), toxic[a:b]))
        del found[a:]  # the block holds them now
    blocks.reverse()
    in_toxic, in_other = np.ones(buckets), np.ones(buckets)
    for block, labels in blocks:
        block.add_to_ngrams(in_toxic, labels)
        block.add_to_ngrams(in_other, 1 - labels)
    ratio = np.log((in_toxic / in_toxic.sum()) / (in_other / in_other.sum()))

    def error_of(part: tuple[_Block, np.ndarray], scaled: np.ndarray, intercept: float) -> tuple[np.ndarray, float]:
        block, labels = part
        odds = intercept + block.sum_of_texts(scaled)
        error = 1.0 / (1.0 + np.exp(-np.clip(odds, -500, 500))) - labels
        slope = np.zeros(buckets)
        block.add_to_ngrams(slope, error)
        return slope, float(error.sum())

    # Full-batch logistic regression with Adam's step sizes.
    weights, mean, spread = (np.zeros(buckets) for _ in range(3))
    intercept = float(np.log(share / (1 - share)))
    with ThreadPoolExecutor(FIT_THREADS) as threads:
        for step in range(1, STEPS + 1):
            one = partial(error_of, scaled=weights * ratio, intercept=intercept)
            slope, missed = np.zeros(buckets), 0.0
            for part_slope, part_missed in threads.map(one, blocks):
                slope += part_slope
                missed += part_missed
            slope = ratio * slope / rows + PENALTY * weights
            mean = 0.9 * mean + 0.1 * slope
            spread = 0.99 * spread + 0.01 * slope**2
            weights -= STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
            intercept -= 0.5 * missed / rows
    return (weights * ratio).astype(np.float32), intercept


def toxicity_score(model: ToxicityModel, text: str | Column = "text") -> Column:
    """The model's score of each whole text; null and empty texts get the base score."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(model.score).astype(float)

    return score(text)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them.

    Returns doc_id, held_out (whether the document's label was kept from the
    fit), score and predicted (1 from a score of 0.5). Repeated documents give
    repeated rows.
    """
    documents = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic")
    model = learn_toxicity(documents, labels.where(~_held_out()))
    return documents.select(
        "doc_id", _held_out().alias("held_out"), toxicity_score(model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def reject_toxic(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The documents that a model learned from all labels does not call toxic."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic")
    model = learn_toxicity(documents, labels)
    return documents.where(toxicity_score(model) < 0.5)
