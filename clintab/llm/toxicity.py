"""Toxicity scores from a sparse logistic regression learnt online (FTRL-proximal).

Features are the distinct hashed words, word pairs and pairs with one word
skipped of a text; single words also count by their first letters alone, which
their inflected forms share.  Each weight has its own learning rate, and the L1 penalty
leaves most weights at zero, so the model is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clintab.llm.labelled import held_out, training_texts
from clintab.llm.words import ALNUM, Words, distinct, mix, slices, split_words

BITS = 20
#: Lengths, in bytes, of the word beginnings that count as features.
STEMS = (4, 5, 6, 7)
#: Labelled texts the model learns from, about.
TRAINING_ROWS = 20_000
#: How often the learner sees each of them.
ROUNDS = 2
FOLDS, HELD_FOLD = 5, 0


@dataclass(frozen=True)
class Rates:
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 1.0


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts and the text each belongs to; repeats included."""
    h = words.hashes
    text = np.repeat(np.arange(len(words.splits) - 1), np.diff(words.splits))
    stems = [mix(words.prefixes(size) + np.uint64(size)) for size in STEMS]
    found, owner = [h, *stems], [text] * (1 + len(STEMS))
    for gap in (1, 2):
        same = text[:-gap] == text[gap:]
        found.append(mix(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:])[same])
        owner.append(text[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owner)


def _learn(texts: Iterator[tuple[np.ndarray, int]], rates: Rates) -> tuple[np.ndarray, float]:
    """Weights and intercept after one pass over the given (distinct features, label)."""
    size = (1 << BITS) + 1  # the last one is the intercept, free of penalties
    z, n = np.zeros(size), np.zeros(size)

    def weights(i: np.ndarray) -> np.ndarray:
        w = -np.sign(z[i]) * np.maximum(0, np.abs(z[i]) - rates.l1) / ((rates.beta + np.sqrt(n[i])) / rates.alpha + rates.l2)
        w[-1] = -z[-1] / ((rates.beta + np.sqrt(n[-1])) / rates.alpha)
        return w

    for features, label in texts:
        i = np.append(features, size - 1)
        w = weights(i)
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        z[i] += error - (np.sqrt(n[i] + error**2) - np.sqrt(n[i])) / rates.alpha * w
        n[i] += error**2
    w = weights(np.arange(size))
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, rates: Rates = Rates()) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from ``labels`` (doc_id, toxic): positions and values of the non-zero weights, and the intercept.

    At most about ``rows`` labelled texts are used, streamed ``ROUNDS`` times through one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> Iterator[tuple[np.ndarray, int]]:
            for batch in slices(batches):
                features, owner = _features(split_words(batch.column("text"), ALNUM, fold=True))
                key = distinct((owner << BITS) | features)
                splits = np.searchsorted(key, np.arange(batch.num_rows + 1) << BITS)
                for i, label in enumerate(batch.column("label").to_pylist()):
                    yield key[splits[i] : splits[i + 1]] & ((1 << BITS) - 1), label

        w, intercept = _learn(texts(), rates)
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(w[at], intercept))], ["at", "weight"])

    chosen = training_texts(docs, labels, "toxic", FOLDS, HELD_FOLD, rows, ROUNDS)
    model = chosen.mapInArrow(run, "at bigint, weight double").toArrow()
    at, w = (np.asarray(model.column(c)) for c in ("at", "weight"))
    return at[at >= 0], w[at >= 0], float(w[at < 0].sum())


def _scored(batch: pa.RecordBatch, dense: np.ndarray, intercept: float) -> np.ndarray:
    features, owner = _features(split_words(batch.column("text"), ALNUM, fold=True))
    active = dense[features] != 0
    key = distinct((owner[active] << BITS) | features[active])
    total = intercept + np.bincount(key >> BITS, dense[key & ((1 << BITS) - 1)], batch.num_rows)
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], below: float | None = None) -> DataFrame:
    """doc_id and ``score``, the probability that the text is toxic, for each row of ``docs``.

    With ``below``, returns the rows of ``docs`` that score less instead, as
    they are.  Null and empty texts get the score of a text without features;
    repeated rows and null doc_ids get a row each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, w, intercept = shared.value
        dense = np.zeros(1 << BITS)
        dense[at] = w
        for batch in slices(batches):
            p = _scored(batch, dense, intercept)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p)], ["doc_id", "score"]) if below is None else batch.filter(pa.array(p < below))

    if below is not None:
        return docs.mapInArrow(run, docs.schema)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labelled documents and score all: doc_id, held_out, score, predicted."""
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id"), FOLDS, HELD_FOLD).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is less likely toxic than not."""
    return score(docs, train(docs, labels), below=0.5)
