"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own shape, that of the lines
beside it and the label of the line before.  The line marginals of the
forward-backward pass, weighted by line length, give the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clintab.llm.labelled import held_out, training_texts
from clintab.llm.words import slices, split_words, text_bytes

#: Labelled texts the model learns from, about.
TRAINING_ROWS = 20_000
FOLDS, HELD_FOLD = 4, 2
THRESHOLD = 0.7
#: How often they are streamed through the training task.
ROUNDS = 4
_BATCH, _STEP = 24, 0.1

_B = np.arange(256)
_SHAPES = np.stack([
    (_B >= 65) & (_B <= 90), (_B >= 97) & (_B <= 122), (_B >= 48) & (_B <= 57),
    np.isin(_B, [*b".,;:'\"()-"]), np.isin(_B, [*b"!?"]), np.isin(_B, [*b"#$%&*+/<=>@[\\]^_`{|}~"]), np.isin(_B, [*b" \t\r\x0b\x0c"]),
])
N_OWN = len(_SHAPES) + 9
N_FEATURES = 3 * N_OWN + 1


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with those of its neighbours, line lengths, and the splits between texts.

    A text without line breaks, an empty one too, is one line.
    """
    data, bounds = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    splits = np.searchsorted(breaks, bounds) + np.arange(len(bounds))
    end = np.append(start[1:], len(data))
    length = end - start
    closed = np.ones(len(start), bool)
    closed[splits[1:] - 1] = False  # a text's last line has no line break
    length = length - closed

    totals = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[np.append(start, len(data))])
    shares = [totals(shape[data]) / np.maximum(1, length) for shape in _SHAPES]
    words = split_words(texts, fold=True)
    line = np.searchsorted(start, words.start, "right") - 1
    n = np.bincount(line, minlength=len(start))
    order = np.lexsort((words.hashes, line))
    new = np.ones(len(order), bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (line[order][1:] != line[order][:-1])
    distinct = np.bincount(line[order][new], minlength=len(start)) / np.maximum(1, n)
    twins = np.bincount(line[1:][(words.hashes[1:] == words.hashes[:-1]) & (line[1:] == line[:-1])], minlength=len(start)) / np.maximum(1, n)
    final = data[np.maximum(start, start + length - 1).clip(0, max(0, len(data) - 1))] if len(data) else np.zeros(len(start), np.uint8)
    own = np.stack([
        *shares, distinct, twins, length == 0, n < 4, np.log1p(n) / 5, np.minimum(length / np.maximum(1, n), 20) / 10,
        np.isin(final, [*b".!?"]) & (length > 0), np.sqrt(shares[5]), np.sqrt(twins),
    ], axis=1).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[splits[:-1]] = 0
    after[splits[1:] - 1] = 0
    return np.concatenate([own, before, after, np.ones((len(own), 1), np.float32)], axis=1), length, splits


def marginals(lift: np.ndarray, turn: np.ndarray, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and that of each pair of labels with the line before.

    ``lift`` is how much a line's own features favour good over bad, ``turn``
    the 2 x 2 scores of label changes.  All texts advance together, longest first.
    """
    sizes = np.diff(splits)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = splits[:-1][order], sizes[order]
    alive = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    local = np.stack([np.zeros(len(lift)), lift], axis=1)
    ahead, back = local.copy(), np.zeros_like(local)
    for t in range(1, len(alive)):
        at = first[: alive[t]] + t
        s = ahead[at - 1][:, :, None] + turn
        s = np.logaddexp(s[:, 0], s[:, 1]) + local[at]
        ahead[at] = s - s.max(axis=1, keepdims=True)
    for t in range(len(alive) - 1, 0, -1):
        at = first[: alive[t]] + t
        s = (back[at] + local[at])[:, None, :] + turn
        s = np.logaddexp(s[:, :, 0], s[:, :, 1])
        back[at - 1] = s - s.max(axis=1, keepdims=True)
    odds = (ahead + back) @ [-1, 1]
    good = 1 / (1 + np.exp(-np.clip(odds, -35, 35)))
    pairs = np.zeros((len(lift), 2, 2))
    later = np.ones(len(lift), bool)
    later[splits[:-1]] = False
    i = np.flatnonzero(later)
    joint = ahead[i - 1][:, :, None] + turn + (local[i] + back[i])[:, None, :]
    joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
    pairs[i] = joint / joint.sum(axis=(1, 2), keepdims=True)
    return good, pairs


def _doc_logit(good: np.ndarray, length: np.ndarray, splits: np.ndarray) -> np.ndarray:
    weight = length + 1.0
    mean = np.add.reduceat(good * weight, splits[:-1]) / np.add.reduceat(weight, splits[:-1])
    mean = np.clip(mean, 1e-4, 1 - 1e-4)
    return np.log(mean / (1 - mean))


def fit(pieces: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], rounds: int) -> np.ndarray | None:
    """Weights, the four label-change scores and the two calibration values, in one vector; None without texts.

    ``pieces`` are line features, line lengths, splits between texts and labels
    of a few texts each, all texts ``rounds`` times over; one piece is held at a
    time.  Each line learns its document's label, every document with equal
    weight; a logistic curve over the line average, as it was when a document
    was last met, is then fitted to the documents' labels.
    """
    w, seen = np.zeros(N_FEATURES + 4), np.full(N_FEATURES + 4, 1e-6)
    logits, labels = [], []
    for features, length, splits, label in pieces:
        for i in range(0, len(label), _BATCH):
            y_doc = label[i : i + _BATCH]
            a, b = splits[i], splits[i + len(y_doc)]
            x, own = features[a:b], splits[i : i + len(y_doc) + 1] - a
            sizes = np.diff(own)
            y, share = np.repeat(y_doc, sizes), np.repeat(1 / sizes, sizes)
            good, pairs = marginals(x @ w[:N_FEATURES], w[N_FEATURES:].reshape(2, 2), own)
            logits.append(_doc_logit(good, length[a:b], own))
            labels.append(y_doc)
            missed = -pairs
            later = np.ones(len(y), bool)
            later[own[:-1]] = False
            missed[later, y[later], y[later]] += 1
            gradient = np.append(x.T @ ((y - good) * share), (missed * share[:, None, None]).sum(axis=0)) / len(y_doc) - 1e-4 * w
            seen += gradient**2
            w += _STEP * gradient / np.sqrt(seen)
    if not labels:
        return None
    logit, label = np.concatenate(logits), np.concatenate(labels)
    last = len(label) - len(label) // rounds
    logit, label, curve = logit[last:], label[last:], np.array([1.0, 0.0])
    x = np.stack([logit, np.ones_like(logit)], axis=1)
    for _ in range(30):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -35, 35)))
        curve = curve + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-1 * np.eye(2), x.T @ (label - p) - 1e-1 * (curve - [1, 0]))
    return np.concatenate([w, curve])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn from ``labels`` (doc_id, quality); without any labels every text scores even.

    At most about ``rows`` labelled texts are used, streamed ``ROUNDS`` times through one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit(((*line_features(b.column("text")), np.asarray(b.column("label"))) for b in slices(batches)), ROUNDS)
        if model is not None:
            yield pa.RecordBatch.from_arrays([pa.array([model.tolist()])], ["model"])

    chosen = training_texts(docs, labels, "quality", FOLDS, HELD_FOLD, rows, ROUNDS)
    found = chosen.mapInArrow(run, "model array<double>").collect()
    return np.array(found[0][0]) if found else np.zeros(N_FEATURES + 6)


def score(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """doc_id and ``score``, the probability that the text is of good quality, for each row of ``docs``.

    Null and empty texts are one empty line; repeated rows and null doc_ids get
    a row each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, turn, curve = model[:N_FEATURES], model[N_FEATURES:-2].reshape(2, 2), model[-2:]
        for batch in slices(batches):
            x, length, splits = line_features(batch.column("text"))
            logit = _doc_logit(marginals(x @ w, turn, splits)[0], length, splits)
            p = 1 / (1 + np.exp(-np.clip(curve[0] * logit + curve[1], -35, 35)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labelled documents and score all: doc_id, held_out, score, predicted."""
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id"), FOLDS, HELD_FOLD).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
