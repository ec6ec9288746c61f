"""Quality rules: simple text measures and a classifier trained on labelled documents.

The classifier is a logistic regression on hashed word and character n-grams. A document's
score is the mean weight of its word n-grams plus that of its character n-grams, so scoring a
batch takes a few array operations and treats texts of any length alike. The scores are turned
into probabilities on labelled documents that the training did not see.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfold.llm.storage import stored
from payfold.llm.words import WordHasher, mix, slices, text_bytes, windows

# Most labelled documents that the classifier is fitted on, chosen by a hash of their ids.
TRAINING_ROWS = 6000
BLOCK_FEATURES = 1 << 19
FEATURE_BITS = 16
CHAR_WIDTHS = (2, 4)
WORD_WIDTHS = (1, 2)
KEEP_FROM = 0.5
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_CHAR_STEPS = mix(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)


class Model(NamedTuple):
    """Weights per hashed feature, and the line that turns scores into log odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.offset, -50, 50)))


class Grams:
    """The n-gram features of a batch: families of hashed n-grams with their bounds per text."""

    def __init__(self):
        self.hasher = WordHasher(fold_case=False)

    def families(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(feature, first, end)`` per family; a text's features lie from ``first`` to ``end``."""
        ends, words, _, _ = self.hasher.words(column)
        raw, bytes_to = text_bytes(column)
        lead = (raw & 0xC0) != 0x80
        chars_to = np.append(0, np.cumsum(lead))[bytes_to]
        codes = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        family = 0
        for widths, values, bounds in ((WORD_WIDTHS, words, ends), (CHAR_WIDTHS, codes, chars_to)):
            for width in widths:
                n = max(0, len(values) - width + 1)
                if values is words:
                    grams = windows(words, width)
                else:
                    grams = np.zeros(n, np.uint64)
                    for k in range(width):
                        grams += values[k:k + n] * _CHAR_STEPS[k]
                    grams = mix(grams)
                feature = (grams >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) + (family << FEATURE_BITS)
                first = np.minimum(bounds[:-1], n)
                yield feature, first, np.maximum(first, np.minimum(bounds[1:] - width + 1, n))
                family += 1

    def scores(self, column: pa.Array, weights: np.ndarray) -> np.ndarray:
        total = np.zeros(len(column))
        for feature, first, end in self.families(column):
            sums = np.append(0.0, np.cumsum(weights[feature]))
            total += (sums[end] - sums[first]) / np.maximum(end - first, 1)
        return total


class Sample:
    """Features of the training documents, worked on in blocks to keep the arrays small.

    ``rows`` gives each document's features and their shares; it is read once, block by block.
    """

    def __init__(self, rows: Iterable[tuple[np.ndarray, np.ndarray]]):
        self.blocks = []
        lo, held, size = 0, [], 0
        for row in rows:
            if held and size + len(row[0]) > BLOCK_FEATURES:
                lo, held, size = self._close(lo, held), [], 0
            held.append(row)
            size += len(row[0])
        if held:
            self._close(lo, held)

    def _close(self, lo: int, held: list[tuple[np.ndarray, np.ndarray]]) -> int:
        features, shares = zip(*held)
        hi = lo + len(held)
        self.blocks.append((lo, hi, np.array([len(f) for f in features]), np.concatenate(features),
                            np.concatenate(shares)))
        return hi

    def __iter__(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """``(lo, hi, row, feature, share)`` per block of the documents from ``lo`` to ``hi``."""
        for lo, hi, lengths, feature, share in self.blocks:
            yield lo, hi, np.repeat(np.arange(hi - lo, dtype=np.int32), lengths), feature, share

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(row, share * weights[feature], hi - lo)
                               for lo, hi, row, feature, share in self])

    def fit(self, labels: np.ndarray, weight: np.ndarray, size: int, steps: int = 60) -> tuple[np.ndarray, float]:
        """Logistic regression by full-batch steps scaled per feature, with a small penalty."""
        weights, bias, seen, seen_bias = np.zeros(size), 0.0, np.full(size, 1e-12), 1e-12
        for _ in range(steps):
            scores = self.scores(weights) + bias
            error = (1 / (1 + np.exp(-np.clip(scores, -50, 50))) - labels) * weight
            slope = 1e-7 * weights
            for lo, hi, row, feature, share in self:
                slope += np.bincount(feature, share * error[lo:hi][row], size)
            seen += slope ** 2
            seen_bias += error.sum() ** 2
            weights -= 2.0 * slope / np.sqrt(seen)
            bias -= 0.2 * error.sum() / np.sqrt(seen_bias)
        return weights, bias


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text",
          quality: str = "quality") -> Model | None:
    """Fit the classifier on documents labelled 1 (good) or 0; null without both labels.

    At most TRAINING_ROWS labelled ids are used. A fifth of them only calibrates.
    """
    chosen = (labels.select(labels[id_col].alias("_id"), labels[quality].cast("int").alias("_good"))
              .where("_id is not null and _good in (0, 1)").groupBy("_id").agg(F.min("_good").alias("_good"))
              .orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_ROWS))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams()
        for batch in slices(batches, 1):
            own = [[] for _ in range(len(batch))]
            for feature, first, end in grams.families(batch.column(1)):
                for i, (a, b) in enumerate(zip(first, end)):
                    f, n = np.unique(feature[a:b], return_counts=True)
                    own[i].append((f.astype(np.int32), (n / max(1, b - a)).astype(np.float32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([np.concatenate([f for f, _ in x]).tobytes() for x in own]),
                 pa.array([np.concatenate([s for _, s in x]).tobytes() for x in own])],
                ["place", "good", "features", "shares"])

    # The chosen ids are bounded by TRAINING_ROWS, so every task can hold them.
    sample = (docs.select(docs[id_col].alias("_id"), docs[text].alias("_text"))
              .join(F.broadcast(chosen), "_id").select(F.monotonically_increasing_id(), "_text", "_good")
              .mapInArrow(counted, "place bigint, good int, features binary, shares binary"))
    good_rows = []

    def fetched() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # An iterator holds one partition at a time here, not the whole sample.
        for row in stored(sample).orderBy("place").toLocalIterator():
            good_rows.append(row["good"])
            yield np.frombuffer(row["features"], np.int32), np.frombuffer(row["shares"], np.float32)

    rows = Sample(fetched())
    good = np.array(good_rows, np.int32)
    if len(np.unique(good)) < 2:
        return None
    held = np.arange(len(good)) % 5 == 4
    balance = np.where(good == 1, 0.5 / max(1, good.sum()), 0.5 / max(1, (1 - good).sum()))
    size = (len(WORD_WIDTHS) + len(CHAR_WIDTHS)) << FEATURE_BITS
    weights, bias = rows.fit(good, np.where(held, 0, balance), size)
    scores = rows.scores(weights) + bias
    if len(np.unique(good[held])) < 2:
        return Model(weights, 1.0, float(bias))
    slope, offset = _calibrated(scores[held], good[held])
    return Model(weights, slope, float(slope * bias + offset))


def _calibrated(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that fit the labels' probabilities, with smoothed labels (Platt)."""
    n1, n0 = good.sum(), (1 - good).sum()
    target = np.where(good == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack([scores, np.ones(len(scores))])
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -50, 50)))
        change = np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 1e-6 * np.eye(2), x @ (p - target))
        line = line - np.clip(change, -1, 1)
    return float(max(line[0], 1e-3)), float(line[1])


def _repeated_words(words: np.ndarray) -> int:
    """Words that lie in a run of REPEAT_WINDOW words found more than once in the text."""
    runs = windows(words, REPEAT_WINDOW)
    if len(runs) < 2:
        return 0
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    twice = np.flatnonzero(times[which] > 1)
    if not len(twice):
        return 0
    cover = np.zeros(len(words) + 1, np.int64)
    cover[twice] += 1
    cover[twice + REPEAT_WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(cover)))


def _repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    if not text or "\n" not in text:
        return 0
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def measure(column: pa.Array, grams: Grams, model: Model | None) -> dict[str, pa.Array]:
    """The measures and verdicts of a column of texts, as ``judge`` names them."""
    ends, words, _, _ = grams.hasher.words(column)
    raw, bytes_to = text_bytes(column)
    upto = lambda flags: np.diff(np.append(0, np.cumsum(flags))[bytes_to])
    n_words = np.diff(ends)
    repeated = np.array([_repeated_words(words[a:b]) for a, b in zip(ends, ends[1:])], np.int64)
    failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n_words)
    good = model and model.probability(grams.scores(column, model.weights))
    return {"n_words": pa.array(n_words, pa.int64()),
            "word_chars": pa.array(upto(((raw & 0xC0) != 0x80) & ~_WHITE[raw]), pa.int64()),
            "n_symbols": pa.array(upto(_SYMBOL[raw]), pa.int64()),
            "n_dup_lines": pa.array([_repeated_lines(t) for t in column.to_pylist()], pa.int64()),
            "n_repeat_words": pa.array(repeated, pa.int64()), "base_failed": pa.array(failed),
            "p_good": pa.array([None] * len(column) if good is None else good, pa.float64()),
            "kept": pa.array(~failed if good is None else ~failed & (good >= KEEP_FROM))}


def judge(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict of every document.

    ``(id_col, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    p_good, kept)``. A document fails the base rules with fewer than LEAST_WORDS words or if
    more than MOST_REPEATED_PERCENT of its words are repeated; others are kept from a
    probability of KEEP_FROM. Null and empty texts have no words and fail. Without a model
    ``p_good`` is null and the base rules decide alone. Repeated rows give repeated results,
    an empty table an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams()
        for batch in slices(batches, 1):
            found = measure(batch.column(1), grams, shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.values()], [id_col, *found])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(
        rows, f"`{id_col}` {kind}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
              "n_repeat_words bigint, base_failed boolean, p_good double, kept boolean")


def good_documents(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """The rows that ``judge`` keeps, with all columns of ``docs``."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams()
        for batch in slices(batches, place):
            yield batch.filter(measure(batch.column(place), grams, shared.value)["kept"])

    return docs.mapInArrow(rows, docs.schema)
