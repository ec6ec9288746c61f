"""Ranked search of many texts at once: the documents that share the rarest terms with each.

Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z
lower-cased. A first scan counts documents and terms. In a second one every document's impacts, the
parts of its scores that do not depend on the text searched for, are folded into a sketch: terms
are hashed to places, and a place keeps its largest impact. Sketches of many documents times the
term weights of many searched texts give upper bounds of all scores in one matrix product. Only the
documents with the highest bounds are then scored exactly, until the next bound is below the
last place of the results so far.

Each task keeps a few results for each searched text; these are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfold.llm.storage import stored
from payfold.llm.words import WordHasher, slices

SKETCH_BITS = 10
BLOCK_ITEMS = 1024
# Documents scored at a time, from the highest bound on.
STEP = 32
_APART = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


class Searched:
    """A block of searched texts: their distinct terms and which of them each text holds."""

    def __init__(self, texts: list[str | None]):
        ends, hashes, _, _ = WordHasher(apart=_APART).words(pa.array(texts, pa.string()))
        self.terms = np.unique(hashes)
        self.own = [np.searchsorted(self.terms, np.unique(hashes[a:b])) for a, b in zip(ends, ends[1:])]

    def found(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of hashes that are searched terms, and which terms they are."""
        if not len(self.terms):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        hits = np.flatnonzero(self.terms[at] == hashes)
        return hits, at[hits]


def _terms(searched: Searched, hasher: WordHasher, texts: pa.Array):
    """Terms per document, and ``(document, term, occurrences)`` of the searched ones, sorted."""
    ends, hashes, _, _ = hasher.words(texts)
    hits, term = searched.found(hashes)
    document = np.searchsorted(ends, hits, "right") - 1
    pairs, times = np.unique(document * max(1, len(searched.terms)) + term, return_counts=True)
    return np.diff(ends), pairs, times


def corpus_counts(docs: DataFrame, text: str, searched: Searched) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each searched term."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, width = WordHasher(apart=_APART), len(searched.terms)
        total = np.zeros(width + 2, np.int64)
        for batch in slices(batches, 0):
            lengths, pairs, _ = _terms(searched, hasher, batch.column(0))
            total[:width] += np.bincount(pairs % max(1, width), minlength=max(1, width))[:width]
            total[width:] += (lengths > 0).sum(), lengths.sum()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "n"])

    total = np.zeros(len(searched.terms) + 2, np.int64)
    for r in docs.select(text).mapInArrow(counts, "place bigint, n bigint").groupBy("place").agg(
            F.sum("n").alias("n")).toLocalIterator():
        total[r["place"]] = r["n"]
    return int(total[-2]), int(total[-1]), total[:-2]


class Ranker:
    """Scores batches of documents and keeps the best of each searched text."""

    def __init__(self, searched: Searched, documents: int, terms: int, holding: np.ndarray, top: int):
        self.searched, self.documents, self.corpus_terms, self.top = searched, documents, max(1, terms), top
        self.hasher = WordHasher(apart=_APART)
        self.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
                                for df in holding.tolist()], np.int64)
        self.place = (searched.terms >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
        self.wanted = np.zeros((1 << SKETCH_BITS, len(searched.own)))
        for k, own in enumerate(searched.own):
            np.add.at(self.wanted[:, k], self.place[own], self.weight[own])
        self.best: list[list[tuple]] = [[] for _ in searched.own]

    def add(self, ids: pa.Array, texts: pa.Array) -> None:
        lengths, pairs, times = _terms(self.searched, self.hasher, texts)
        if not len(pairs):
            return
        document, term = np.divmod(pairs, len(self.searched.terms))
        damping = 10 + 90 * lengths[document] * self.documents // self.corpus_terms
        impact = 1_000_000_000 * times // (1000 * times + 8 * damping)
        sketch = np.zeros((len(ids), 1 << SKETCH_BITS))
        np.maximum.at(sketch, (document, self.place[term]), impact)
        bounds = sketch @ self.wanted
        for k, own in enumerate(self.searched.own):
            order = np.flatnonzero(bounds[:, k] >= max(1, self._least(k)))
            order = order[np.argsort(-bounds[order, k], kind="stable")]
            for at in range(0, len(order), STEP):
                some = order[at:at + STEP]
                if bounds[some[0], k] < self._least(k):
                    break
                self._score(k, own, some, pairs, impact, ids)

    def _least(self, k: int) -> int:
        """The score that a document must reach to be among the best."""
        return -self.best[k][-1][0] if len(self.best[k]) == self.top else 0

    def _score(self, k, own, some, pairs, impact, ids) -> None:
        keys = some[:, None] * len(self.searched.terms) + own
        at = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
        scores = np.where(pairs[at] == keys, self.weight[own] * impact[at], 0).sum(axis=1)
        named = zip(scores.tolist(), ids.take(pa.array(some)).to_pylist())
        new = [(-score, i is None, i) for score, i in named if score > 0]
        key = lambda x: x if not x[1] else x[:2]
        self.best[k] = sorted(self.best[k] + new, key=key)[:self.top]


def _block_results(docs: DataFrame, id_col: str, text: str, texts: list[str | None], top: int) -> DataFrame:
    """``(place, id, score)``: candidates for the best documents of the texts at each place."""
    searched = Searched(texts)
    shared = docs.sparkSession.sparkContext.broadcast((searched, *corpus_counts(docs, text, searched), top))
    kind = docs.schema[id_col].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranker, id_type = Ranker(*shared.value), None
        for batch in slices(batches, 1):
            id_type = batch.column(0).type
            ranker.add(batch.column(0), batch.column(1))
        found = [(k, x[2], -x[0]) for k, own in enumerate(ranker.best) for x in own]
        if found:
            place, ids, scores = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place, pa.int32()), pa.array(ids, id_type), pa.array(scores, pa.int64())],
                ["place", "id", "score"])

    return docs.select(id_col, text).mapInArrow(rows, f"place int, id {kind}, score bigint")


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id",
                   item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``(item_id, rank, id_col, score)``: the ``top`` highest-scoring documents of every item.

    A term held by df of N documents has the weight ``w = floor(1000 ln((2N+2)/(2df+1)))``. A
    document with n terms, of L in the corpus, has ``m = 10 + 90nN div L``, and its score adds
    ``w * (10^9 tf div (1000 tf + 8m))`` over the item's distinct terms. Only scores above 0 count;
    equal scores are ranked by ascending id, null ids last. Documents and items without terms match
    nothing. Repeated document rows take a rank each; equal item rows count once, and different
    texts under one item id are ranked apart. Items are taken in blocks of BLOCK_ITEMS.
    """
    spark = docs.sparkSession
    kinds = [f.dataType.simpleString() for f in (items.schema[item_id], docs.schema[id_col])]
    rows = items.select(item_id, text).where(F.col(text).isNotNull()).distinct().toLocalIterator()
    results = spark.createDataFrame([], f"`{item_id}` {kinds[0]}, rank int, `{id_col}` {kinds[1]}, score bigint")
    while block := list(islice(rows, BLOCK_ITEMS)):
        names = spark.createDataFrame([(k, r[0]) for k, r in enumerate(block)], f"place int, item {kinds[0]}")
        order = Window.partitionBy("place").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        found = stored(_block_results(docs, id_col, text, [r[1] for r in block], top)
                       .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
        results = results.union(found.join(F.broadcast(names), "place").select("item", "rank", "id", "score"))
    return results
