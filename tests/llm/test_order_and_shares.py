"""Shards and source mixtures: whole tables, sizes and shares."""

from __future__ import annotations

import re
import tempfile
import zlib
from collections import defaultdict

import pytest

from payfold.llm import mixing, sharding
from tests.llm.documents import SCHEMA, odd_documents, random_texts


def test_shards_are_contiguous_and_even(spark):
    texts = [t for t in random_texts(5, 500) if t[0] != 3] + [(None, "x"), (50, "again")]
    docs = odd_documents(spark, texts)
    rows = sharding.assign_shards(docs, 8)
    shards = defaultdict(list)
    for r in rows.collect():
        shards[r.shard].append(r)
    assert sum(map(len, shards.values())) == len(texts) and len(shards) == 8
    total, longest = (f(len((t or "").encode()) + 1 for _, t in texts) for f in (sum, max))
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 8) <= longest
    ids = [[r.doc_id if r.doc_id is not None else -1 for r in shards[k]] for k in range(8)]
    assert all(max(a) <= min(b) for a, b in zip(ids, ids[1:]))
    assert sorted(r.text_crc32 for own in shards.values() for r in own) == sorted(
        zlib.crc32((t or "").encode()) for _, t in texts)
    path = f"{tempfile.mkdtemp(prefix='payfold-test-')}/shards"
    sharding.write_shards(docs, rows, path)
    stored = spark.read.parquet(path)
    assert {r["shard"]: r["count"] for r in stored.groupBy("shard").count().collect()} == {
        k: len(v) for k, v in shards.items()}


def targets(sizes, weights, budget, most):
    """Shares by weight; sources above their limit are fixed there and the rest is shared again."""
    fixed, left = {}, budget * sum(sizes.values())
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    while True:
        free = [s for s in names if s not in fixed]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return fixed | share
        for s in over:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


def test_mixture_meets_its_targets(spark):
    texts = [(i, "w " * (1 + i % 9)) for i in range(4, 1500)] + [(0, None), (1, ""), (2, " ")]
    docs = odd_documents(spark, texts)
    rows = mixing.mix_counts(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r["size"] == len(re.findall(r"\S+", dict(texts)[r.doc_id] or ""))
        assert r.taken in (0, r["size"], 2 * r["size"])
        size[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert len(rows) == len(texts)
    assert target == pytest.approx(targets(size, (5, 2, 1), 1.5, 2))
    assert all(abs(taken[s] - target[s]) <= 18 for s in size)
    assert sorted(mixing.mix_counts(docs.repartition(5)).collect()) == sorted(rows)
    mixed = mixing.mixture(docs)
    copies = defaultdict(int)
    for r in mixed.collect():
        copies[r.doc_id] += 1
    assert mixed.columns == docs.columns
    assert copies == {r.doc_id: r.taken // r["size"] for r in rows if r.taken}


def test_empty_and_wordless_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert sharding.assign_shards(none).count() == mixing.mix_counts(none).count() == 0
    blank = odd_documents(spark, [(1, None), (2, "")])
    assert [r.taken for r in mixing.mix_counts(blank).collect()] == [0, 0]
    assert mixing.mixture(blank).count() == 0
