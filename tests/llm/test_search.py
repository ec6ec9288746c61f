"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from payfold.llm import search
from tests.llm.documents import SCHEMA, odd_documents, random_texts

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(texts, items, top):
    docs = [(i, Counter(terms(t))) for i, t in texts]
    n_docs, n_terms = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in docs:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score:
                scores.append((-score, i is None, i or 0))
        out += [(item, k, None if none else i, -s) for k, (s, none, i) in enumerate(sorted(scores)[:top], 1)]
    return out


@pytest.mark.parametrize("seed, block", [(1, 1024), (2, 7)])
def test_results_match_scoring_every_document(spark, monkeypatch, seed, block):
    monkeypatch.setattr(search, "BLOCK_ITEMS", block)
    texts = random_texts(seed, 400, 300) + [(None, "w1 w2 w3"), (900, "é-É a_b Z9"), (901, "É é z9 b")]
    r = random.Random(seed)
    items = [(i, " ".join(f"W{r.randrange(400)}" for _ in range(r.randrange(1, 30)))) for i in range(25)]
    items += [(30, None), (31, " .,"), (32, "é z9"), (33, "unknown"), (34, "w1 w1 w2")]
    rows = spark.createDataFrame([(i, t, "x") for i, t in items] * 2, "item_id int, text string, doc_id string")
    found = search.best_documents(odd_documents(spark, texts), rows, top=6)
    assert sorted(map(tuple, found.collect()), key=lambda x: x[:2]) == ranked(texts, items, 6)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search.best_documents(none, items).count() == 0
    assert search.best_documents(odd_documents(spark, [(1, "a")]), items.limit(0)).count() == 0
