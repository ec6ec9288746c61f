"""Fingerprints: neighbours and edited texts by hand, likeness by what it should tell apart."""

from __future__ import annotations

import hashlib
import random

from payfold.llm import order_sketch
from tests.llm.documents import SCHEMA, odd_documents, random_texts


def test_edited_texts_and_neighbours(spark):
    texts = random_texts(3, 150) + [(None, "no number"), (None, None), (40, "again"), (500, "né"), (501, "🙂🙂🙂 end")]
    order = sorted({(i, t or "") for i, t in texts}, key=lambda x: (x[0] is None, -(x[0] or 0)))
    follower = dict(zip(order, order[1:] + order[:1]))
    ties = {i for i, _ in order if sum(x[0] == i for x in order) > 1}
    found = order_sketch.edit_report(odd_documents(spark, texts + [texts[9]]))
    rows = found.collect()
    assert len(rows) == len(texts) + 1
    by_id = {r.doc_id: r for r in rows}
    for (i, text), (j, after) in follower.items():
        if i in ties or j in ties:
            continue
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        assert (by_id[i].n_chars, by_id[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())


def test_likeness_follows_edits_and_order(spark):
    r = random.Random(4)
    words = ["".join(r.choice("abcdefgh") for _ in range(r.randrange(3, 9))) for _ in range(500)]
    text = [r.choice(words) for _ in range(600)]
    changed = [w if r.random() > 0.03 else r.choice(words) for w in text]
    blocks = [text[k:k + 20] for k in range(0, 600, 20)]
    r.shuffle(blocks)
    moved = [w for b in blocks for w in b]
    other = [r.choice(words) for _ in range(600)]
    rows = spark.createDataFrame([tuple(" ".join(t) for t in (text, text, changed, moved, other))],
                                 "base string, same string, changed string, moved string, other string")
    signed = rows.select(*(order_sketch.signature(c).alias(c) for c in rows.columns))
    near = signed.select(*(order_sketch.likeness("base", c).alias(c) for c in rows.columns[1:])).first()
    assert near.same == 1 and near.changed > 0.7 and near.other < 0.1
    assert 0.3 < near.moved < near.changed


def test_repetition_counts(spark):
    rows = spark.createDataFrame([("a b " * 3, "a b " * 40, "", None)], "few string, many string, none string, null string")
    signed = rows.select(*(order_sketch.signature(c).alias(c) for c in rows.columns[:3]))
    near = signed.select(order_sketch.likeness("few", "many"), order_sketch.likeness("few", "none"),
                         order_sketch.likeness("none", "none")).first()
    assert near[0] < 0.3 and near[1:] == (0, 1)


def test_equal_texts_and_odd_rows(spark):
    docs = odd_documents(spark, [(1, "same text here"), (2, "same text here"), (3, None), (4, ""), (None, " \n"), (1, "same text here")])
    prints = {}
    for r in order_sketch.fingerprints(docs).collect():
        prints.setdefault(r.fingerprint, []).append(r.doc_id)
    assert sorted(map(len, prints.values())) == [3, 3]
    only = order_sketch.edit_report(odd_documents(spark, [(1, "one alone"), (1, "one alone")])).collect()
    assert [(r.n_chars, r.near_next) for r in only] == [(9, 1.0)] * 2
    assert order_sketch.edit_report(spark.createDataFrame([], SCHEMA)).count() == 0
