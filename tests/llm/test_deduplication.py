"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from payfold.llm import exact_dedup, jaccard
from payfold.llm.words import PIECE_BYTES, WordHasher, shingle_set
from tests.llm.documents import SCHEMA, odd_documents, random_texts

WORD = re.compile("[^\x20\x09-\x0d]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def groups(texts, width, percent):
    """Shingle counts and components by comparing every pair."""
    sets = {}
    for i, text in texts:
        words = WORD.findall(lower(text))
        n = min(width, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b]) if a < b else 0
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("seed, vocabulary, width, percent", [(1, 8, 4, 85), (2, 300, 5, 80)])
def test_near_duplicates_match_all_pairs(spark, seed, vocabulary, width, percent):
    texts = random_texts(seed, 250, vocabulary)
    found = jaccard.similar_groups(odd_documents(spark, texts), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(texts, width, percent)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = odd_documents(spark, [(5, text), (4, text + " end"), (9, "other words"), (3, None), (None, text)])
    kept = jaccard.one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 4, 9, None}


def test_any_index_entries_find_similar_sets():
    """Sets that reach the similarity share enough entries, whatever the shingles' levels are."""
    r = np.random.default_rng(5)
    for frequent in (0.0, 0.5, 0.97, 1.0):
        levels = (r.random(1 << jaccard.COUNTER_BITS) < frequent).astype(np.uint8) * r.integers(
            1, 5, 1 << jaccard.COUNTER_BITS).astype(np.uint8)
        for _ in range(300):
            whole = r.integers(0, 1 << 63, int(r.integers(2, 150)), dtype=np.uint64) * np.uint64(2)
            a, b = (np.sort(whole[r.random(len(whole)) > 0.06]) for _ in range(2))
            shared = len(np.intersect1d(a, b))
            if min(len(a), len(b)) < 2 or 100 * shared < 85 * (len(a) + len(b) - shared) or np.array_equal(a, b):
                continue
            (x, need_x), (y, need_y) = (jaccard.index_entries(s, levels, 85) for s in (a, b))
            assert len(np.intersect1d(x, y)) >= min(need_x, need_y)


def test_a_quoted_passage_counts_as_frequent_in_a_large_table(spark):
    """Else each pair of documents that quote it meets, and their number grows with the square."""
    passage = " ".join(f"quoted{i}" for i in range(20))
    long = "array_join(transform(sequence(id * 120000, id * 120000 + 119999), x -> string(x)), ' ')"
    docs = spark.range(0, 400, 1, 16).selectExpr(f"{long} text").union(
        spark.range(40).selectExpr(f"concat('{passage} ', 'end', id) text"))
    levels = jaccard.shingle_levels(docs, "text", 5)
    hashes = WordHasher().words(pa.array([passage]))[1]
    assert (levels[jaccard._cells(shingle_set(hashes, 5))] > 0).all()
    assert (levels > 0).mean() < 0.001


def test_whole_sets_are_compared_row_by_row(spark, monkeypatch):
    """Pairs of sets never meet in the batches of a Python function, which hold thousands of rows."""
    r, plans, keep = np.random.default_rng(6), [], jaccard.stored
    whole = r.integers(-1 << 63, 1 << 63, 40)
    sets = {i: np.sort(whole[r.random(40) > 0.08]).tolist() for i in range(30)} | {30: whole[:20].tolist()}
    pairs = [(a, b) for a in sets for b in sets if a < b]
    monkeypatch.setattr(jaccard, "stored", lambda rows: plans.append(
        rows._jdf.queryExecution().executedPlan().toString()) or keep(rows))
    found = jaccard.similar(spark.createDataFrame(pairs, "a long, b long"), lambda keys: spark.createDataFrame(
        list(sets.items()), "set_key long, shingles array<bigint>"), 85)
    near = {(a, b) for a, b in pairs
            if 100 * len({*sets[a]} & {*sets[b]}) >= 85 * len({*sets[a]} | {*sets[b]})}
    assert 0 < len(near) < len(pairs) and {(p.a, p.b) for p in found.collect()} == near
    assert "Join" in plans[-1] and "InArrow" not in plans[-1]


def test_words_do_not_depend_on_where_a_text_is_cut():
    long = "a" * (PIECE_BYTES - 2) + "bcdef ghi"
    texts = ["x y", long, None, "", "bcdef", long]
    ends, hashes, _, _ = WordHasher().words(pa.array(texts))
    assert np.diff(ends).tolist() == [2, 2, 0, 0, 1, 2]
    assert hashes[2] == hashes[5] and hashes[3] == hashes[6] and len(set(hashes.tolist())) == 5


def test_exact_copies(spark):
    texts = random_texts(4, 300) + [(i, "Same TEXT é") for i in range(300, 400)] + [(400, "same text É")]
    by_text = defaultdict(list)
    for i, t in texts:
        by_text[lower(t)].append(i)
    expected = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
                for t, ids in by_text.items() for i in ids}
    docs = odd_documents(spark, texts)
    found = exact_dedup.copy_groups(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, e in expected.items() if e[2])


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    docs = odd_documents(spark, [(7, "a"), (7, "A"), (3, "a"), (None, "a"), (None, "b"), (None, "b")])
    rows = exact_dedup.copy_groups(docs).collect()
    assert sum(r.kept for r in rows) == 2 and {r.group_size for r in rows} == {2, 4}
    assert [(r.doc_id, r.text.lower()) for r in exact_dedup.without_copies(docs).orderBy("doc_id").collect()] == [
        (None, "b"), (7, "a")]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.copy_groups(none).count() == exact_dedup.without_copies(none).count() == 0
    assert jaccard.similar_groups(none).count() == jaccard.one_per_group(none).count() == 0


def test_near_duplicates_leave_only_their_result_behind(spark):
    from pathlib import Path

    from payfold.session import shared_dir

    work = Path(shared_dir(spark).removeprefix("file:")) / "payfold-work"
    before = set(work.glob("*"))
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "another text")], "doc_id long, text string")
    groups = jaccard.similar_groups(docs)
    assert len(set(work.glob("*")) - before) == 1
    assert sorted((r.doc_id, r.component_id) for r in groups.collect()) == [(1, 1), (2, 1), (3, 3)]
