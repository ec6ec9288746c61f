"""Token alignment of two tokenizers against comparing every pair of their tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pytest

from payfold.llm import alignment
from tests.llm.documents import SCHEMA, odd_documents

PIECES = ["a", "the", "  ", " ", "\n", "\t", "é", "🙂", "👍🏽", "日本", " ", "x1", "12", "'s", "<|endoftext|>", "<0x41>",
          "</s>", "▁", "ﬁ", "　", "\x00", "한", "é", ".", "\r\n", "ſ", "word", " word"]


@pytest.fixture(scope="module")
def aligner():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return alignment.Aligner((folder / "byte_bpe_50k.json").read_text(encoding="utf-8"),
                             (folder / "piece_bpe_32k.model").read_bytes())


def spans(tokens):
    end, out = 0, []
    for t in tokens:
        out.append((end, end + len(t)))
        end += len(t)
    return out


def plain(aligner, text):
    """Both id lists, groups and links of a text encoded as a whole."""
    left = aligner.left.encode(f" {text}", add_special_tokens=False).ids if text else []
    right = aligner.right.encode(text) if text else []
    a, b = [aligner.left_bytes[i] for i in left], [aligner.right_bytes[i] for i in right]
    if not text or b"".join(a) != f" {text}".encode() or b"".join(b) != f" {text}".encode():
        return 0, 0, "", []
    a, b = spans(a), spans(b)
    links = [(i, j) for i, (s, e) in zip(left, a) for j, (t, f) in zip(right, b) if max(s, t) < min(e, f)]
    groups, last = [], 0
    for cut in sorted({e for _, e in a} & {e for _, e in b}):
        groups.append("|".join(",".join(str(i) for i, (_, e) in zip(ids, own) if last < e <= cut)
                               for ids, own in ((left, a), (right, b))))
        last = cut
    return len(left), len(right), ";".join(groups), links


def test_random_texts_are_aligned_like_whole_ones(aligner):
    r = random.Random(1)
    texts = ["".join(r.choice(PIECES) for _ in range(r.randrange(14))) for _ in range(3000)]
    for text, (sizes, groups, links) in zip(texts, aligner.align(texts)):
        n_a, n_b, expected, pairs = plain(aligner, text)
        assert (sizes.tolist(), groups) == ([n_a, n_b, len(expected.split(";")) if expected else 0, len(pairs)], expected)
        assert Counter(links.tolist()) == Counter(a * len(aligner.single) + b for a, b in pairs)


@pytest.mark.parametrize("common", [1 << 18, 20])
def test_report_counts_links_over_all_documents(spark, aligner, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    r = random.Random(2)
    texts = [(i, "".join(r.choice(PIECES) for _ in range(r.randrange(30)))) for i in range(120)]
    texts += [(200, None), (201, ""), (None, "the word"), (3, texts[3][1]), (202, "a ▁ b")]
    known = [(i, plain(aligner, t)) for i, t in texts]
    counts = Counter(x for _, (*_, links) in known for x in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    expected = sorted((str(i), a, b, groups.count("|"), len(links), sum(counts[x] == most[x[1]] for x in links),
                       sum(counts[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                      for i, (a, b, groups, links) in known)
    found = alignment.alignment_report(odd_documents(spark, texts)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == expected


def test_empty_table(spark):
    assert alignment.alignment_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tasks_of_a_worker_share_what_is_known_of_parts():
    folder = Path(os.environ["TOKENIZER_DIR"])
    files = [(folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()]
    first = alignment._worker_aligner(*files)
    whole = [(size.tolist(), groups) for size, groups, _ in first.align(["a word", "another word"])]
    again = alignment._worker_aligner(*files)
    assert again is first and "word" in again.known
    assert [(size.tolist(), groups) for size, groups, _ in again.align(["a word", "another word"])] == whole


def test_many_parts_are_encoded_as_few_texts(aligner, monkeypatch):
    encoded, left = [], aligner.left

    class Counted:
        def encode(self, whole, **options):
            encoded.append(whole)
            return left.encode(whole, **options)

    texts = [" ".join(f"word{i}" for i in range(2000)), "changed ▁ text", "ends in a line break\n"]
    expected = [plain(aligner, t) for t in texts]
    monkeypatch.setattr(aligner, "left", Counted())
    aligner.clear()
    found = list(aligner.align(texts))
    assert len(encoded) < 40
    for (sizes, groups, _), (n_a, n_b, listed, pairs) in zip(found, expected):
        assert (sizes.tolist(), groups) == ([n_a, n_b, len(listed.split(";")) if listed else 0, len(pairs)], listed)
