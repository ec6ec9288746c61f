"""Quality verdicts and personal data; all texts and personal data are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import weakref

import numpy as np
import pytest

from payfold.llm import personal_data, quality
from tests.llm.documents import SCHEMA, odd_documents


def _texts(seed, n):
    r = random.Random(seed)
    words = ["".join(r.choice("aeioulnrst") for _ in range(r.randrange(2, 8))) for _ in range(400)]
    for i in range(n):
        good = i % 3 > 0
        text = [r.choice(words) + ("" if good else r.choice(["###", "$$$", "!!"])) for _ in range(r.randrange(30, 90))]
        yield i, " ".join(text), int(good)


def test_classifier_tells_held_out_documents_apart(spark):
    rows = list(_texts(1, 600))
    docs = odd_documents(spark, [(i, t) for i, t, _ in rows])
    labels = spark.createDataFrame([(i, g) for i, _, g in rows if i < 400] + [(None, 1), (1, None), (9999, 0)],
                                   "doc_id bigint, quality int")
    model = quality.train(docs, labels)
    held = {i: g for i, _, g in rows if i >= 400}
    kept = {r.doc_id: r.kept for r in quality.judge(docs, model).collect()}
    assert np.mean([kept[i] == bool(g) for i, g in held.items()]) > 0.97
    chosen = quality.good_documents(docs, model)
    assert chosen.columns == docs.columns
    assert {r.doc_id for r in chosen.collect()} == {i for i, k in kept.items() if k}
    assert quality.train(docs, labels.where("quality = 1")) is None


def test_measures_match_their_definitions(spark):
    r = random.Random(2)
    texts = [None, "", " \n\t", "a b\na b\n \n a b\n" * 9, "é# <x> |&\n" * 3, "one two three four five six seven eight nine " * 4]
    texts += ["".join(r.choice("ab# \n") for _ in range(r.randrange(400))) for _ in range(150)]
    docs = odd_documents(spark, enumerate(texts))
    for row in quality.judge(docs, None).collect():
        text = texts[row.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert tuple(row)[1:] == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
                                  len(lines) - len(set(lines)), len(repeated), failed, None, not failed)
    assert quality.judge(spark.createDataFrame([], SCHEMA), None).count() == 0


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def expected(text):
    n = lambda s: sum(c.isdigit() for c in s)
    valid = [lambda s: True, lambda s: all(int(p) <= 255 for p in s.split(".")),
             lambda s: 14 <= n(s) <= 19 and luhn(s), lambda s: 10 <= n(s) <= 15]
    return sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid[k](m[0]))


def test_base_spans_match_the_plain_patterns():
    r = random.Random(7)
    pieces = ["a@b.co", "@", ".", "x_1", "+1 (415) 555-0100", "10.0.0.1", "256.1.1.1", "4111 1111 1111 1111", "-", " ",
              "é", "5", "12", "+", "(", "a@b", "..", "1.2.3.4.5.6.7.8"]
    for _ in range(6000):
        text = "".join(r.choice(pieces) for _ in range(r.randrange(12)))
        assert personal_data.base_spans(text) == expected(text), text
    assert personal_data.base_spans("a" * 300_000 + "1" * 300_000 + "+" * 1000) == []


def test_long_numbers_and_overlaps():
    zeros = "0" * 5000
    assert personal_data.base_spans(f"{zeros}1.0.0.0 x") == [(0, 1, 5007)]
    # An e-mail address that holds five IP addresses and, made up for the test, an identity number.
    text = "1.1.1.1+" * 5 + "%123-45-6789%@mail.example.org"
    base = personal_data.base_spans(text)
    assert len(base) == 6 and personal_data.candidates(text, base) == []


def test_base_digest_lists_the_plain_patterns(spark):
    texts = ["a@b.co 10.0.0.1 +1 (415) 555-0100", "é 4111 1111 1111 1111 x@y.org", "", None]
    rows = {r.doc_id: r for r in personal_data.span_report(odd_documents(spark, enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        listed = ",".join(f"{('email', 'ip', 'card', 'phone')[k]}:{a}:{b}" for a, k, b in expected(text or ""))
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


@pytest.mark.parametrize("name, length", [
    ("token", 512), ("token", 513), ("--token", 5000), ("PRODUCTION_SERVICE_ACCOUNT_SECRET_ACCESS_KEY", 40), ("k" * 999, 12)])
def test_secrets_and_their_names_have_any_length(name, length):
    value = ("aB3dE5" * length)[:length]  # made up for the test
    found = personal_data.candidates(f"{name}={value} end", [])
    assert [(a, personal_data.KINDS[k], b) for a, k, b, _ in found] == [
        (len(name) + 1, "secret", len(name) + 1 + length)]


def test_secrets_are_added_and_plain_text_is_left_alone(spark):
    r = random.Random(8)
    key = lambda: "".join(r.choice("0123456789abcdef") for _ in range(40))
    texts = [f'words api_token = "{key()}" words' for _ in range(30)]
    texts += [f"the ratio: {i} and see page: introduction-to-it" for i in range(60)] + [None, "", "mail é a@b.org now"]
    rows = {x.doc_id: x for x in personal_data.span_report(odd_documents(spark, enumerate(texts))).collect()}
    assert all(re.fullmatch("secret:19:59", rows[i].spans) for i in range(30))
    assert all(rows[i].spans == "" for i in range(30, 92))
    assert (rows[92].spans, rows[92].n_email) == ("email:7:14", 1)
    assert personal_data.span_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_training_packs_documents_as_they_arrive(monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_FEATURES", 10)
    made, alive = [], []

    def rows():
        for i in range(40):
            feature = np.full(4, i, np.int32)
            made.append(weakref.ref(feature))
            alive.append(sum(x() is not None for x in made))
            yield feature, np.full(4, 0.25, np.float32)

    assert quality.Sample(rows()).scores(np.arange(40.0)).tolist() == list(range(40))
    assert max(alive) <= 6
