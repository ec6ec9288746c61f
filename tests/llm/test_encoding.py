"""Token ids against the tokenizers library, and the lexicon against a dictionary."""

from __future__ import annotations

import hashlib
import random
import sys

import pytest
from tokenizers import Tokenizer

from payfold.llm import bpe
from payfold.llm.lexicon import Lexicon, compile_lexicon
from tests.llm.documents import SCHEMA, odd_documents

ODD = ["it's we're I'LL o'clock 'tis !'s ''s 's's '", "<|endoftext|>a<|startoftext|> b <|end", "\x1c\x85\u00a0 a\u2028b",
       "ΣΑΣ Σ İstanbul ǅ ﬁ", "e\u0301 é 한국어 日本語 ४५ ½²", "a" * 500, "12 345 6.7", "\x00a\x00", "😀👍🏽 <3", "__a_b--c"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.vocabulary_file())


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_lexicon_numbers_its_words_in_order():
    r = random.Random(3)
    words = {"".join(r.choice("abc") for _ in range(r.randrange(1, 9))).encode(): (i, i + 1)[:1 + i % 2]
             for i in range(2000)}
    lexicon = Lexicon(compile_lexicon(words))
    order = sorted(words)
    assert lexicon.numbers(order).tolist() == list(range(len(order)))
    assert all(tuple(lexicon.ids_of(n)) == words[w] for n, w in enumerate(order))
    others = [b"", b"abcabcabcabc", b"d", b"a" * 33, b"a\0", b"zz"]
    assert lexicon.numbers(others).tolist() == [-1] * len(others)
    assert len(lexicon.final) < sum(map(len, words)) / 4
    assert Lexicon(compile_lexicon({})).numbers([b"a"]).tolist() == [-1]


def test_random_characters_are_encoded_like_the_library(library):
    r = random.Random(11)
    ranges = [(32, 127), (0xA0, 0x250), (0x370, 0x500), (0x5D0, 0x700), (0x900, 0xA00), (0x2000, 0x2300),
              (0x3040, 0x3100), (0x4E00, 0x4F00), (0x1F600, 0x1F650)]
    texts = ODD + ["".join(chr(r.randrange(*r.choice(ranges[:1 + r.randrange(len(ranges))]))) for _ in range(60))
                   for _ in range(2000)]
    tokenizer = bpe.WordTokenizer(library.to_str())
    for text, ids in zip(texts, tokenizer.encode(texts)):
        assert ids.tolist() == ids_of(library, text), text
        assert tokenizer.decode(ids.tolist()) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_every_letter_is_lower_cased_like_in_the_library(library):
    letters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000 and not chr(c).isspace()]
    text = "|".join(letters)
    whole, own = library.normalizer.normalize_str(text).split("|"), bpe.normalized(text).split("|")
    assert len(whole) == len(own) and {(a, b) for a, b in zip(whole, own) if a != b} == set()


def test_long_texts_are_encoded_in_pieces(library, monkeypatch):
    monkeypatch.setattr(bpe, "PIECE_CHARS", 50)
    text = "it's a long text\twith 12 words " * 30 + "x" * 200
    assert next(bpe.WordTokenizer(library.to_str()).encode([text])).tolist() == ids_of(library, text)


def test_remembered_words_take_little_memory(library):
    words = [f"{a}{b}{c}" for a in "bcdfgklm" for b in "aeiou" for c in ("rn", "st", "lt", "mp", "nd")]
    tokenizer = bpe.WordTokenizer(library.to_str())
    for _ in range(2):
        assert next(tokenizer.encode([" ".join(words)])).tolist() == ids_of(library, " ".join(words))
    assert len(tokenizer.memo) == len(words)
    assert sum(map(sys.getsizeof, tokenizer.memo.values())) < 64 * len(words)


def test_documents(spark, library):
    texts = dict(enumerate([None, "", " \n ", *ODD]))
    docs = odd_documents(spark, texts.items())
    found = {r.doc_id: r.ids for r in bpe.encode_documents(docs).collect()}
    assert found == {i: ids_of(library, t) for i, t in texts.items()}
    for r in bpe.round_trip_digests(docs).collect():
        ids = found[r.doc_id]
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded)))
    assert bpe.encode_documents(spark.createDataFrame([], SCHEMA)).count() == 0
