"""Encoding documents to the token ids of a word-level BPE vocabulary, and decoding them.

The vocabulary file is that of the ``tokenizers`` library: text is composed (NFC), lower-cased
and split into words, and each word is merged on its own. So a word always has the same ids.
The most frequent words of the corpus are merged once and compiled into a lexicon, which every
task maps into memory; only words outside it are merged where they occur. The results equal
those of the library.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import Split

from payfold.llm.lexicon import LONGEST, Lexicon, compile_lexicon
from payfold.llm.words import mix, powers, slices

FREQUENT_WORDS = 1 << 15
PIECE_CHARS = 1 << 21
MEMO_WORDS = 1 << 17
# Working arrays take some sixty bytes for each character of the texts that are encoded at once.
ENCODED_BYTES = 1 << 18
SPACE, LETTER, DIGIT, SIGN = range(4)
_BASE = 0x9E3779B97F4A7C15


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@cache
def char_kinds() -> np.ndarray:
    """The kind of every code point: white space, letter, digit (any number) or other sign.

    The tokenizers library knows fewer of the latest characters than ``regex`` does, and takes
    those that it does not know for signs.
    """
    kinds = np.full(0x110000, SIGN, np.uint8)
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "!" for c in range(0x110000))
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            kinds[m.start():m.end()] = kind
    split = Split(Regex(r"[\p{L}\p{N}]"), "isolated")
    latest = [c for c in np.flatnonzero((kinds == LETTER) | (kinds == DIGIT)).tolist()
              if unicodedata.category(chr(c)) == "Cn"]
    known = {a for _, (a, _) in split.pre_tokenize_str("." + "".join(f"{chr(c)}." for c in latest))}
    kinds[[c for i, c in enumerate(latest) if 2 * i + 1 not in known]] = SIGN
    return kinds


@cache
def latest_capitals() -> tuple[re.Pattern, dict[str, str]]:
    """Capitals that are newer than Python's Unicode tables, with the library's lower case."""
    new = [chr(c) for c in range(0x20000) if unicodedata.category(chr(c)) == "Cn"]
    lower = Lowercase().normalize_str("\n".join(new)).split("\n")
    found = {a: b for a, b in zip(new, lower) if a != b}
    return re.compile(f"[{''.join(found)}]" if found else r"(?!)"), found


def normalized(text: str) -> str:
    """NFC and lower case, character by character (so a final capital sigma is no exception)."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        capitals, lower = latest_capitals()
        text = capitals.sub(lambda m: lower[m[0]], text)
    return text.lower()


def word_bounds(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end position of every word; ``starts`` are positions where no word goes on.

    Words are runs of letters, single digits, runs of other signs, and the endings 's 't 'm 'd
    're 've 'll where a word would begin with their apostrophe.
    """
    kinds = char_kinds()[codes]
    begins = np.ones(len(codes), dtype=bool)
    begins[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
    begins[starts] = True
    quote = np.flatnonzero((codes == ord("'")) & begins)
    if len(quote):
        closed = np.append(codes, np.zeros(2, codes.dtype))
        limit = np.append(starts, len(codes))[np.searchsorted(starts, quote, "right")]
        one, two = closed[quote + 1], closed[np.minimum(quote + 2, len(closed) - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"]) & (quote + 1 < limit)
        pair = one.astype(np.int64) << 32 | two
        long = np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]) & (quote + 2 < limit)
        for found, width in ((quote[short], 2), (quote[long], 3)):
            for k in range(1, width):
                begins[found + k] = False
            after = found + width
            begins[after[after < len(codes)]] = True
    first = np.flatnonzero(begins)
    end = np.append(first[1:], len(codes))
    word = kinds[first] != SPACE
    return first[word], end[word]


class WordTokenizer:
    """The vocabulary with its lexicon of frequent words, in one process."""

    def __init__(self, vocabulary: str, lexicon: np.ndarray | None = None):
        self.library = Tokenizer.from_str(vocabulary)
        self.special = {t["content"]: t["id"] for t in json.loads(vocabulary)["added_tokens"]}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in self.library.get_vocab().items()}
        self.numerals = {i: str(i) for i in self.tokens}
        self.bytes = {b: c for b, c in zip(range(256), byte_letters())}
        self.lexicon = None if lexicon is None else Lexicon(lexicon)
        # Ids as bytes: an array object for each word would take several times their memory.
        self.memo: dict[int, bytes] = {}
        self.up = self.down = np.empty(0, np.uint64)

    def merge(self, word: str) -> np.ndarray:
        """The ids of a word by the vocabulary's merges."""
        letters = "".join(self.bytes[b] for b in word.encode())
        return np.array([t.id for t in self.library.model.tokenize(letters)], np.int64)

    def words(self, pieces: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The joined pieces, their ends, and for each word its bounds and a hash."""
        whole = "".join(pieces)
        codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([0, *map(len, pieces)])
        first, end = word_bounds(codes, np.unique(ends[ends < len(codes)]))
        if len(self.up) < len(codes) + 1:
            self.up = powers(np.uint64(_BASE), len(codes) + 1)
            self.down = powers(np.uint64(pow(_BASE, -1, 1 << 64)), len(codes) + 1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * self.up[:len(codes)], out=sums[1:])
        return whole, ends, first, end, mix((sums[end] - sums[first]) * self.down[first])

    def encode_pieces(self, pieces: list[str]) -> list[np.ndarray]:
        """The ids of each of some normalized texts without special tokens."""
        whole, ends, first, end, hashes = self.words(pieces)
        if not len(hashes):
            return [np.empty(0, np.int64) for _ in pieces]
        distinct, where, number = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        fresh = [i for i, k in enumerate(keys) if k not in self.memo]
        words = [whole[first[where[i]]:end[where[i]]] for i in fresh]
        known = (self.lexicon.numbers([w.encode() for w in words]) if self.lexicon
                 else np.full(len(words), -1))
        for i, word, n in zip(fresh, words, known.tolist()):
            self.memo[keys[i]] = (self.lexicon.ids_of(n) if n >= 0 else self.merge(word)).astype(np.int32).tobytes()
        own = [self.memo[k] for k in keys]
        size = np.array([len(x) for x in own]) // 4
        start = np.cumsum(size) - size
        each = size[number]
        after = np.cumsum(each)
        ids = np.frombuffer(b"".join(own), np.int32)[np.repeat(start[number] - (after - each), each) + np.arange(after[-1])]
        cuts = np.append(0, after)[np.searchsorted(first, ends)]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, special tokens written out in it included."""
        plan, pieces = [], []
        for text in texts:
            parts = self.split.split(text) if self.split and "<|" in text else [text]
            own = []
            for part in parts:
                if part in self.special:
                    own.append(np.array([self.special[part]]))
                    continue
                for piece in _short_pieces(normalized(part)):
                    own.append(len(pieces))
                    pieces.append(piece)
            plan.append(own)
        done = self.encode_pieces(pieces)
        for own in plan:
            yield np.concatenate([np.empty(0, np.int64), *(done[x] if isinstance(x, int) else x for x in own)])

    def decode(self, ids: list[int]) -> str:
        """The tokens' texts joined by spaces, as the library gives them for this vocabulary."""
        return " ".join(map(self.tokens.__getitem__, ids))


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _short_pieces(text: str) -> Iterator[str]:
    """The text in pieces that end before a white-space character, a long word staying whole."""
    at = 0
    while len(text) - at > PIECE_CHARS:
        cut = re.compile(r"[ \t\n\r]").search(text, at + PIECE_CHARS)
        if not cut:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def _strings(column: pa.Array) -> list[str]:
    return column.fill_null("").to_pylist() if column.null_count else column.to_pylist()


def frequent_words(docs: DataFrame, text: str, vocabulary: str, n: int = FREQUENT_WORDS) -> list[str]:
    """The ``n`` most frequent words over all documents that are short enough for a lexicon."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(vocabulary)
        for batch in slices(batches, 0, ENCODED_BYTES):
            pieces = [p for t in _strings(batch.column(0)) for p in _short_pieces(normalized(t))]
            whole, _, first, end, hashes = tokenizer.words(pieces)
            _, where, times = np.unique(hashes, return_index=True, return_counts=True)
            short = end[where] - first[where] <= LONGEST
            where, times = where[short], times[short]
            yield pa.RecordBatch.from_arrays(
                [pa.array([whole[a:b] for a, b in zip(first[where], end[where])], pa.string()),
                 pa.array(times, pa.int64())], ["word", "n"])

    counted = docs.select(text).mapInArrow(counts, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    # An iterator has the tasks' lists merged by a task; collect() would send each to the driver.
    return [r["word"] for r in counted.orderBy(F.desc("n"), "word").limit(n).toLocalIterator()]


def _mapped(docs: DataFrame, id_col: str, text: str, path: str | None, fields: str,
            columns: Callable[[WordTokenizer, Iterator[np.ndarray]], list[pa.Array]]) -> DataFrame:
    """One row per document: its id and what ``columns`` makes of the ids of a batch."""
    vocabulary = open(path or vocabulary_file(), encoding="utf-8").read()
    plain = WordTokenizer(vocabulary)
    words = {w.encode(): w for w in frequent_words(docs, text, vocabulary)}
    lexicon = compile_lexicon({b: tuple(plain.merge(w).tolist()) for b, w in words.items()
                               if 0 < len(b) <= LONGEST and 0 not in b})
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, lexicon))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(*shared.value)
        for batch in slices(batches, 1, ENCODED_BYTES):
            made = columns(tokenizer, tokenizer.encode(_strings(batch.column(1))))
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], [id_col, *names])

    names = [f.split()[0] for f in fields.split(", ")]
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(rows, f"`{id_col}` {kind}, {fields}")


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                     path: str | None = None) -> DataFrame:
    """``(id_col, ids)``: the token ids of every document.

    ``path`` is the vocabulary file, by default that of the folder in TOKENIZER_DIR. No special
    tokens are added; a null, empty or blank text has no ids. Repeated rows give repeated
    results, an empty table an empty one, and other columns are not read.
    """
    return _mapped(docs, id_col, text, path, "ids array<int>",
                   lambda _, ids: [pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))])


def round_trip_digests(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                       path: str | None = None) -> DataFrame:
    """Encodes and decodes every document, and returns digests instead of the long results.

    ``(id_col, n_tokens, ids_sha256, decoded_sha256)``: SHA-256 in lowercase hex of the decimal
    ids joined by spaces and of the decoded text. Odd rows are treated as in
    ``encode_documents``.
    """

    def digests(tokenizer: WordTokenizer, texts: Iterator[np.ndarray]) -> list[pa.Array]:
        n, encoded, decoded = [], [], []
        for array in texts:
            ids = array.tolist()
            n.append(len(ids))
            encoded.append(hashlib.sha256(" ".join(map(tokenizer.numerals.__getitem__, ids)).encode()).hexdigest())
            decoded.append(hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest())
        return [pa.array(n, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]

    return _mapped(docs, id_col, text, path,
                   "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests)
