"""Which tokens of two tokenizers cover the same bytes of a text.

One vocabulary is a byte-level BPE of the ``tokenizers`` library, the other a SentencePiece model.
Both report where their tokens lie: one in characters, the other in spans of its result message.
These are coarse cuts. Where several tokens share one character, as with byte fallback, the tokens'
own bytes tell where each ends. Places at which tokens of both end divide a text into groups.

Neither vocabulary joins a space with what stands before it, so a text is divided before its
spaces, and a distinct part is aligned once as long as a worker remembers it.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from payfold.llm.bpe import byte_letters
from payfold.llm.storage import stored
from payfold.llm.words import slices

# Distinct parts of texts, in characters, that a worker remembers at a time.
MEMO_CHARS = 3 << 20
# Text divided at a time, in bytes; its parts are far larger than the text.
ALIGNED_BYTES = 1 << 19
# Parts encoded at a time; the tokenizers' results are far larger than the parts.
BATCH_PARTS = 1 << 9
# Linked id pairs whose counts every task holds; the counts of rarer pairs are joined.
COMMON_PAIRS = 1 << 18

_UNEVEN = re.compile(r"\s |(?: \Z)")
_PARTS = re.compile(r"(?s)(?<=\S) (?=.)")


def parts(text: str) -> list[str]:
    """The text without the spaces before which both tokenizers always end a token.

    Joined by spaces the parts give the text again. A space after white space or at the end stays
    in its part.
    """
    return _PARTS.split(text) if _UNEVEN.search(f" {text}") else text.split(" ")


class Aligner:
    """Both tokenizers, and what is known of the parts of texts seen so far."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self.left = Tokenizer.from_str(byte_vocabulary)
        self.left.encode_special_tokens = True
        self.right = SentencePieceProcessor(model_proto=piece_model)
        value = {c: b for b, c in enumerate(byte_letters())}
        self.left_bytes = {i: bytes(value.get(c, 0) for c in t) for t, i in self.left.get_vocab().items()}
        self.single = np.array([self.right.is_byte(i) for i in range(self.right.get_piece_size())])
        self.right_bytes = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode()
                            for i, byte in enumerate(self.single) for p in [self.right.id_to_piece(i)]]
        n_ids = max(len(self.single), *(i + 1 for i in self.left_bytes))
        self.left_sizes = np.array([len(self.left_bytes.get(i, b"")) for i in range(n_ids)])
        self.right_sizes = np.array(list(map(len, self.right_bytes)))
        # Every id followed by each of the marks that may stand behind it.
        self.written = np.array([f"{i}{mark}" for mark in ",|;\n" for i in range(n_ids)], object)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.sizes = array("q")
        self.groups: list[str] = []
        self.links = array("q")

    def _align(self, batch: list[str]) -> None:
        """Align parts as one text, and remember what belongs to each.

        Such a text has a tokenizer's bytes if all its parts do, else it is halved. The sizes of a part
        (both token counts, groups, links) are -1 if its bytes differ.
        """
        whole = f" {' '.join(batch)}"
        raw = whole.encode()
        encoding, pieces = self.left.encode(whole, add_special_tokens=False), self.right.encode(
            whole[1:], return_type="proto").pieces
        ids = encoding.ids, [p.id for p in pieces]
        if b"".join(map(self.left_bytes.__getitem__, ids[0])) != raw or b"".join(
                map(self.right_bytes.__getitem__, ids[1])) != raw:
            if len(batch) > 1:
                half = len(batch) // 2
                self._align(batch[:half])
                self._align(batch[half:])
            else:
                self._remember(batch, np.full((1, 4), -1), [""], np.empty(0, np.int64))
            return
        left, right = (np.array(i, np.int64) for i in ids)
        at = np.flatnonzero(np.frombuffer(raw + b" ", np.uint8) & 0xC0 != 0x80)
        start, end = np.fromiter(chain.from_iterable(encoding.offsets), np.int64, 2 * len(left)).reshape(-1, 2).T
        a = np.where(np.append(start[1:], len(whole)) >= end, at[end], np.cumsum(self.left_sizes[left]))
        b = np.where(self.single[right], np.cumsum(self.right_sizes[right]),
                     np.fromiter((p.end for p in pieces), np.int64, len(right)) + 1)
        ends, cuts = np.union1d(a, b), np.intersect1d(a, b, assume_unique=True)
        part_ends = at[np.cumsum([len(p) + 1 for p in batch])]
        sizes = np.array([np.diff(np.searchsorted(x, part_ends, "right"), prepend=0) for x in (a, b, cuts, ends)]).T
        links = left[np.searchsorted(a, ends)] * len(self.single) + right[np.searchsorted(b, ends)]
        self._remember(batch, sizes, self._listed(left, right, a, b, cuts, part_ends), links)

    def _listed(self, left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, cuts: np.ndarray,
                part_ends: np.ndarray) -> list[str]:
        """The groups of each part as text, from the ids and ends of the tokens and the ends of groups and parts."""
        of_a, of_b = np.searchsorted(cuts, a), np.searchsorted(cuts, b)
        marks_a = (cuts[of_a] == a).astype(np.int64)
        marks_b = np.where(cuts[of_b] == b, 2, 0)
        marks_b[np.searchsorted(b, part_ends)] = 3
        written = np.empty(len(a) + len(b), np.int64)
        # A group's tokens of the second vocabulary follow those of the first.
        written[np.arange(len(a)) + np.searchsorted(of_b, of_a)] = marks_a * len(self.left_sizes) + left
        written[np.arange(len(b)) + np.searchsorted(of_a, of_b, "right")] = marks_b * len(self.left_sizes) + right
        return "".join(self.written[written].tolist()).split("\n")[:-1]

    def _remember(self, batch: list[str], sizes: np.ndarray, groups: list[str], links: np.ndarray) -> None:
        self.known.update(zip(batch, range(len(self.groups), len(self.groups) + len(batch))))
        self.sizes.frombytes(sizes.astype(np.int64).tobytes())
        self.groups += groups
        self.links.frombytes(links.tobytes())
        self.chars += sum(map(len, batch))

    def learn(self, found: set[str]) -> None:
        """Align the parts not seen before.

        The tokenizers take many parts as one text faster than one by one. Only a part with white space
        at its end may join the space behind it, so it stands alone.
        """
        new = [p for p in found if p not in self.known]
        joined = [p for p in new if not p[-1].isspace()]
        for lo in range(0, len(joined), BATCH_PARTS):
            self._align(joined[lo:lo + BATCH_PARTS])
        for part in new:
            if part[-1].isspace():
                self._align([part])

    def align(self, texts: list[str]) -> Iterator[tuple[np.ndarray, str, np.ndarray]]:
        """Sizes, groups as text and links of each text, all zero or empty for one without tokens."""
        if self.chars > MEMO_CHARS:
            self.clear()
        divided = [parts(t) if t else [] for t in texts]
        self.learn(set().union(*divided))
        sizes = np.array(self.sizes).reshape(-1, 4)
        ends = np.cumsum(np.maximum(sizes[:, 3], 0))
        links = np.array(self.links)
        none = np.zeros(4, np.int64), "", np.empty(0, np.int64)
        for own in divided:
            places = list(map(self.known.__getitem__, own))
            size = sizes[places]
            if not places or size[:, 0].min() < 0:
                yield none
                continue
            n = size[:, 3]
            at = np.repeat(ends[places] - np.cumsum(n), n) + np.arange(n.sum())
            yield size.sum(axis=0), ";".join(map(self.groups.__getitem__, places)), links[at]


@lru_cache(maxsize=1)
def _worker_aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    """One aligner for all tasks of a worker, which go on with the parts known from earlier ones."""
    # A task has one core; more threads would only take memory each.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(byte_vocabulary, piece_model)


def aligned(docs: DataFrame, id_col: str = "doc_id", text: str = "text", folder: str | None = None,
            digests: bool = False) -> DataFrame:
    """``(id_col, n_a, n_b, n_groups, groups, links)`` for every document.

    ``groups`` lists the token groups as ``a1,a2|b1;a3|b2,b3``, or with ``digests`` their SHA-256 in
    lowercase hex; ``links`` holds ``a * vocabulary size of b + b`` for every pair of tokens that
    share bytes. Special tokens written out in a text are plain text. A null or empty text, and one
    that a tokenizer changes, has no tokens: zeros and empty values. Repeated rows give repeated
    results, an empty table an empty one; other columns are not read. ``folder`` holds the
    vocabulary files, by default that of TOKENIZER_DIR.
    """
    base = Path(folder or os.environ["TOKENIZER_DIR"])
    files = docs.sparkSession.sparkContext.broadcast(
        ((base / "byte_bpe_50k.json").read_text(encoding="utf-8"), (base / "piece_bpe_32k.model").read_bytes()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(*files.value)
        for batch in slices(batches, 1, ALIGNED_BYTES):
            sizes, groups, links = [], [], []
            for size, listed, linked in aligner.align(batch.column(1).fill_null("").to_pylist()):
                sizes.append(size)
                groups.append(hashlib.sha256(listed.encode()).hexdigest() if digests and listed else listed)
                links.append(linked)
            columns = np.array(sizes, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c) for c in columns[:3]), pa.array(groups, pa.string()),
                 pa.array(links, pa.list_(pa.int64()))], [id_col, "n_a", "n_b", "n_groups", "groups", "links"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(
        rows, f"`{id_col}` {kind}, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>")


def alignment_report(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                     folder: str | None = None) -> DataFrame:
    """How each document's tokens align, and how usual its links are in the whole corpus.

    ``(id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``: ``count_sum`` adds up
    over the links how many links of the corpus join the same two ids; ``n_best`` counts the links
    whose ids are the most frequent partner of their second id, ties included. Odd rows are
    treated as in ``aligned``.
    """
    base = Path(folder or os.environ["TOKENIZER_DIR"])
    size = SentencePieceProcessor(model_file=str(base / "piece_bpe_32k.model")).get_piece_size()
    found = stored(aligned(docs, id_col, text, folder, digests=True)
                   .withColumn("row", F.monotonically_increasing_id()))
    links = found.select("row", F.explode("links").alias("link"))
    counts = stored(links.groupBy("link").agg(F.count(F.lit(1)).alias("n")))
    second = F.col("link") % size
    best = counts.groupBy(second.alias("b")).agg(F.max("n").alias("most"))
    judged = stored(counts.join(F.broadcast(best), second == F.col("b"))
                    .select("link", "n", (F.col("n") == F.col("most")).cast("long").alias("best")))
    # The common pairs make up nearly all links, so few rows are left to a join that shuffles.
    common = stored(judged.orderBy(F.desc("n"), "link").limit(COMMON_PAIRS))
    rare = judged.join(F.broadcast(common.select("link")), "link", "left_anti")
    known = links.join(F.broadcast(common), "link", "left")
    sums = [F.sum("n").alias("count_sum"), F.sum("best").alias("n_best")]
    total = (known.where("n is not null").groupBy("row").agg(*sums)
             .union(known.where("n is null").select("row", "link").join(rare, "link").groupBy("row").agg(*sums))
             .groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return found.join(total, "row", "left").select(
        id_col, "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), zero("n_best"),
        zero("count_sum"), F.col("groups").alias("groups_sha256"))
