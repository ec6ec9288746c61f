"""Personal data in texts: fixed patterns, and a classifier trained without labelled spans.

Four kinds follow exact patterns and are always reported. For other kinds no rule is exact:
secrets, phone numbers without a country code, and national identity numbers. Broad patterns
collect candidates for these, and several weak labelers vote on each: one on its form, one on a
list of telling words, one on what stands around it. Expectation-maximisation estimates from
the votes of the whole corpus how reliable each labeler is. The resulting probabilities train a
logistic regression on the candidates' features, which decides about every span.

Votes and features are yes or no, so their combinations are few. Only the number of candidates
per combination is gathered; the candidates themselves stay where they are.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfold.llm.words import slices
from payfold.session import ensure_checkpoint_dir

BASE = ("email", "ip", "card", "phone")
ADDED = ("secret", "local_phone", "national_id")
KINDS = [*BASE, *ADDED]

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Matches can only begin at the first digit of a run, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidates: (kind, pattern); the span is the group "span".
_CANDIDATES = (
    # Names are looked for once in each run of their characters, which keeps long runs linear.
    ("secret", re.compile(r"(?<![A-Za-z0-9_-])(?:[0-9_][A-Za-z0-9_]*+|-)*+(?P<name>[A-Za-z][A-Za-z0-9_-]*+)"
                          r"[ \t]{0,3}[=:][ \t]{0,3}[\"']?(?P<span>[A-Za-z0-9][A-Za-z0-9+/_.-]{11,}+)")),
    ("local_phone", re.compile(r"(?<![0-9+.-])(?P<span>\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4})(?![0-9.-])")),
    ("national_id", re.compile(r"(?<![0-9-])(?P<span>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])")),
)
# Words that announce a span of each kind.
_TELLING = {
    "secret": re.compile(r"key|token|secret|passw|pwd|credential|auth", re.IGNORECASE),
    "local_phone": re.compile(r"phone|tel|call|fax|mobile|cell|contact", re.IGNORECASE),
    "national_id": re.compile(r"ssn|social|security|identity|national|tax", re.IGNORECASE),
}
N_VOTES = 3
NEAR = 24


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: the run of name characters before an @ and the domain behind it."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the four kinds with exact patterns; kinds as in KINDS."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """``(start, kind, end, signs)`` of possible spans that overlap no span in ``taken``.

    The lowest N_VOTES bits of ``signs`` are the labelers' votes, higher bits further features.
    """
    found, starts = [], [s for s, _, _ in taken]
    reach = list(accumulate((e for _, _, e in taken), max))
    for kind, pattern in _CANDIDATES:
        for m in pattern.finditer(text):
            a, b = m.span("span")
            k = bisect_left(starts, b)
            if k and reach[k - 1] > a:
                continue
            span, before = m["span"], text[max(0, m.start(1) - NEAR):a]
            mixed = any(c.isdigit() for c in span) and any(c.isalpha() for c in span)
            if kind == "secret":
                form = mixed and len(span) >= 16 and len(set(span)) >= 8
                around = text[a - 1] in "\"'" and text[b:b + 1] == text[a - 1]
            else:
                form = len(set(span) - set(" ().-")) > 2
                around = bool(re.search(r"[:#]\s*\Z", before))
            signs = (form, bool(_TELLING[kind].search(before)), around, mixed, len(span) >= 24,
                     "." in span, "-" in span)
            found.append((a, KINDS.index(kind), b, sum(1 << i for i, s in enumerate(signs) if s)))
    return sorted(found)


def labeler_posteriors(votes: np.ndarray, n: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of personal data for each combination of votes, seen ``n`` times.

    Labelers are taken to err independently. Their reliabilities begin at 0.8 for either answer
    and are re-estimated from the probabilities, and the probabilities from them.
    """
    right, share = np.full((2, votes.shape[1]), 0.8), 0.5
    for _ in range(rounds):
        yes = share * np.prod(np.where(votes, right[1], 1 - right[1]), axis=1)
        no = (1 - share) * np.prod(np.where(votes, 1 - right[0], right[0]), axis=1)
        p = yes / (yes + no)
        share = np.clip((n * p).sum() / n.sum(), 0.01, 0.99)
        right[1] = ((n * p) @ votes + 0.8) / ((n * p).sum() + 1)
        right[0] = ((n * (1 - p)) @ (1 - votes) + 0.8) / ((n * (1 - p)).sum() + 1)
        right = np.clip(right, 0.55, 0.99)
    return p


def span_classifier(signs: np.ndarray, n: np.ndarray) -> dict[int, float]:
    """Probability of personal data by the signs of a span, from the counts of one kind."""
    bits = (signs[:, None] >> np.arange(8) & 1).astype(float)
    target = labeler_posteriors(bits[:, :N_VOTES], n)
    x = np.column_stack([bits, np.ones(len(bits))])
    line, share = np.zeros(x.shape[1]), n / n.sum()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x.T * (share * p * (1 - p))) @ x + 1e-3 * np.eye(x.shape[1])
        line -= np.linalg.solve(curve, x.T @ (share * (p - target)) + 1e-3 * line)
    return dict(zip(signs.tolist(), (1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))).tolist()))


def find_spans(docs: DataFrame, id_col: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """``(id_col, base, added)``: arrays of ``(start, kind, end)`` per document.

    ``base`` holds the exact kinds, ``added`` the candidates that the classifier accepts with a
    probability of ``least`` or more; an added span never overlaps a base one. Positions count
    code points, ends are exclusive, kinds are places in KINDS. Null and empty texts have no
    spans, repeated rows give repeated results, an empty table an empty one.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
        more = pa.struct([*span, ("signs", pa.int32())])
        for batch in slices(batches, 1):
            base, maybe = [], []
            for t in batch.column(1).to_pylist():
                base.append(base_spans(t or ""))
                maybe.append(candidates(t or "", base[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[dict(zip(("start", "kind", "end"), s)) for s in x] for x in base],
                                           pa.list_(span)),
                 pa.array([[dict(zip(("start", "kind", "end", "signs"), s)) for s in x] for x in maybe],
                          pa.list_(more))], ["id", "base", "maybe"])

    kind = docs.schema[id_col].dataType.simpleString()
    span = "start: int, kind: int, end: int"
    found = docs.select(id_col, text).mapInArrow(
        rows, f"id {kind}, base array<struct<{span}>>, maybe array<struct<{span}, signs: int>>").checkpoint()
    seen = (found.select(F.explode("maybe").alias("s")).groupBy("s.kind", "s.signs")
            .agg(F.count(F.lit(1)).alias("n")).collect())
    accepted = []
    for k in sorted({r["kind"] for r in seen}):
        own = sorted((r["signs"], r["n"]) for r in seen if r["kind"] == k)
        chances = span_classifier(np.array([s for s, _ in own]), np.array([n for _, n in own], float))
        accepted += [k << 8 | s for s, p in chances.items() if p >= least]
    keep = lambda s: (s["kind"] * 256 + s["signs"]).isin(accepted)
    return found.select(F.col("id").alias(id_col), "base", F.transform(F.filter("maybe", keep), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))).alias("added"))


def span_report(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of the exact kinds per document and all spans as ``kind:start:end`` lists.

    ``base_sha256`` is the SHA-256 of the list of exact spans alone.
    """
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    spans = find_spans(docs, id_col, text)
    counts = [F.expr(f"size(filter(base, s -> s.kind = {k}))").cast("long").alias(f"n_{name}")
              for k, name in enumerate(BASE)]
    return spans.select(id_col, *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"))
