"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, source string, id string, digest string, `size` int"


def odd_documents(spark, texts):
    """Rows ``(doc_id, text)`` with extra columns whose names the operators use themselves."""
    rows = [(i, t, None if i is None or i % 7 == 0 else f"s{i % 3}", "x", "y", 1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def random_texts(seed: int, n: int, vocabulary: int = 60):
    """Documents with copies, near copies, a shared passage, nulls, blanks and one long text."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)]
    bases = [[r.choice(words) for _ in range(r.choice([2, 6, 30, 120]))] for _ in range(12)]
    passage = [r.choice(words) for _ in range(50)]
    out = [(0, None), (1, ""), (2, " \n\t "), (3, " ".join(r.choice(words) for _ in range(20_000)))]
    for i in range(4, n):
        text = list(r.choice(bases[:2] if r.random() < 0.5 else bases))
        for _ in range(r.randrange(4)):
            text[r.randrange(len(text))] = r.choice(words)
        if r.random() < 0.3:
            text += passage
        out.append((i, " ".join(text).upper() if r.random() < 0.2 else "\n".join(text)))
    return out
