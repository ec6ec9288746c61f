"""Exact word-shingle Jaccard join: the groups of documents linked by a high similarity.

Two documents can only reach the wanted similarity if they share something among the first
few shingles of each, in one common order of all shingles. Rare shingles come first in that
order and are indexed one by one. Frequent ones (passages that many documents quote) would
each bring together thousands of unrelated documents, so they are divided into classes and
indexed as pairs within a class; a document's prefix is extended until a partner must share
one such pair. A prefix only reaches its frequent shingles if nearly all of the document
consists of them.

Documents that share an index entry are then compared shingle by shingle. The result needs
the groups, not every link inside them: members of a large entry are first compared with one
document of the entry, and later only documents that are still in different groups are. The
comparisons therefore grow with the size of a group of copies, not with its square.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payfold.llm.bitmap import bitmap_of, marked
from payfold.llm.components import connected_components
from payfold.llm.storage import scratch_tables, stored
from payfold.llm.words import WordHasher, mix, shingle_set, slices

COUNTER_BITS = 24
# The counters are added up in this many parts, so no task adds up all of them.
PARTS = 16
EXTRA_SHARED = 4
# Smallest shingles by hash that bring close copies together, and how many of them must agree.
FIRST_SHINGLES, FIRST_SHARED = 6, 3
HUBS = 8
# Smallest entries of a set that tell where it has met another set before.
HEADS = 8
_COMBINE = np.array([0xD6E8FEB86659FD93, 0xA3B195354A39B70D, 0xC2B2AE3D27D4EB4F], np.uint64)


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a shingle set; equal sets have equal keys."""
    total = shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total])).view(np.int64)[0])


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For each of 256 classes of shingles, whether the set has an odd number of them.

    Two sets differ in at least as many shingles as these bits, so far-apart sets are told from
    four numbers each.
    """
    odd = np.bincount((shingles & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shingle_levels(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """How frequent shingles are over all documents, as a table of 2**COUNTER_BITS levels.

    A shingle's level is found at its leading bits: 0 for rare ones, then rising with the
    number of documents. Shingles share counters, so a level is an estimate. It only orders the
    shingles; the join is exact whatever the levels are. There are enough counters to tell a
    passage that a few dozen documents quote from rare shingles in a gigabyte or two of text.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A byte per counter keeps the table small. It stops at 255 within one task.
        hasher, total = WordHasher(), np.zeros(1 << COUNTER_BITS, np.uint8)
        for batch in slices(batches, 0):
            ends, hashes, _, _ = hasher.words(batch.column(0))
            for lo, hi in zip(ends, ends[1:]):
                cells = _cells(shingle_set(hashes[lo:hi], width))
                total[cells] += total[cells] < 255
        for part, own in enumerate(total.reshape(PARTS, -1)):
            yield pa.RecordBatch.from_pydict({"part": [part], "n": [zlib.compress(own.tobytes(), 1)]})

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, table in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = totals.setdefault(part, np.zeros((1 << COUNTER_BITS) // PARTS, np.int32))
                total += np.frombuffer(zlib.decompress(table.as_buffer()), np.uint8)
        for part, total in totals.items():
            yield pa.RecordBatch.from_pydict({"part": [part], "documents": [int(total.sum(dtype=np.int64))],
                                              "n": [zlib.compress(total.tobytes(), 1)]})

    # Only one Python worker runs per task this way; an RDD's functions would take a second one.
    found = (docs.select(text).mapInArrow(counts, "part bigint, n binary").repartition(PARTS, "part")
             .mapInArrow(merged, "part bigint, documents bigint, n binary").collect())
    rare = max(32.0, 2 * sum(row.documents for row in found) / (1 << COUNTER_BITS))
    levels = np.zeros((PARTS, (1 << COUNTER_BITS) // PARTS), np.uint8)
    for row in found:
        total = np.frombuffer(zlib.decompress(row.n), np.int32)
        often = total >= rare
        levels[row.part, often] = 1 + 4 * np.log2(total[often] / rare)
    return levels.reshape(-1)


def index_entries(shingles: np.ndarray, levels: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The entries that one document adds to the index, and how many a partner must share.

    At most ``spare`` of the document's shingles can be missing in a partner, so of any
    ``spare + 1`` shingles a partner has at least one. Rare shingles are taken up to a few
    more than that, which asks for as many more shared ones. If there are too few rare ones,
    frequent ones follow until those beyond the first of each class make up for the missing:
    then a partner shares a rare shingle or two frequent ones of one class. The number of
    classes follows the size of the document, and documents just below a size step add their
    entries for the next step too.
    """
    n = len(shingles)
    if n < 2:
        return np.empty(0, np.uint64), 1
    spare = n - (percent * n + 99) // 100
    level = levels[_cells(shingles)]
    rare = shingles[level == 0]
    if len(rare) > spare:
        more = min(EXTRA_SHARED, len(rare) - spare - 1)
        return rare[:spare + 1 + more], more + 1
    order = np.lexsort((shingles, level))[len(rare):]
    frequent = shingles[order]
    step = n.bit_length() - 1
    entries = [rare]
    for s in (step, step + 1) if 100 * n >= percent << (step + 1) else (step,):
        kind = mix(frequent ^ _COMBINE[2]) % np.uint64(max(1, (1 << s) // 4))
        first = np.zeros(len(frequent), dtype=bool)
        first[np.unique(kind, return_index=True)[1]] = True
        end = int(np.searchsorted(np.cumsum(~first), spare + 1 - len(rare))) + 1
        by_kind = np.argsort(kind[:end], kind="stable")
        token, kinds = frequent[:end][by_kind], kind[:end][by_kind]
        for apart in range(1, end):
            same = kinds[apart:] == kinds[:-apart]
            if not same.any():
                break
            a, b = token[:-apart][same], token[apart:][same]
            entries.append(mix(np.minimum(a, b) * _COMBINE[0] + np.maximum(a, b) * _COMBINE[1]
                               + np.uint64(s)))
    return np.unique(np.concatenate(entries)), 1


def shingled(docs: DataFrame, id_col: str, text: str, width: int, percent: int) -> DataFrame:
    """Per document its number of shingles, a key of its shingle set and its index entries.

    Documents with equal sets have equal keys and stand for each other from here on. A task
    gives the entries of a set only once; they are null on its other copies.
    """
    levels = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs, text, width))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher(), set()
        for batch in slices(batches, 1):
            ends, hashes, _, _ = hasher.words(batch.column(1))
            sizes, keys, need, bits, first, entries = [], [], [], [], [], []
            for lo, hi in zip(ends, ends[1:]):
                own = shingle_set(hashes[lo:hi], width)
                key = set_key(own)
                new = len(own) > 1 and key not in seen
                found, least = index_entries(own, levels.value, percent) if new else (None, 1)
                seen.add(key)
                sizes.append(len(own))
                keys.append(key)
                need.append(least)
                bits.append(parity_bits(own) if new else None)
                first.append(own[:FIRST_SHINGLES].view(np.int64) if new else None)
                entries.append(None if found is None else found.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(need, pa.int32()), pa.array(bits, pa.list_(pa.int64())), pa.array(first, pa.list_(pa.int64())),
                 pa.array(entries, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_key", "need", "bits", "first", "entries"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(
        rows, f"id {kind}, n_shingles bigint, set_key bigint, need int, bits array<bigint>, "
              "first array<bigint>, entries array<bigint>")


def shingle_sets(docs: DataFrame, id_col: str, text: str, width: int, ids: DataFrame) -> DataFrame:
    """``(set_key, shingles)`` of the documents in ``ids``, read from their texts again.

    A bitmap of the ids picks the documents, so texts need no shuffle. Documents that pass
    without being wanted add unused sets.
    """
    wanted = bitmap_of(ids.select(F.xxhash64("id")))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher(), set()
        for batch in batches:
            keep = marked(wanted.value, batch.column(1).to_numpy())
            for part in slices([batch.filter(pa.array(keep))], 0):
                ends, hashes, _, _ = hasher.words(part.column(0))
                own = [shingle_set(hashes[lo:hi], width) for lo, hi in zip(ends, ends[1:])]
                new = {k: x for x in own if (k := set_key(x)) not in seen}
                seen.update(new)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new, pa.int64()),
                     pa.array([x.view(np.int64) for x in new.values()], pa.list_(pa.int64()))],
                    ["set_key", "shingles"])

    return (docs.select(docs[text], F.xxhash64(docs[id_col]))
            .mapInArrow(rows, "set_key bigint, shingles array<bigint>"))


def shared_entries(indexed: DataFrame) -> DataFrame:
    """The index entries in which sets of different groups meet, a row per entry and set.

    Nearly all entries belong to one set or group alone. A bitmap of the shared ones removes
    those before the entries are joined with their sets. ``heads`` holds the smallest entries left
    to a set, in ascending order.
    """
    shared = stored(indexed.select("group", F.explode("entries").alias("entry"))
                    .groupBy("entry").agg(F.min("group").alias("_a"), F.max("group").alias("_b"))
                    .where("_a <> _b").select("entry"))
    bitmap = bitmap_of(shared)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column(5)
            values = entries.flatten().to_numpy()
            keep = marked(bitmap.value, values)
            row = np.repeat(np.arange(len(batch)), entries.value_lengths().to_numpy())[keep]
            rest = batch.select([0, 1, 2, 3, 4]).take(pa.array(row))
            left = values[keep]
            ends = np.searchsorted(row, np.arange(len(batch) + 1))
            heads = pa.array([np.sort(left[lo:hi])[:HEADS] for lo, hi in zip(ends, ends[1:])], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(left), heads.take(pa.array(row))],
                                             ["set_key", "size", "need", "bits", "group", "entry", "heads"])

    return (indexed.select("set_key", "size", "need", "bits", "group", "entries")
            .mapInArrow(rows, "set_key bigint, size bigint, need int, bits array<bigint>, "
              "group bigint, entry bigint, heads array<bigint>")
            .join(shared, "entry", "left_semi").distinct())


def reach(x: str, y: str, percent: int) -> Column:
    """Whether two columns with arrays of distinct shingles reach the similarity."""
    # The same as 100 * shared >= percent * united, but the shared shingles are only looked for once.
    shared = F.size(F.array_intersect(x, y)).cast("long")
    return (100 + percent) * shared >= percent * (F.size(x).cast("long") + F.size(y))


def similar(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets reach the similarity, by exact comparison.

    ``sets_of`` gives the ``(set_key, shingles)`` of the keys in a one-column frame. A pair holds
    two whole sets, so pairs are compared row by row where they are joined: a batch of thousands
    of them, as Python functions get, would take hundreds of megabytes.
    """
    pairs = stored(pairs.select("a", "b"))
    sets = stored(sets_of(pairs.select("a").union(pairs.select("b")).distinct()))
    x = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("y"))
    return stored(pairs.join(x, "a").join(y, "b").where(reach("x", "y", percent)).select("a", "b"))


def _with_groups(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the current ``group`` of each ``set_key``."""
    groups = connected_components(links).withColumnRenamed("node", "set_key")
    return (rows.drop("group").join(groups, "set_key", "left")
            .withColumn("group", F.coalesce("component", "set_key")).drop("component"))


def _side(name: str) -> list[Column]:
    return [F.col("set_key").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("size", "need", "bits", "group"))]


def _could_link(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` are in different groups and may be similar by size and bits."""
    unequal = " + ".join(f"bit_count(a_bits[{i}] ^ b_bits[{i}])" for i in range(4))
    return F.expr(f"a_group <> b_group and 100 * least(a_size, b_size) >= {percent} * greatest(a_size, b_size) "
                  f"and ({unequal}) * {100 + percent} <= {100 - percent} * (a_size + b_size)")


def hub_links(postings: DataFrame, sets_of: Callable, percent: int, turn: int) -> DataFrame:
    """Links between sets and the hubs of their entries.

    Each entry has a few sets as its hubs, others at each turn. Of the hubs that it meets, a set
    is compared with the one that has the most equal parity bits.
    """
    hub = F.struct(*_side("b"))
    hubs = postings.groupBy("entry").agg(*[
        F.min_by(hub, F.xxhash64("set_key", F.lit(turn * HUBS + k))).alias(f"_{k}") for k in range(HUBS)])
    hubs = hubs.select("entry", F.explode(F.array_distinct(F.array(*[f"_{k}" for k in range(HUBS)]))).alias("hub"))
    apart = F.expr(" + ".join(f"bit_count(a_bits[{i}] ^ b_bits[{i}])" for i in range(4)))
    met = (postings.select("entry", *_side("a")).join(hubs.select("entry", "hub.*"), "entry")
           .where(_could_link(percent)).groupBy("a", "b")
           .agg(F.count(F.lit(1)).alias("n"), F.min(F.least("a_need", "b_need")).alias("need"),
                F.min(apart).alias("apart"))
           .where("n >= need").groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b")))
    return similar(met, sets_of, percent)


def set_links(indexed: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links between set keys that join the same groups as all links would.

    Close copies are first brought together by their smallest shingles, so the entries that they
    all share need no attention later. Two turns of hubs over the whole index join most
    of what remains. At last every pair of sets that share enough entries and are still in
    different groups is compared.
    """
    traits = ["set_key", "size", "need", "bits", "group"]
    first = stored(indexed.withColumn("need", F.least(F.lit(FIRST_SHARED), F.size("first")))
                   .select(*traits, F.explode("first").alias("entry")).distinct())
    links = hub_links(first, sets_of, percent, 0)
    postings = stored(shared_entries(_with_groups(indexed, links)))
    for turn in (1, 2):
        links = links.union(hub_links(postings, sets_of, percent, turn))
        postings = stored(_with_groups(postings, links))
    # Two sets may share a thousand entries. Those after as many common heads as are needed add nothing.
    met_before = F.expr("coalesce(get(array_intersect(a_heads, b_heads), least(a_need, b_need) - 1) < entry, false)")
    a, b = (postings.select("entry", *_side(side), F.col("heads").alias(f"{side}_heads")) for side in "ab")
    pairs = (a.join(b, "entry").where("a < b").where(_could_link(percent)).where(~met_before).groupBy("a", "b")
             .agg(F.count(F.lit(1)).alias("n"), F.min(F.least("a_need", "b_need")).alias("need"))
             .where("n >= need"))
    return links.union(similar(pairs, sets_of, percent))


def _grouped(docs: DataFrame, id_col: str, text: str, width: int, percent: int) -> DataFrame:
    """The rows of ``similar_groups``, still to be read from the tables of the index."""
    found = stored(shingled(docs, id_col, text, width, percent))
    indexed = found.where("entries is not null").select(
        "set_key", F.col("n_shingles").alias("size"), "need", "bits", F.col("set_key").alias("group"), "first", "entries")

    def sets_of(keys: DataFrame) -> DataFrame:
        ids = (found.where("entries is not null").join(keys.toDF("set_key"), "set_key", "left_semi")
               .groupBy("set_key").agg(F.min("id").alias("id")))
        return shingle_sets(docs, id_col, text, width, ids)

    groups = connected_components(set_links(indexed, sets_of, percent)).withColumnRenamed("node", "set_key")
    named = found.join(groups, "set_key", "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")).alias("_g"))
    smallest = named.where("_g is not null").groupBy("_g").agg(F.min("id").alias("_least"))
    return named.join(smallest, "_g", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("_least", "id").alias("component_id"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                   width: int = 5, percent: int = 80) -> DataFrame:
    """Each document's shingle count and group: ``(id_col, n_shingles, component_id)``.

    Words are lower-cased (A-Z only). A document's set holds its distinct ``width``-word
    shingles, or its whole word sequence if it is shorter. Two documents are linked if
    ``100 * shared >= percent * united`` (``percent`` over 50), and ``component_id`` is the
    smallest id that links reach. A null or wordless text has an empty set and no links; null
    ids belong to the group but never name it unless all its ids are null. Repeated rows give
    repeated result rows, an empty table an empty result, and other columns are not read.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must lie over 50 and at most at 100")
    # The index is several times as large as the result, so it goes as soon as that is stored.
    with scratch_tables(docs.sparkSession):
        return stored(_grouped(docs, id_col, text, width, percent), keep=True)


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = 5,
                  percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id.

    Documents without words and those with null ids stay, and so do repeated rows of one id.
    """
    groups = similar_groups(docs, id_col, text, width, percent)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
