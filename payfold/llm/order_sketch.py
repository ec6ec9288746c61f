"""Document fingerprints that tell how far two texts are apart in edits.

A text is cut into pieces of up to four characters within its words. Each pair of neighbouring
pieces is numbered among its equals, so repetition counts, and hashed. The hashes fall into 64
bins; the two smallest of each bin are taken in the order in which they stand in the text and
hashed together. Texts that share most of their pieces in the same order agree in most bins, while
texts with the same pieces in another order do not.

Everything is a DataFrame or SQL expression; a document's arrays never leave its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payfold.llm.storage import stored

# Sorted numbers hold 40 bits of a hash above the place in the text, so they sort by hash.
PLACE_BITS = 24
BIN_BITS = 6
_PLACE = (1 << PLACE_BITS) - 1
_BIN = f"shiftrightunsigned({{}}, {64 - BIN_BITS})"

# Each step names the result of the one before it, so that no array is computed twice.
_STEPS = (
    ("pieces", r"regexp_extract_all({text}, r'[^\x20\x09-\x0D]{{1,4}}', 0)"),
    ("pairs", f"""sort_array(transform(zip_with(pieces, slice(pieces, 2, size(pieces)), (x, y) -> xxhash64(x, y)),
                  (h, i) -> (h & {~_PLACE}L) | (i & {_PLACE}L)))"""),
    ("firsts", f"""filter(transform(pairs, (x, i) -> if(i > 0 and (x & {~_PLACE}L) = (get(pairs, i - 1) & {~_PLACE}L),
                   null, i)), i -> i is not null)"""),
    ("numbered", f"""sort_array(concat(
                     transform(firsts, f -> (xxhash64(get(pairs, f) & {~_PLACE}L, 0) & {~_PLACE}L) | (get(pairs, f) & {_PLACE}L)),
                     flatten(transform(firsts, (f, j) -> if(coalesce(get(firsts, j + 1), size(pairs)) = f + 1,
                       cast(array() as array<bigint>),
                       transform(slice(pairs, f + 2, coalesce(get(firsts, j + 1), size(pairs)) - f - 1),
                                 (x, n) -> (xxhash64(x & {~_PLACE}L, n + 1) & {~_PLACE}L) | (x & {_PLACE}L)))))))"""),
    ("least", f"""filter(numbered, (x, i) -> i < 2 or {_BIN.format('get(numbered, i - 2)')} <> {_BIN.format('x')})"""),
    ("tuples", f"""transform(least, (x, i) -> case
                   when i > 0 and {_BIN.format('get(least, i - 1)')} = {_BIN.format('x')} then null
                   when i + 1 = size(least) or {_BIN.format('get(least, i + 1)')} <> {_BIN.format('x')}
                   then named_struct('bin', {_BIN.format('x')}, 'h', xxhash64(x & {~_PLACE}L))
                   when (x & {_PLACE}L) <= (get(least, i + 1) & {_PLACE}L)
                   then named_struct('bin', {_BIN.format('x')}, 'h', xxhash64(x & {~_PLACE}L, get(least, i + 1) & {~_PLACE}L))
                   else named_struct('bin', {_BIN.format('x')}, 'h', xxhash64(get(least, i + 1) & {~_PLACE}L, x & {~_PLACE}L))
                   end)"""),
)


def signature(text: str) -> Column:
    """The signature of the text in column ``text``: up to 64 numbers in the order of their bins.

    A number is its bin in the leading 6 of 32 bits and a hash below it, less 2**31. A text without
    words has an empty signature.
    """
    whole = "transform(filter(tuples, t -> t is not null), t -> cast(((t.bin << 26) | (t.h & 67108863L)) - 2147483648L as int))"
    for name, step in reversed(_STEPS):
        whole = f"get(transform(array({step.format(text=text)}), {name} -> {whole}), 0)"
    return F.expr(whole)


def likeness(a: str, b: str) -> Column:
    """The share of bins used by either signature in which both agree; 1 if both are empty."""
    bins = f"size(array_union(transform({a}, x -> x >>> 26), transform({b}, x -> x >>> 26)))"
    return F.expr(f"if({bins} = 0, 1D, size(array_intersect({a}, {b})) / cast({bins} as double))")


def as_text(signature: str) -> Column:
    """A signature as text: eight hexadecimal digits for each bin in use."""
    return F.expr(f"array_join(transform({signature}, x -> lpad(lower(hex(x & 4294967295L)), 8, '0')), '')")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id_col, n_chars, fingerprint)`` of every document; a null text counts as empty.

    Repeated rows give repeated results, an empty table an empty one; other columns are not read.
    """
    return (docs.select(docs[id_col].alias("id"), F.coalesce(docs[text], F.lit("")).alias("whole"))
            .select("id", F.length("whole").cast("long").alias("n_chars"), signature("whole").alias("signature"))
            .select(F.col("id").alias(id_col), "n_chars", as_text("signature").alias("fingerprint")))


def neighbours(marks: DataFrame) -> DataFrame:
    """Each distinct ``(id, digest)`` with the columns of the one before it, in descending order.

    The columns of the document before begin with ``to_``; the last comes before the first. Null ids
    come last. Places are counted per sorted partition and added up over the partitions, so no
    task sees more than its part.
    """
    order = [F.desc_nulls_last("id"), F.asc("digest")]
    parts = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(marks.dropDuplicates(["id", "digest"]).repartitionByRange(parts, *order)
                    .sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                      F.sum("n").over(Window.partitionBy()).alias("total")))
    ranked = (placed.withColumn("part", part).join(F.broadcast(starts), "part")
              .withColumn("place", F.col("start") + within).drop("part", "start", "at"))
    ahead = ranked.select(F.expr("(place + 1) % total").alias("place"), *(F.col(c).alias(f"to_{c}") for c in marks.columns))
    return ranked.join(ahead, "place").drop("place", "total")


def edit_report(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """How alike each document is to an edited copy of itself and to the next document.

    The edited copy has the last third of its characters (rounded down) replaced by as many from
    the beginning of the next document, or by all of it. Documents follow each other by descending
    id, the first after the last; repeated rows count as one document there. Columns: ``(id_col,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)``. A null text
    counts as empty; an empty table gives an empty result.
    """
    texts = (docs.select(docs[id_col].alias("id"), F.coalesce(docs[text], F.lit("")).alias("whole"))
             .select("id", F.xxhash64("id").alias("key"), F.xxhash64("whole").alias("digest"), "whole"))
    marks = stored(texts.select("id", "key", "digest", F.length("whole").alias("n"), signature("whole").alias("signature")))
    order = stored(neighbours(marks.select("id", "key", "digest", "n")))
    signed = marks.select("key", "digest", "n", "signature").dropDuplicates(["key", "digest"])
    # A document's beginning and signature go to the document before it. That one's id comes with
    # them, so both joins read the same columns of the texts and share one shuffle of them.
    texts = texts.drop("id")
    given = (texts.join(order.select("key", "digest", "to_id", "to_key", "to_digest", "to_n"), ["key", "digest"])
             .join(signed.select("key", "digest", F.col("signature").alias("next_signature")), ["key", "digest"])
             .select(F.col("to_id").alias("id"), F.col("to_key").alias("key"), F.col("to_digest").alias("digest"),
                     F.expr("left(whole, to_n div 3)").alias("beginning"), "next_signature")
             .dropDuplicates(["key", "digest"]))
    return (texts.join(signed, ["key", "digest"]).join(given, ["key", "digest"])
            .select("id", "n", "signature", "next_signature",
                    F.expr("concat(left(whole, n - n div 3), beginning)").alias("edited"))
            .select("*", signature("edited").alias("edited_signature"))
            .select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_chars"),
                    F.sha2("edited", 256).alias("edited_sha256"), as_text("signature").alias("fingerprint"),
                    as_text("edited_signature").alias("edited_fingerprint"),
                    likeness("signature", "edited_signature").alias("near_edited"),
                    likeness("signature", "next_signature").alias("near_next")))
