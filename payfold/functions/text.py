"""Text expressions: white-space stripping, the business-unit label and amount formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, tabs and Unicode spaces included. Spark's ``trim`` only
# removes the blank character, so feeds typed with tabs would keep them.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_ws(c: Column | str) -> Column:
    """Remove all white space at both ends of a string; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def bu_label(code: Column | str, name: Column | str) -> Column:
    """``code / name`` with each missing part as empty text; never null.

    ``concat_ws`` would drop the separator's neighbours when they are null, so the label is
    built from ``concat`` over ``coalesce``d parts. Values are not trimmed.
    """
    return F.concat(F.coalesce(_col(code), F.lit("")), F.lit(" / "),
                    F.coalesce(_col(name), F.lit("")))


def format_amount(c: Column | str, prefix: str = "") -> Column:
    """Whole-number text with a comma every three digits, halves rounded to even.

    Rounding is half to even (2.5 gives ``2``); negative amounts get a leading ``-``, but a
    value that rounds to zero is ``0``. Null stays null.
    """
    whole = F.bround(_col(c), 0)
    text = F.when(whole == 0, F.lit("0")).otherwise(F.format_number(whole, 0))
    return F.concat(F.lit(prefix), text) if prefix else text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
