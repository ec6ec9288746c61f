"""Strict parsing of numbers typed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payfold.functions.text import _col, strip_ws

# A finite decimal number: optional sign, digits with an optional fraction, optional
# exponent. ``NaN``, ``inf``, ``1,200`` and ``1200 INR`` do not match.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def parse_decimal_text(c: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Read text as an exact decimal, or null when it is not a finite decimal number.

    White space at both ends is ignored. The value is rounded to ``scale`` places, and a
    value too large for ``precision`` digits is null rather than an error.
    """
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def to_number(c: Column | str, type_name: str = "decimal(18,4)", default=None) -> Column:
    """Cast to a number, turning anything unparsable into null or ``default``."""
    v = _col(c).try_cast(type_name)
    return v if default is None else F.coalesce(v, F.lit(default).cast(type_name))
