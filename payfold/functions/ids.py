"""Employee number parsing.

The required feeds read employee numbers strictly, as numbers; the retainer feed keeps only
the digits of text such as ``PS-10234567``. Both give a 64-bit ID or null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payfold.functions.text import strip_ws

_PLAIN = r"^[0-9]+(\.[0-9]+)?$"          # digits, optionally a point and digits
_PLAIN_WHOLE = r"^([0-9]+)(\.0+)?$"       # the same with a zero fraction

# Internal join key for employees: null IDs form one group that matches null IDs of other
# tables, as the dedup and merge rules require. A real ID never takes this value.
NULL_ID_KEY = -(2**63)


def parse_strict_id(c: Column | str) -> Column:
    """Plain whole decimal numbers within the 64-bit range; anything else is null.

    ``010234567`` and ``10234567.0`` give 10234567; ``12.5``, ``PS-10234567``, ``TBD`` and
    empty text give null.
    """
    t = strip_ws(c)
    return F.when(t.rlike(_PLAIN_WHOLE),
                  F.regexp_extract(t, _PLAIN_WHOLE, 1).try_cast("bigint"))


def normalize_id(c: Column | str) -> Column:
    """Plain numbers are read strictly; other text keeps only its digits.

    ``PS-10234567``, ``PS 10234567`` and ``ps10234567/a`` give 10234567, a plain fraction
    such as ``12.5`` gives null, and text without digits or beyond 64 bits gives null.
    """
    t = strip_ws(c)
    digits = F.regexp_replace(t, "[^0-9]", "")
    return (F.when(t.rlike(_PLAIN), parse_strict_id(t))
            .when(digits != "", digits.try_cast("bigint")))


def employee_key(c: Column | str = "employee_id") -> Column:
    """Non-null join key: the ID itself, or one shared value for all missing IDs."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(NULL_ID_KEY).cast("bigint"))


def own_key(tag: int, c: Column | str = "employee_id", seq: Column | str = "row_seq") -> Column:
    """Employee key under which a row without an ID is its own employee.

    Rows with an ID use the ID; a row without one gets a negative key from its ``row_seq``
    and a small per-table ``tag`` (0-15), so it never groups with or matches another row.
    """
    col = F.col(c) if isinstance(c, str) else c
    s = F.col(seq) if isinstance(seq, str) else seq
    own = -(s.cast("bigint") * F.lit(16) + F.lit(tag)) - F.lit(2**62)
    return F.coalesce(col, own)
