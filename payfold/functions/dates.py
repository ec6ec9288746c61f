"""Date helpers: spreadsheet day serials and period keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payfold.functions.text import _col

# Spreadsheet day numbers count days since this date.
SERIAL_ORIGIN = "1899-12-30"
# Largest serial that is still a valid date (9999-12-31).
_MAX_SERIAL = 2958465

# English month names, January first, for period keys taken from workbook names.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December")


def serial_to_date(c: Column | str) -> Column:
    """Spreadsheet day serial to a date, the fractional time of day dropped.

    45292.75 gives 2024-01-01. Null, NaN and serials outside the calendar give null.
    """
    v = _col(c)
    ok = v.isNotNull() & ~F.isnan(v) & v.between(-693593, _MAX_SERIAL)
    return F.when(ok, F.date_add(F.lit(SERIAL_ORIGIN).cast("date"),
                                 F.floor(v).cast("int")))


def month_number(name: Column) -> Column:
    """Number (1-12) of an English month name, any case; null when unknown."""
    m = F.create_map(*[x for i, n in enumerate(MONTH_NAMES, 1)
                       for x in (F.lit(n.lower()), F.lit(i))])
    return F.try_element_at(m, F.lower(name))


def period_key(month_name: Column | str, year: Column | str) -> Column:
    """``yyyy-MM`` key from an English month name and a four-digit year, else null."""
    y = _col(year)
    mn = month_number(_col(month_name))
    return F.when(y.rlike(r"^[0-9]{4}$") & mn.isNotNull(),
                  F.concat(y, F.lit("-"), F.lpad(mn.cast("string"), 2, "0")))


def shift_period(period: Column | str, months: int) -> Column:
    """The ``yyyy-MM`` key ``months`` calendar months later (earlier when negative)."""
    d = F.to_date(F.concat(_col(period), F.lit("-01")))
    return F.date_format(F.add_months(d, months), "yyyy-MM")


def period_start(period: Column | str) -> Column:
    """First instant (UTC) of the month a ``yyyy-MM`` key names, whatever the session's
    time zone."""
    parts = F.split(_col(period), "-")
    return F.make_timestamp(F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int"),
                            F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
