"""Pay formulas of the four populations.

Salaried staff count missing components as zero; for host-country assignees and overseas
staff a missing component makes the derived amount null. Retainer fees are annualised by
their payment frequency.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payfold.functions.numbers import parse_decimal_text
from payfold.functions.text import _col, strip_ws

MONEY = "decimal(18,4)"

# Annualisation factors by payment frequency: a month of 4 weeks, 22 working days and
# 176 working hours.
FEE_FACTORS = {"ANNUAL": 1, "MONTHLY": 12, "WEEKLY": 48, "DAILY": 264, "HOURLY": 2112}


def _money(c: Column) -> Column:
    return c.try_cast(MONEY)


def _zero(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(0).cast(MONEY))


def salaried_pay(base="base_pay", pf="pf", gratuity="gratuity",
                 superannuation="superannuation", variable="variable_pay",
                 retention="retention_bonus") -> dict[str, Column]:
    """Fixed pay, retirals, variable pay, retention bonus and total for salaried rows.

    Every missing input counts as zero, so no output is null. Retirals are the monthly
    PF, gratuity and superannuation contributions times twelve.
    """
    fixed = _zero(base)
    retirals = (_zero(pf) + _zero(gratuity) + _zero(superannuation)) * F.lit(12)
    var, ret = _zero(variable), _zero(retention)
    return {
        "fixed_pay": _money(fixed),
        "retirals": _money(retirals),
        "variable_pay": _money(var),
        "retention_bonus": _money(ret),
        "total_pay": _money(fixed + retirals + var + ret),
    }


def host_pay(ctc="ctc", vc="vc") -> dict[str, Column]:
    """Fixed pay is assignment cost less VC; total is cost plus VC. Nulls propagate."""
    return {"fixed_pay": _money(_col(ctc) - _col(vc)),
            "total_pay": _money(_col(ctc) + _col(vc))}


def overseas_pay(fixed="fixed_pay", variable="variable_comp", retention="retention_bonus",
                 social_security="social_security") -> Column:
    """Total pay of overseas staff: the sum of four components, null if any is null."""
    return _money(_col(fixed) + _col(variable) + _col(retention) + _col(social_security))


def fee_frequency(c: Column | str = "fee_frequency") -> Column:
    """Payment frequency with white space stripped at both ends, upper-cased."""
    return F.upper(strip_ws(c))


def annualize_fee(fee: Column | str = "fee", frequency: Column | str = "fee_frequency",
                  *, fee_is_text: bool = True) -> Column:
    """Annual cost of a retainer: fee times the factor of its frequency.

    Unknown frequencies (``QUARTERLY``, ``PER MONTH``) and missing fees give null.
    """
    amount = parse_decimal_text(fee) if fee_is_text else _col(fee)
    factors = F.create_map(*[x for k, v in FEE_FACTORS.items()
                             for x in (F.lit(k), F.lit(v).cast("decimal(5,0)"))])
    factor = F.try_element_at(factors, fee_frequency(frequency))
    return _money(amount * factor)


def select_variable_pay(source: Column | str = "source", variable="variable_pay",
                        vc="vc") -> Column:
    """Variable pay shown in the summary: salaried variable pay, host VC, else null."""
    s = _col(source)
    return (F.when(s == "Active", _col(variable))
            .when(s == "HostCountry", _col(vc)))
