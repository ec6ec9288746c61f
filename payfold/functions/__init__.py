"""Column expressions used throughout the library.

All of them are built from Spark's own functions, so they run inside whole-stage code
generation with no Python in the data path.
"""

from payfold.functions.dates import (month_number, period_key, period_start, serial_to_date,
                                     shift_period)
from payfold.functions.ids import (NULL_ID_KEY, employee_key, normalize_id, own_key,
                                   parse_strict_id)
from payfold.functions.numbers import parse_decimal_text, to_number
from payfold.functions.pay import (FEE_FACTORS, annualize_fee, fee_frequency, host_pay,
                                   overseas_pay, salaried_pay, select_variable_pay)
from payfold.functions.text import bu_label, format_amount, strip_ws

__all__ = [
    "FEE_FACTORS", "NULL_ID_KEY", "annualize_fee", "bu_label", "employee_key",
    "fee_frequency", "format_amount", "host_pay", "month_number", "normalize_id",
    "overseas_pay", "own_key", "parse_decimal_text", "parse_strict_id", "period_start",
    "salaried_pay", "select_variable_pay", "serial_to_date", "shift_period", "strip_ws",
    "to_number",
]
