"""Column expressions shared by every query.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Wei amounts are unsigned integers of up to 38 digits, the widest exact Spark decimal.
WEI_TYPE = "decimal(38,0)"
WEI_PATTERN = r"^[0-9]{1,38}\z"

# Both patterns end in \z, since $ would also match before a final line break.

# An integer export field: optional spaces, an optional sign, digits; the cast adds the 64-bit range check.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"

# 10^20 wei, the unit scam receipts are reported in (one hundred ether).
SCAM_UNIT = 1e20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_month_start(epoch_seconds: Column | str) -> Column:
    """First day (DateType) of the UTC calendar month of an epoch-seconds value.

    The day number is computed arithmetically, so the result is the same in
    every session time zone, including for negative epochs.
    """
    days = F.floor(_col(epoch_seconds) / F.lit(SECONDS_PER_DAY)).try_cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def month_label(month_start: Column | str) -> Column:
    """`yyyy-MM` text of a month-start date."""
    return F.date_format(_col(month_start), "yyyy-MM")


def usable_wei(value_text: Column | str) -> Column:
    """Exact wei amount of an exported value, or NULL when the text is not 1 to 38 digits.

    Surrounding spaces are ignored. Signs, fractions, exponents, hex, `NaN`
    and 39+ digit amounts all give NULL.
    """
    trimmed = F.trim(_col(value_text))
    return F.when(trimmed.rlike(WEI_PATTERN), trimmed.cast(WEI_TYPE))


def strict_long(text: Column | str) -> Column:
    """64-bit integer of an export field, or NULL unless it is `[spaces][sign]digits[spaces]`."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def hex_digits(hex_text: Column | str) -> Column:
    """Characters of a hex field after its two-character `0x` prefix (which is not checked)."""
    return F.length(_col(hex_text)) - F.lit(2)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def scaled(total_wei: Column | str, unit: float = SCAM_UNIT) -> Column:
    """Exact wei total converted to double and divided by `unit` (after the sum, never per row)."""
    return _col(total_wei).cast("double") / F.lit(float(unit))


def double_sum(amount: Column | str) -> Column:
    """Sum of exact decimals as double: exact up to 38 digits, summed as doubles beyond that."""
    c = _col(amount)
    return F.coalesce(F.try_sum(c).cast("double"), F.sum(c.cast("double")))


def exact_sum(part: Column | str) -> Column:
    """Sum of partial sums as exact decimal; NULL beyond 38 digits or if a part was."""
    c = _col(part)
    return F.when(F.count(c) == F.count(F.lit(1)), F.try_sum(c))


def double_total(part: Column | str, double_part: Column | str) -> Column:
    """Sum of partial sums as double: the exact one where it has up to 38 digits, else that of `double_part`."""
    return F.coalesce(exact_sum(part).cast("double"), F.sum(_col(double_part)))


def ascii_lower(text: Column | str) -> Column:
    """Lower-cases ASCII letters only, leaving every other character unchanged."""
    return F.translate(_col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def row_count() -> Column:
    """count(1): the number of rows, NULLs included."""
    return F.count(F.lit(1))
