"""Column helpers: months, wei amounts, strict integers, hex widths and ratios."""

from ledgerlens.functions.columns import (
    INTEGER_PATTERN,
    SCAM_UNIT,
    WEI_PATTERN,
    WEI_TYPE,
    ascii_lower,
    double_sum,
    double_total,
    exact_sum,
    hex_digits,
    month_label,
    ratio,
    row_count,
    scaled,
    strict_long,
    usable_wei,
    utc_month_start,
)

__all__ = [
    "INTEGER_PATTERN",
    "SCAM_UNIT",
    "WEI_PATTERN",
    "WEI_TYPE",
    "ascii_lower",
    "double_sum",
    "double_total",
    "exact_sum",
    "hex_digits",
    "month_label",
    "ratio",
    "row_count",
    "scaled",
    "strict_long",
    "usable_wei",
    "utc_month_start",
]
