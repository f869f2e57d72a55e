"""Column expressions shared by every job; all are built-in Spark functions."""

from supplyscope.functions.casts import strict_date, strict_decimal, strict_int
from supplyscope.functions.domain import contract_flag, delay_days, month_text, reject_flag, week_start
from supplyscope.functions.ratios import percent, round_ratio
from supplyscope.functions.text import clean_text, is_blank, is_padded

__all__ = [
    "clean_text",
    "contract_flag",
    "delay_days",
    "is_blank",
    "is_padded",
    "month_text",
    "percent",
    "reject_flag",
    "round_ratio",
    "strict_date",
    "strict_decimal",
    "strict_int",
    "week_start",
]
