"""Procurement-specific column rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplyscope.sources.specs import ACTIVE_CONTRACT_STATUS, FLAG_EXPIRED, FLAG_IN_CONTRACT, FLAG_NO_CONTRACT


def contract_flag(clean_contract_id: Column, contract_status: Column, active_status: str = ACTIVE_CONTRACT_STATUS) -> Column:
    """Ordered test: no id is off contract; an exactly active status is in
    contract; anything else (unknown id, padded or other status) is expired."""
    return (
        F.when(clean_contract_id.isNull(), F.lit(FLAG_NO_CONTRACT))
        .when(contract_status == F.lit(active_status), F.lit(FLAG_IN_CONTRACT))
        .otherwise(F.lit(FLAG_EXPIRED))
    )


def delay_days(actual: Column, promised: Column) -> Column:
    """Calendar days late, floored at 0; a NULL date gives 0 (``greatest``
    skips NULLs)."""
    return F.greatest(F.datediff(actual, promised), F.lit(0)).cast("int")


def reject_flag(qty_rejected: Column, null_as_false: bool = False) -> Column:
    """``qty_rejected > 0``; a NULL quantity gives NULL unless
    ``null_as_false``."""
    flag = qty_rejected > F.lit(0)
    return F.coalesce(flag, F.lit(False)) if null_as_false else flag


def month_text(date_col: Column) -> Column:
    """``YYYY-MM`` of a date."""
    return F.date_format(date_col, "yyyy-MM")


def week_start(date_col: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", date_col).cast("date")
