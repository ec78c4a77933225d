"""Date reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ymd_date(text: Column | str) -> Column:
    """Year-month-day with '-' and one- or two-digit month and day
    (``2024-5-1`` or ``2024-05-01``); null for anything else."""
    t = _col(text)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), F.try_to_date(t, "yyyy-M-d")
    )


def iso_date(text: Column | str) -> Column:
    """Exactly ``yyyy-MM-dd`` and a real calendar date; null otherwise."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))
