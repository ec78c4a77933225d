"""Identifier and list expressions.

Provider identifiers (NPI, TIN) arrive as JSON integers, floats such as
``1234567890.0`` or strings with leading zeros.  Reading them as ``STRING``
turns ``1234567890.0`` into ``1.23456789E9``; reading them as numbers loses
the zeros.  They are therefore read as ``VARIANT`` and rendered here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_text(v: Column | str) -> Column:
    """Text of a variant identifier: a string as it is; a number as its
    integer digits with any fraction dropped (truncated toward zero)."""
    v = _col(v)
    as_long = v.try_cast("bigint")
    as_dec = v.try_cast("decimal(38,0)")
    number = F.coalesce(as_long.cast("string"), as_dec.cast("string"))
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string")).otherwise(number)


def whole_number(text: Column | str) -> Column:
    """The integer that a JSON number or string stands for (``7``, ``7.0``,
    ``"7"``); null for anything else."""
    t = _col(text)
    number = t.try_cast("double")
    return F.coalesce(t.try_cast("bigint"), F.when(number == F.floor(number), number.try_cast("bigint")))


def id_text_list(a: Column | str, max_chars: int | None = None) -> Column:
    """``id_text`` of every element of a variant array, ``[]`` when null.

    ``max_chars`` keeps only the first characters of each text.
    """
    def one(x: Column) -> Column:
        t = id_text(x)
        return F.left(t, F.lit(max_chars)) if max_chars else t

    return F.coalesce(F.transform(_col(a), one), F.array().cast("array<string>"))


def first_or_null(a: Column | str) -> Column:
    """First element of an array, null when the array is empty or null.

    ``a[0]`` raises on an empty array under ANSI mode; ``get`` does not.
    """
    return F.get(_col(a), 0)


def join_codes(a: Column | str) -> Column:
    """Entries joined by ';' in input order; '' for a null or empty list."""
    return F.coalesce(F.concat_ws(";", _col(a)), F.lit(""))
