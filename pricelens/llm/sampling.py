"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(divisor: int) -> Column:
    """CRC-32 of doc_id as text, modulo ``divisor``: which fold a document is in.
    A null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def sample(ids: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows of ``ids`` (doc_id first), the same in every run:
    those whose hashed id is smallest."""
    return ids.orderBy(F.xxhash64("doc_id"), *ids.columns).limit(size)
