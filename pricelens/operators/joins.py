"""Join and shuffle helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import checkpoint_root

# Largest measured size of a side that every executor gets a copy of.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32


def stored_bytes(df: DataFrame) -> int:
    """Bytes of ``df``'s values written out as text, plus a fixed overhead per row."""
    width = F.octet_length(F.to_json(F.struct("*"))) + F.lit(ROW_OVERHEAD_BYTES)
    return df.agg(F.sum(width.cast("bigint"))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` materialized once (checkpoint to the shared folder) and
    broadcast when its rows measure at most ``max_bytes``; otherwise the
    materialized ``df`` for a shuffle join.

    Materializing first means the measurement and the join read the same
    stored rows, so an expensive dimension (say, plan metadata derived from
    every TOC document) is computed once; it also cuts the lineage.
    """
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return F.broadcast(stored) if stored_bytes(stored) <= max_bytes else stored


def stored_for_merge(df: DataFrame) -> DataFrame:
    """``df`` materialized once and joined by a shuffle, never broadcast: for rows per
    file that many joins need, which would otherwise pass through the driver each time."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint().hint("merge")


#: Over so many tasks a file's rows are spread, so that a large file is not one task's work.
SLOTS = 16


def spread_over_tasks(rows: DataFrame, files: DataFrame, value: str) -> DataFrame:
    """``rows`` joined to the row of their file in ``files`` by ``path``, and dealt to
    several equal tasks for each core by path and a hash of ``value``.

    For stored text that means much work for few bytes: read in splits of equal
    size, it would give each core one long task and then a few more.  Nothing of
    ``files`` passes through the driver."""
    slot = F.pmod(F.xxhash64(value), F.lit(SLOTS)).cast("int")
    places = files.withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))))
    n = tasks_for_all_cores(rows)
    dealt = rows.withColumn("_slot", slot).repartition(n, "path", "_slot")
    return dealt.join(places.hint("shuffle_hash"), ["path", "_slot"]).drop("_slot")


def tasks_for_all_cores(df: DataFrame) -> int:
    """Several tasks for each core, so that the last ones to end keep few cores waiting."""
    return 4 * df.sparkSession.sparkContext.defaultParallelism


def dealt_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` into several times the usual number of partitions,
    for rows that grow in number after the shuffle and are then grouped in place."""
    return df.repartition(4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
