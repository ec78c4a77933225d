"""Near-duplicates by SimHash and ball hashing.

A fingerprint has 64 bits: each is the majority vote of that bit over the
hashes of all word shingles of the text.  Two fingerprints are linked when at
most ``distance`` bits differ.  Links are found by meeting in the middle:
every fingerprint emits all variants within half the distance, and two
fingerprints are within the distance exactly when they emit a common variant.
At most 2,081 different fingerprints can emit the same variant (distance 4),
so groups are bounded whatever the data; each member is linked to the group's
smallest, never to all others.

A ball of radius 2 has 2,081 variants.  Most fingerprints of a corpus have no
neighbour at all, so a cheap test runs first: with the bits in three blocks, a
pair within 4 bits has two blocks within 2 bits, and so shares a variant of
those two blocks within 1 bit.  Fingerprints that share none of these 131
coarse variants cannot have a neighbour and need no ball.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.components import components
from pricelens.llm.storage import row_name, rows_named, spread, stored

SEED = 42
#: Three blocks of bits: 22, 21 and 21.
BLOCKS = ((0, 22), (22, 43), (43, 64))


def simhash(text: str, shingle: int) -> int:
    """Signed 64-bit fingerprint of one text; 0 when it has no word."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *(end + i for i, end in enumerate(accumulate(map(len, words)), 1))]
    ends = starts[shingle:] or starts[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a : b - 1], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    # Eight bit planes at a time: a byte per bit, summed over runs of at most
    # 255 hashes so that no byte overflows.
    runs = np.arange(0, len(hashes), 255)
    votes = np.empty((8, 8), np.int64)
    for bit in range(8):
        plane = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        votes[:, bit] = np.add.reduceat(plane, runs).view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return int(np.packbits(votes.ravel() * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, row name and fingerprint of every row; a null text is empty."""

    @F.pandas_udf("bigint")
    def fingerprint(text: pd.Series) -> pd.Series:
        return pd.Series([simhash(t or "", shingle) for t in text], dtype="int64")

    return docs.select("doc_id", *row_name(), fingerprint("text").alias("fingerprint"))


def _flip(bit: Column) -> Column:
    """A long with that bit set; 0 for bit 64."""
    return F.when(bit < 64, F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).otherwise(F.lit(0).cast("bigint"))


def _shared(variants: DataFrame) -> DataFrame:
    """(fingerprint, first) where another fingerprint emits the same variant;
    first is the smallest that does."""
    group = Window.partitionBy("variant")
    lowest, highest = F.min("fingerprint").over(group), F.max("fingerprint").over(group)
    return variants.select("fingerprint", lowest.alias("first"), highest.alias("last")).filter("first != last")


def with_possible_neighbours(prints: DataFrame) -> DataFrame:
    """The fingerprints that share a coarse variant with another one: a superset
    of those with a neighbour within 4 bits."""
    flips = []
    for low, high in BLOCKS:
        others = ~(((1 << high) - 1) ^ ((1 << low) - 1)) & (2**64 - 1)
        flips += [(others, flip) for flip in (0, *(1 << i for i in range(64) if others >> i & 1))]
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    table = F.array(*[F.struct(F.lit(signed(m)).cast("bigint").alias("mask"), F.lit(signed(f)).cast("bigint").alias("flip")) for m, f in flips])
    coarse = spread(prints, "fingerprint").select("fingerprint", F.explode(table).alias("v")).select(
        "fingerprint", F.col("fingerprint").bitwiseAND(F.col("v.mask")).bitwiseXOR(F.col("v.flip")).alias("variant")
    )
    return _shared(coarse).select("fingerprint").distinct()


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Edges (a, b) between different fingerprints at most ``distance`` (3 or 4)
    bits apart, enough to connect all that are connected by such steps."""
    if distance not in (3, 4):
        raise ValueError("balls of radius 2 serve distances 3 and 4")
    near = spread(stored(with_possible_neighbours(prints), "neighbours"), "fingerprint")
    pairs = near.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(64)))).withColumn(
        "j", F.explode(F.sequence(F.least(F.col("i") + 1, F.lit(64)), F.lit(64)))
    )
    balls = pairs.select("fingerprint", F.col("fingerprint").bitwiseXOR(_flip(F.col("i"))).bitwiseXOR(_flip(F.col("j"))).alias("variant"))
    return (
        _shared(balls)
        .filter(F.col("first") != F.col("fingerprint"))
        .select(F.col("first").alias("a"), F.col("fingerprint").alias("b"))
        .distinct()
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    )


def near_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The group of near-duplicates of every row of ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, the row's name, fingerprint (bigint),
    root (one fingerprint of the group, which names it) and component_id, the
    smallest doc_id reachable over links (the row's own included; null only where
    every doc_id reachable is null).  Words are runs
    without ASCII white space, A-Z lower-cased; a text of fewer words than
    ``shingle`` is one shingle, a null text or one without words has
    fingerprint 0 and is linked like any other.
    """
    rows = stored(fingerprints(docs, shingle), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = components(links(prints.select("fingerprint"), distance)).toDF("fingerprint", "root")
    roots = stored(prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "roots")
    lowest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(roots.join(lowest, "root").select("fingerprint", "root", "component_id"), "components")
    return rows.join(groups, "fingerprint")


def drop_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row for each group of near-duplicates: the one with the
    smallest doc_id (of equal ids, the smallest text key)."""
    groups = near_groups(docs, shingle, distance)
    first = groups.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key", "id_key")).alias("first")
    )
    return rows_named(docs, first.select("first.*"))
