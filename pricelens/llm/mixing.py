"""Mix sources to target weights along a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, once per pass, and
the words up to the source's target are cut into blocks of equal length.  The
schedule has a slot for every block: slot t is the van der Corput point t (its
bits in reverse order), mapped through the sources' cumulative numbers of
blocks.  So each source gets exactly its number of slots and appears evenly
all along the mix.  The n-th slot of a source takes its n-th block.

Positions and ranks are running totals in two levels (within small buckets,
then over the buckets), so a source that holds a third of the corpus is
handled by many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.storage import ROW_NAME, distinct_rows, row_name, stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_ROWS = 2_000


def starts(rows: DataFrame, group: str, bucket: Column, order: Sequence[str], value: Column) -> DataFrame:
    """``rows`` plus ``start``: the total of ``value`` over the earlier rows of
    the same group, in order of ``bucket`` and then ``order``."""
    rows = rows.withColumn("_bucket", bucket).withColumn("_value", value)
    buckets = rows.groupBy(group, "_bucket").agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(group, "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("start", F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .join(buckets, [group, "_bucket"])
        .withColumn("start", F.col("start") + F.col("_before"))
        .drop("_bucket", "_value", "_before")
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """Words to take from each source of ``sizes`` (source, source_size).

    Sources in code point order, null last, have ``weights``, repeating, and
    share ``share`` times all words; a target stops at ``passes`` times its
    source's size and the excess is shared again by weight until none is above.
    Returns source_no (from 0), source, source_size, target.  The table has one
    row per source, so its windows are small.
    """
    everything = Window.partitionBy(F.lit(1))
    number = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = sizes.withColumn("source_no", number).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1)
    )
    # Sources fill up in order of limit / weight.  The level (words per unit of
    # weight) is set by the first source that its share doesn't fill.
    limit = passes * F.col("source_size").cast("double")
    order = everything.orderBy(F.col("limit") / F.col("weight"), "source_no")
    filled = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = (
        listed.withColumn("limit", limit)
        .withColumn("total", share * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - filled) / rest)
        .withColumn("place", F.row_number().over(order))
    )
    open_level = F.when(F.col("limit") / F.col("weight") > F.col("level"), F.struct("place", "level"))
    level = F.min(open_level).over(everything)["level"]
    return levels.withColumn("final", level).select(
        "source_no",
        "source",
        "source_size",
        F.least("limit", F.coalesce(F.col("final") * F.col("weight"), F.col("limit"))).alias("target"),
    )


def schedule(sources: DataFrame, chunk: int = 1024) -> DataFrame:
    """(source_no, block, slot) for ``sources`` (source_no, n_blocks)."""
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    spans = sources.filter("n_blocks > 0").withColumn("low", F.coalesce(F.sum("n_blocks").over(before), F.lit(0)))
    spans = spans.withColumn("high", F.col("low") + F.col("n_blocks")).select("source_no", "low", "high")
    total = spans.agg(F.max("high")).first()[0] or 0
    bits = max(1, (total - 1).bit_length())
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("bigint")
    slots = sources.sparkSession.range(2**bits if total else 0).toDF("slot").withColumn("point", point).filter(F.col("point") < total)
    # A range join by chunks of points: each span is listed under every chunk it meets.
    spans = spans.withColumn("chunk", F.explode(F.sequence(F.expr(f"low div {chunk}"), F.expr(f"(high - 1) div {chunk}"))))
    found = slots.withColumn("chunk", F.expr(f"point div {chunk}")).join(spans, "chunk").filter("point >= low and point < high")
    ranked = starts(found.select("source_no", "slot"), "source_no", F.expr(f"slot div {BUCKET_ROWS}"), ["slot"], F.lit(1))
    return ranked.withColumnRenamed("start", "block")


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    passes: int = 2,
    block_words: int = 512,
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all ``docs`` (doc_id, source, text).

    Returns two tables.  Rows: row (a number), doc_id, its name, size (words),
    source_no, source_size, target.  Parts, the mix itself: slot, row, pass
    (from 0), first_word, n_words; read in order of slot and pass they are the
    blocks of the schedule.  The words taken from a source equal its target
    to the nearest word, and no document is taken more than ``passes`` times.
    A null text has no words, null is a source of its own, repeated rows count
    as separate documents, and a rerun gives the same mix.
    """
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            *row_name(),
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        ),
        "mix-rows",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    sources = stored(source_targets(sizes, weights, share, passes), "mix-sources").withColumn("quota", F.round("target").cast("bigint"))
    of_source = sources.withColumnRenamed("source", "_source")
    rows = rows.join(of_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "source")

    n_buckets = rows.count() // BUCKET_ROWS + 1
    shuffled = rows.withColumn("place", F.xxhash64("text_key", "id_key"))
    order = ["place", "id_key", "text_key", "row"]
    laid = starts(shuffled, "source_no", F.pmod("place", F.lit(n_buckets)), order, F.col("size"))
    first = F.col("start") + F.col("pass") * F.col("source_size")
    taken = laid.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1)))).withColumn("low", first)
    taken = taken.withColumn("high", F.least(F.col("low") + F.col("size"), "quota")).filter("low < high")
    parts = taken.withColumn("block", F.explode(F.sequence(F.expr(f"low div {block_words}"), F.expr(f"(high - 1) div {block_words}"))))
    begin = F.greatest("low", F.col("block") * block_words)
    end = F.least("high", (F.col("block") + 1) * block_words)
    parts = parts.select("source_no", "block", "row", "pass", (begin - F.col("low")).alias("first_word"), (end - begin).alias("n_words"))

    n_blocks = F.ceil(F.col("quota") / block_words).cast("bigint").alias("n_blocks")
    slots = schedule(sources.select("source_no", n_blocks))
    return rows, parts.join(slots, ["source_no", "block"]).select("slot", "row", "pass", "first_word", "n_words")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix of ``docs`` as documents, sorted by slot: a row for every pass in
    which a document is taken, at the slot of its first word, with the columns
    of ``docs``.  The one document that a source's target cuts keeps the words
    up to there."""
    rows, parts = mix(docs, **options)
    copies = parts.groupBy("row", "pass").agg(F.min("slot").alias("_slot"), F.sum("n_words").alias("_n_words"))
    copies = copies.join(rows.select("row", "size", *ROW_NAME), "row")
    # Words taken, where that isn't the whole text.
    short = F.when(F.col("_n_words") < F.col("size"), F.col("_n_words"))
    copies = copies.select("_slot", short.alias("_short"), *(F.col(n).alias(f"_{n}") for n in ROW_NAME))

    @F.pandas_udf("string")
    def first_words(text: pd.Series, n: pd.Series) -> pd.Series:
        def cut(t: str, k: float) -> str:
            return t[: max((m.end() for m in islice(re.finditer(WORD, t), int(k))), default=0)]

        return pd.Series([None if t is None or pd.isna(k) else cut(t, k) for t, k in zip(text, n)], dtype="object")

    mixed = distinct_rows(docs).join(copies, [f"_{n}" for n in ROW_NAME])
    cut = first_words(F.when(F.col("_short").isNotNull(), F.col("text")), F.col("_short"))
    mixed = mixed.withColumn("_cut", cut).withColumn("text", F.coalesce("_cut", "text"))
    return mixed.orderBy("_slot").select(*docs.columns)
