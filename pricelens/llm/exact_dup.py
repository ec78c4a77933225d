"""Exact duplicates by a tree-merge of digest runs.

Every row becomes a SHA-256 digest with its byte length and a second hash.
The rows of one input partition form a run: one entry per distinct digest,
holding the best identifier and the number of copies.  Runs are then merged
``fan_in`` at a time, in rounds, until one run is left; each merge matches
entries on digest, length and second hash together and keeps the best
identifier.  The verdicts travel back down the same tree, so a digest that
fills a third of the corpus never meets in one task: at every level an entry
has at most ``fan_in`` children, and at the bottom only the copies of a
single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.storage import row_name, rows_named, stored

DIGEST = ["digest", "n_bytes", "text_key"]


def exact_groups(docs: DataFrame, keep: str = "largest", fan_in: int = 16) -> DataFrame:
    """The group of equal texts of every row of ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, keep_id (the ``keep`` identifier of
    the group, 'largest' or 'smallest'), group_size, kept, text_sha256 (hex of
    the UTF-8 text), and the hashes that name the row.  A null text counts as empty.  A null doc_id
    ranks behind every other.  Of repeated rows (same id, same text) exactly
    one is kept.  An empty table gives an empty result.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
            F.octet_length(text).cast("bigint").alias("n_bytes"),
            *row_name(),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )

    def best(entry: Column) -> Column:
        return F.max(entry) if keep == "largest" else F.min(entry)

    # A leading rank keeps null identifiers behind all others in either order.
    known = F.col("doc_id").isNotNull() if keep == "largest" else F.col("doc_id").isNull()
    entry = F.struct(known.alias("rank"), "doc_id", "row")
    runs = [stored(rows.groupBy("run", *DIGEST).agg(best(entry).alias("best"), F.count("*").alias("n")), "runs")]
    last = rows.agg(F.max("run")).first()[0] or 0
    while last > 0:
        last //= fan_in
        merged = (
            runs[-1]
            .withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy("run", *DIGEST)
            .agg(best(F.col("best")).alias("best"), F.sum("n").alias("n"))
        )
        runs.append(stored(merged, "runs"))

    verdict = runs.pop()
    while runs:
        children = runs.pop().select("run", *DIGEST, F.floor(F.col("run") / fan_in).cast("int").alias("parent"))
        verdict = children.join(verdict.withColumnRenamed("run", "parent"), ["parent", *DIGEST]).drop("parent")
    return rows.join(verdict, ["run", *DIGEST]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "id_key",
        "text_key",
    )


def drop_exact_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    return rows_named(docs, exact_groups(docs, keep).filter("kept"))
