"""Intermediate tables in the shared work folder, and names for document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.session import new_work_folder

#: What names a document row, also where ids repeat or are null.
ROW_NAME = ["id_key", "text_key"]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and
    read back: later steps reread rows instead of computing them again, and a
    lost executor costs no more than that."""
    path = new_work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt over all shuffle partitions by ``keys``: before a step that
    makes many rows of each small row, where merging partitions by their
    present size would leave too few tasks."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def row_name() -> list[Column]:
    """``ROW_NAME`` of a row with doc_id and text: two 64-bit hashes."""
    return [F.xxhash64("doc_id").alias("id_key"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")]


def distinct_rows(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``ROW_NAME``, with one row for each name.  A later join on
    the name needs no second shuffle of the texts."""
    named = docs.select("*", *(c.alias(f"_{n}") for c, n in zip(row_name(), ROW_NAME)))
    return named.dropDuplicates([f"_{n}" for n in ROW_NAME])


def rows_named(docs: DataFrame, names: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``ROW_NAME`` is in ``names``, one row for each
    name.  Repeated rows collapse in the join's own partitions, so the texts are
    shuffled once."""
    own = [f"_{n}" for n in ROW_NAME]
    named = docs.select("*", *(c.alias(n) for c, n in zip(row_name(), own)))
    return named.join(names.select(*ROW_NAME).toDF(*own), own, "left_semi").dropDuplicates(own).select(*docs.columns)
