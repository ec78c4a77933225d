"""An append-only Parquet store with atomic, keyed commits.

Parquet has no multi-table transaction, so loads that must survive a stop
at any point (including in the middle of a write) use this layout::

    <root>/data/<dataset>/commit=<id>/part-*.parquet   rows of one commit
    <root>/log/commit=<id>/part-*.parquet              one row per key

A commit first writes its data folders, then its log rows.  The log write
is the commit point: readers see only data whose commit is in the log, so
a write that stopped half-way leaves rows nobody reads, and a rerun
commits again under a new id.  Each log row names a ``key`` (a file path,
a URL, a file key, an employer) and a ``version`` (text, compared as
binary text); data rows carry the same two values in ``_key`` and
``_version``.  For every key readers take the greatest version, and among
equal versions the first commit, so

* ``insert_new`` (resumable loads): keys already in the log are skipped;
  rerunning a load adds nothing;
* ``upsert`` (merges): a greater version of a key replaces its rows, an
  equal or smaller one changes nothing, whatever the load order.

Nothing is rewritten in place; every folder is written once.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelens.operators.joins import broadcast_if_small

LOG_SCHEMA = "key string, version string, info string, commit string"


def new_commit_id() -> str:
    """Time-ordered unique commit id."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def read_rows(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Parquet rows under ``path``; none when nothing was written there yet
    (the missing folder is detected while listing, without a job)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Store:
    """Datasets sharing one commit log under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas)

    # ------------------------------------------------------------- reading

    def log(self) -> DataFrame:
        """Every committed log row (key, version, info, commit)."""
        return read_rows(self.spark, f"{self.root}/log", LOG_SCHEMA)

    def current(self) -> DataFrame:
        """Per key, the log row of its current version: the greatest
        version, first commit among equals."""
        w = Window.partitionBy("key").orderBy(F.col("version").desc(), F.col("commit").asc())
        return self.log().withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")

    def read(self, dataset: str, with_key: bool = False) -> DataFrame:
        """Visible rows of ``dataset``: rows of each key's current commit
        (with their ``_key`` column when ``with_key``)."""
        schema = f"{self.schemas[dataset]}, _key string, _version string, commit string"
        rows = read_rows(self.spark, f"{self.root}/data/{dataset}", schema)
        # Whole commits are read, less the keys that other commits replaced.  Most
        # stores have none of these, and then their rows are read without a join.
        commits = [c for (c,) in self.log().select("commit").distinct().collect()]
        rows = rows.filter(F.col("commit").isin(commits) & F.col("_key").isNotNull() & F.col("_version").isNotNull())
        place = F.dense_rank().over(Window.partitionBy("key").orderBy(F.col("version").desc(), F.col("commit").asc()))
        replaced = self.log().withColumn("_place", place).filter(F.col("_place") > 1).select(
            F.col("key").alias("_key"), F.col("version").alias("_version"), "commit"
        ).checkpoint()
        if not replaced.isEmpty():
            rows = rows.join(broadcast_if_small(replaced), ["_key", "_version", "commit"], "left_anti")
        visible = rows.drop("_version", "commit")
        return visible if with_key else visible.drop("_key")

    def committed_keys(self) -> DataFrame:
        return self.log().select("key").distinct()

    # ------------------------------------------------------------- writing

    def begin(self) -> str:
        """A new commit id; nothing is visible until ``finish``."""
        return new_commit_id()

    def write(self, cid: str, dataset: str, df: DataFrame) -> DataFrame:
        """Write ``df`` (with ``_key`` and ``_version``) as the commit's rows
        of ``dataset``; returns the written rows read back."""
        cols = [c.strip().split(" ")[0] for c in self.schemas[dataset].split(",")]
        path = f"{self.root}/data/{dataset}/commit={cid}"
        df.select(*cols, "_key", "_version").write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(f"{self.schemas[dataset]}, _key string, _version string").parquet(path)

    def finish(self, cid: str, log_rows: DataFrame) -> None:
        """Write the log rows (key, version, info): the commit point.  The log is
        one file, so the commit is atomic; a shuffle before it keeps the work
        that makes the rows spread over all tasks."""
        log_rows.select("key", "version", "info").repartition(1).write.mode("errorifexists").parquet(
            f"{self.root}/log/commit={cid}"
        )

    def commit(self, data: Mapping[str, DataFrame], log_rows: DataFrame) -> str:
        """Write ``data`` (each frame with ``_key`` and ``_version``
        columns) and then the log rows.  Returns the commit id."""
        cid = self.begin()
        for name, df in data.items():
            self.write(cid, name, df)
        self.finish(cid, log_rows)
        return cid
