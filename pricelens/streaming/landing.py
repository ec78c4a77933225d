"""Load landed files as they arrive, with Structured Streaming.

The landing folder is read as a stream of files (``binaryFile`` source,
oldest first, ``maxFilesPerTrigger`` per batch).  Each micro-batch runs the
same resumable loader as the batch jobs through ``foreachBatch``; the
loader skips files already in its ledger, so a batch replayed after a
restart from the stream checkpoint neither loses nor repeats a file, and
late files are simply loaded when they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.operators.landing import landing_inventory
from pricelens.plans import loaders
from pricelens.plans.store import Store
from pricelens.session import checkpoint_root


def landing_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 500) -> DataFrame:
    """A stream of the landing folder's files (path, modificationTime,
    length, content), oldest first."""
    return (
        spark.readStream.format("binaryFile")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .load(landing_dir)
    )


def _run(query_builder, available_now: bool) -> StreamingQuery:
    builder = query_builder.trigger(availableNow=True) if available_now else query_builder
    return builder.start()


def start_allowed_amount_stream(
    files: DataFrame,
    plans: DataFrame,
    store_root: str,
    checkpoint: str,
    archive_folder: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Load allowed-amount files of the ``files`` stream into the
    allowed_amounts store, quarantining bad files and archiving accepted
    ones after their batch is committed.  ``plans`` is computed once, when the
    stream starts."""
    checkpoint_root(files.sparkSession)
    plans = plans.checkpoint()

    def batch(df: DataFrame, epoch: int) -> None:
        loaders.load_allowed_amounts(df.sparkSession, df, plans, store_root, archive_folder=archive_folder)

    return _run(files.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint), available_now)


def start_in_network_stream(
    files: DataFrame, store_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Load in-network files of the ``files`` stream into the
    provider_references and in_network_rates store, batch by batch."""

    def batch(df: DataFrame, epoch: int) -> None:
        loaders.load_in_network(df.sparkSession, df, store_root)

    return _run(files.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint), available_now)


def utc_day(ts: F.Column) -> F.Column:
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_counts(files: DataFrame) -> DataFrame:
    """Streaming aggregate: files and bytes per landing day (UTC) and kind.

    No watermark: a file that lands late still counts on the day it
    landed, and the state is one row per (day, kind).
    """
    inv = landing_inventory(files.select("path", "modificationTime", "length"))
    return inv.groupBy(utc_day(F.col("modificationTime")).alias("day"), "kind").agg(
        F.count("*").alias("n_files"), F.sum("length").alias("bytes")
    )


COUNTS_SCHEMA = "day date, kind string, n_files bigint, bytes bigint"


def start_daily_counts(files: DataFrame, store_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the daily counts table: every batch commits the complete
    aggregate as the table's next version."""
    store = Store(files.sparkSession, store_root, {"daily_counts": COUNTS_SCHEMA})

    def batch(df: DataFrame, epoch: int) -> None:
        version = f"{epoch:020d}"
        rows = df.withColumn("_key", F.lit("daily_counts")).withColumn("_version", F.lit(version))
        log = df.sparkSession.createDataFrame([("daily_counts", version, None)], "key string, version string, info string")
        store.commit({"daily_counts": rows}, log)

    q = files.transform(daily_counts).writeStream.outputMode("complete").foreachBatch(batch).option(
        "checkpointLocation", checkpoint
    )
    return _run(q, available_now)


def read_daily_counts(spark: SparkSession, store_root: str) -> DataFrame:
    return Store(spark, store_root, {"daily_counts": COUNTS_SCHEMA}).read("daily_counts")
