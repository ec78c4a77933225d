"""Turn a stream of TOC fetch results into toc rows, upserted by URL.

Each micro-batch keeps the status-200 fetches of indexed URLs, takes per
URL its latest fetch (ties: greatest body), flattens it, and commits the
rows with version ``fetched_at|digest of the body``, so the log holds no document.
The store keeps, per URL, the
greatest version, so a later successful fetch replaces the rows of an
earlier one, a repeated delivery changes nothing and failed fetches leave
earlier rows in place, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.operators import toc
from pricelens.plans.store import Store
from pricelens.schemas import TOC_SCHEMA


def fetch_version() -> F.Column:
    """Text ordered by fetched_at (fetches of one URL at one time are copies); the
    instant is written as zero-padded microseconds, independent of the session time
    zone."""
    return F.concat(F.lpad(F.unix_micros(F.col("fetched_at")).cast("string"), 20, "0"), F.lit("|"), F.sha2("body", 256))


def toc_store(spark: SparkSession, store_root: str) -> Store:
    return Store(spark, store_root, {"toc": TOC_SCHEMA})


def upsert_fetches(spark: SparkSession, fetches: DataFrame, urls: DataFrame, store: Store) -> None:
    """Commit the TOC rows of one batch of fetches, keyed by URL."""
    indexed = fetches.filter(F.col("http_status") == 200).join(urls.select("url").distinct(), "url", "left_semi")
    best = indexed.groupBy("url").agg(F.max(F.struct("fetched_at", "body")).alias("f")).select(
        "url", F.col("f.fetched_at").alias("fetched_at"), F.col("f.body").alias("body")
    )
    best = best.select(
        "url", "body", fetch_version().alias("version"), toc.is_one_json_object(F.col("body")).alias("ok")
    ).checkpoint()
    docs = best.filter("ok").select(
        "url", "body", F.col("url").alias("_key"), F.col("version").alias("_version")
    )
    rows = toc.flatten_toc(docs, carry=["_key", "_version"])
    log = best.select(F.col("url").alias("key"), "version", F.lit(None).cast("string").alias("info"))
    store.commit({"toc": rows}, log)


def start_toc_stream(fetches: DataFrame, urls: DataFrame, store_root: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Run ``upsert_fetches`` over a stream of fetch results."""
    spark = fetches.sparkSession
    store = toc_store(spark, store_root)

    def batch(df: DataFrame, epoch: int) -> None:
        upsert_fetches(df.sparkSession, df, urls, store)

    q = fetches.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return (q.trigger(availableNow=True) if available_now else q).start()


def read_toc(spark: SparkSession, store_root: str) -> DataFrame:
    return toc_store(spark, store_root).read("toc")
