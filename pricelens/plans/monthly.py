"""The whole monthly load as one run that can be stopped anywhere.

Steps: fetch the tables of contents, plan the downloads, download, load allowed
amounts, load in-network files, archive.  One record, a store of its own, holds
what every finished step brought; the steps after it read that, and a run that
was stopped begins with the first step not recorded.  Each step is safe to repeat
itself: the tables take every document and file once.

All months share the four tables under one root folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import percent_encode
from pricelens.operators import downloads, landing, toc
from pricelens.plans import loaders
from pricelens.plans.archive import archive_files
from pricelens.plans.store import Store
from pricelens.plans.transfer import DOWNLOAD_SCHEMA, download_files, fetch_documents

RECORD_DATASETS = {
    "documents": "url string, fetched_at timestamp, http_status int, body string",
    "requests": "name string, url string, needs_token boolean",
    "downloads": DOWNLOAD_SCHEMA,
}


@dataclass
class MonthlyRun:
    """One month's load under ``root``; ``hook`` is called with a step's name
    before that step is recorded."""

    spark: SparkSession
    root: str
    month: str
    hook: Callable[[str], None] = lambda step: None

    def __post_init__(self) -> None:
        self.record = Store(self.spark, f"{self.root}/record", RECORD_DATASETS)

    def _step(self, name: str, work: Callable[[], DataFrame | None]) -> DataFrame | None:
        """Do ``work`` unless it is recorded; returns the rows it brought."""
        key = f"{self.month}/{name}"
        if self.record.committed_keys().filter(F.col("key") == key).isEmpty():
            rows = work()
            commit = self.record.begin()
            if rows is not None:
                self.record.write(commit, name, rows.withColumn("_key", F.lit(key)).withColumn("_version", F.lit("")))
            self.hook(name)
            self.record.finish(commit, self.spark.range(1).select(F.lit(key).alias("key"), F.lit("").alias("version"), F.lit("{}").alias("info")))
        if name in RECORD_DATASETS:
            return self.record.read(name, with_key=True).filter(F.col("_key") == key).drop("_key")
        return None

    def _landed(self, saved: DataFrame) -> DataFrame:
        """The listing of the files that were saved."""
        folder = f"{self.root}/landing/"
        if folder.startswith("/"):
            folder = "file:" + folder
        path = F.concat(F.lit(folder), percent_encode(F.col("name")) if folder.startswith("file:") else F.col("name"))
        here = saved.filter(F.col("status").isin("ok", "exists"))
        return here.select(path.alias("path"), F.lit(0).cast("timestamp").alias("modificationTime"), F.col("bytes").alias("length"))

    def load(
        self,
        urls: DataFrame,
        requests: Callable[[DataFrame], DataFrame],
        token: str | None = None,
        pause_seconds: float = 60.0,
    ) -> DataFrame:
        """Load the tables of contents of ``urls`` (url, and request: what to call
        for it) and the files they list.

        ``requests`` turns toc rows into the files to download (name, url,
        needs_token).  Returns one row per planned name: name, kind, outcome
        ('failed', 'refused', 'unread', 'quarantined' or 'loaded') and n_rows, the
        rows it added to allowed_amounts or in_network_rates.  A document or file
        that can't be used is recorded with a reason and stops nothing else.
        """
        def fetched() -> DataFrame:
            calls = urls.select("url", "request").distinct()
            answers = fetch_documents(calls.select(F.col("request").alias("url")).distinct()).withColumnRenamed("url", "request")
            return calls.join(answers, "request")

        documents = self._step("documents", fetched)
        contents = loaders.load_toc(self.spark, urls, documents, f"{self.root}/toc")
        listed = urls.select(F.col("url").alias("_key")).distinct()
        rows = contents.read("toc", with_key=True).join(listed, "_key", "left_semi").drop("_key")
        planned = self._step("requests", lambda: requests(rows))
        saved = self._step("downloads", lambda: download_files(planned, f"{self.root}/landing", token=token, pause_seconds=pause_seconds))
        files = self._landed(saved).checkpoint()

        amounts = loaders.load_allowed_amounts(self.spark, files, toc.plan_metadata(rows), f"{self.root}/allowed-amounts")
        self.hook("allowed amounts")
        networks = loaders.load_in_network(self.spark, files, f"{self.root}/in-network")
        self.hook("in-network")
        ledger = amounts.ledger().select("path", "status", "n_rows").join(files.select("path"), "path", "left_semi")
        accepted = files.join(ledger.filter("status = 'ok'"), "path", "left_semi")

        def archived() -> None:
            archive_files(self.spark, accepted, f"{self.root}/archive", f"{self.root}/archive-record")

        self._step("archive", archived)

        status = F.get_json_object("info", "$.status").alias("status")
        n_rates = networks.read("in_network_rates", with_key=True).groupBy(F.col("_key").alias("path")).agg(F.count("*").alias("n_rows"))
        read = ledger.unionByName(networks.current().select(F.col("key").alias("path"), status).join(n_rates, "path", "left"))
        names = landing.landing_inventory(files).select("path", "name")
        kind = landing.file_kind(F.coalesce("name", F.lit(""))).alias("kind")
        found = saved.select("name", kind, F.col("status").alias("download")).join(names.join(read, "path"), "name", "left")
        outcome = (
            F.when(F.col("download").isin("failed", "refused"), F.col("download"))
            .when(F.col("kind") == landing.KIND_OTHER, "unread")
            .when(F.col("status") == "ok", "loaded")
            .otherwise("quarantined")
        )
        n_rows = F.when(outcome == "loaded", F.coalesce("n_rows", F.lit(0))).otherwise(0).cast("bigint")
        return found.select("name", "kind", outcome.alias("outcome"), n_rows.alias("n_rows"))


def pending_requests(rows: DataFrame, landed: DataFrame, archived: DataFrame, base: str) -> DataFrame:
    """Requests for all files that toc ``rows`` list and neither folder holds."""
    plans = downloads.oon_download_plan(rows, landed, archived), downloads.inn_download_plan(rows, landed)
    return downloads.download_requests(*plans, base).select("name", "url", "needs_token")
