"""Attach plans to allowed-amount files while both arrive as streams.

Files land before or after the table of contents that lists them.  The two
streams are joined on the file key within a time range, so Spark keeps a file
only until its waiting time is over and an offer only as long as a file may still
ask for it.  An aggregate behind the join chooses one offer for each file and
emits it once, when no other can follow.
"""

from __future__ import annotations

from collections import deque
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.operators import landing, toc
from pricelens.schemas import PLAN_COLUMNS
from pricelens.sources import splitter

DAY = 86_400_000_000  # in microseconds


def accepted_files(landed: DataFrame) -> DataFrame:
    """path, fn and modificationTime of the allowed-amount files of a stream
    (with ``content``) that pass every check."""
    splitter.ship_by_value(splitter)

    def status(path: str, content: bytes | None) -> str:
        content = content or b""
        rows = splitter.split_one(path, splitter._byte_chunks(content), content[:2], ["out_of_network"], splitter.amounts_are_numbers)
        return deque(rows, maxlen=1)[0][4]  # the last row tells a file's status

    @F.pandas_udf("boolean")
    def accepted(path: pd.Series, content: pd.Series) -> pd.Series:
        return pd.Series([status(*file) == "ok" for file in zip(path, content)])

    files = landing.files_of_kind(landed, landing.KIND_ALLOWED)
    return files.filter(accepted("path", "content")).select("path", F.col("stem").alias("fn"), "modificationTime")


def plan_offers(fetches: DataFrame) -> DataFrame:
    """The plans that fetched tables of contents offer to allowed-amount files: fn,
    fetched_at and the columns that order offers."""
    got = fetches.filter((F.col("http_status") == 200) & toc.is_one_json_object(F.col("body")))
    rows = toc.flatten_toc(got, carry=["fetched_at"]).filter(F.col("description") == toc.ALLOWED_AMOUNT_DESCRIPTION)
    return rows.select(toc.file_key(F.col("location")).alias("fn"), "fetched_at", *toc.PLAN_ORDER).filter("fn is not null")


def attach_plans(files: DataFrame, offers: DataFrame, days_before: int = 30, days_after: int = 7, late: str = "1 day") -> DataFrame:
    """One row for each file of the stream: path, fn, fetched_at and the plan columns.

    A file takes the greatest of the earliest offers fetched from ``days_before``
    days before to ``days_after`` days after it landed (limits included), or nulls
    where there is none.  It is emitted when both streams are past that time by
    ``late``, which is also how far rows of a stream may be out of order.
    """
    landed = F.col("modificationTime")
    offers = offers.withWatermark("fetched_at", late).withColumnRenamed("fn", "offered_fn")
    # The first range tells Spark how long to keep rows; its days may have 23 or 25
    # hours, so it is a day wider than the second, exact one.
    kept = (F.col("fetched_at") >= landed - F.lit(timedelta(days_before + 1))) & (F.col("fetched_at") <= landed + F.lit(timedelta(days_after + 1)))
    after = F.unix_micros("fetched_at") - F.unix_micros(landed)
    in_time = kept & after.between(-days_before * DAY, days_after * DAY)
    both = files.withWatermark("modificationTime", late).join(offers, (F.col("fn") == F.col("offered_fn")) & in_time, "left_outer")
    earliest = (-F.unix_micros("fetched_at")).alias("earliest")
    offer = F.when(F.col("offered_fn").isNotNull(), F.struct(earliest, *toc.PLAN_ORDER))
    return both.groupBy("path", "fn", "modificationTime").agg(F.max(offer).alias("offer")).select(
        "path", "fn", F.timestamp_micros(-F.col("offer.earliest")).alias("fetched_at"), *[f"offer.{c}" for c in PLAN_COLUMNS]
    )


def start_plan_stream(landed: DataFrame, fetches: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the files of the stream ``landed`` with the plans of the stream
    ``fetches`` to Parquet files in ``folder``, each file once, also after a restart
    from ``checkpoint``.  After a restart, waiting times go on once both streams have
    brought new rows."""
    rows = attach_plans(accepted_files(landed), plan_offers(fetches))
    q = rows.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
    return (q.trigger(availableNow=True) if available_now else q).start()
