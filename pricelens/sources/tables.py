"""The raw input tables of a loader run.

A run starts from four tables:

toc_index       lines of the URL index files (``index_file``, ``line``)
toc_fetches     one row per HTTP fetch of a TOC URL (``url``, ``fetched_at``,
                ``http_status``, ``body``)
landed_files    the download folder as a binary-file listing (``path``,
                ``modificationTime``, ``length``, ``content``) -- the schema
                of Spark's ``binaryFile`` source, so a live folder can be
                read with ``spark.read.format("binaryFile")`` instead
archived_files  listing of the archive folder (``path``,
                ``modificationTime``, ``length``)

``RawTables`` reads them from a folder that holds ``<name>.parquet`` for
each, or wraps DataFrames a caller already has.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("toc_index", "toc_fetches", "landed_files", "archived_files")


@dataclass
class RawTables:
    """Lazy access to the raw tables; each is read once per instance."""

    spark: SparkSession
    folder: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.folder is None:
                raise KeyError(f"table {name!r} was not given and no folder is set")
            self.frames[name] = self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        return self.frames[name]

    @property
    def toc_index(self) -> DataFrame:
        return self.table("toc_index")

    @property
    def toc_fetches(self) -> DataFrame:
        return self.table("toc_fetches")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def archived_files(self) -> DataFrame:
        return self.table("archived_files")
