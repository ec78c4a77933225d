"""Stage landed documents as Parquet rows of top-level elements.

``stage_documents`` runs the splitter once over the selected files and
writes its rows, partitioned by section, under the shared work folder.
Later jobs read one section at a time (partition pruning) and, because the
staged Parquet files are split by row group, in parallel even when one
input file was huge.  Staging also cuts the lineage: a lost executor costs
a re-read of staged rows, not a re-decompression of the inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.joins import broadcast_if_small, stored_for_merge, tasks_for_all_cores
from pricelens.plans.store import read_rows
from pricelens.session import new_work_folder
from pricelens.sources.large_documents import split_large_documents
from pricelens.sources.splitter import SECTION_HEADER, SECTION_STATUS, SPLIT_SCHEMA, split_documents

#: Compressed size from which one task would take too long for a file.
LARGE_BYTES = 256 << 20

#: Ending of the folder beside the staged rows that holds the inventory by batch.
INVENTORY = "-files"


@dataclass(frozen=True)
class StagedDocuments:
    """Staged split rows of a set of files, plus their inventory."""

    spark: SparkSession
    folder: str
    inventory: DataFrame  # path, name, stem, kind, length, modificationTime, and columns looked up
    arrays: tuple[str, ...]
    _cache: dict = field(default_factory=dict, compare=False, repr=False)

    def _rows(self) -> DataFrame:
        return read_rows(self.spark, self.folder, SPLIT_SCHEMA)

    def batch(self, nr: int) -> StagedDocuments:
        """The staged rows and inventory of one batch (see ``stage_documents``).
        Both lie in the batch's own folders, so nothing of other batches is read."""
        inventory = read_rows(self.spark, f"{self.folder}{INVENTORY}/batch={nr}", self.inventory.drop("batch").schema)
        return replace(self, folder=f"{self.folder}/batch={nr}", inventory=inventory, _cache={})

    def section(self, name: str) -> DataFrame:
        """All rows of one section (path, ordinal, element), any status."""
        return self._rows().filter(F.col("section") == name).select("path", "ordinal", "element")

    def status(self) -> DataFrame:
        """One row per file: path, status, reason and per-array counts."""
        counts = F.from_json(F.col("element"), "map<string, bigint>")
        return (
            self._rows()
            .filter(F.col("section") == SECTION_STATUS)
            .select("path", "status", "reason", counts.alias("counts"))
        )

    def ok_paths(self) -> DataFrame:
        """Paths of files that passed every check (small: one row per file),
        materialized once per staged set."""
        if "ok" not in self._cache:
            self._cache["ok"] = broadcast_if_small(self.status().filter(F.col("status") == "ok").select("path"))
        return self._cache["ok"]

    def ok_section(self, name: str) -> DataFrame:
        """Rows of one section from files that passed every check."""
        return self.section(name).join(self.ok_paths(), "path", "left_semi")

    def headers(self) -> DataFrame:
        """Header rows (path, element) of files that passed every check."""
        ok = self.status().filter(F.col("status") == "ok").select("path")
        return self.section(SECTION_HEADER).join(ok.hint("merge"), "path", "left_semi").select("path", "element")


def stage_documents(
    spark: SparkSession,
    files: DataFrame,
    arrays: Sequence[str],
    check: Callable[[str, object], bool] | None = None,
    folder: str | None = None,
    required: Mapping[str, Sequence[str]] | None = None,
    batches: DataFrame | None = None,
    emit: Sequence[str] | None = None,
    large_bytes: int = LARGE_BYTES,
    lookup: DataFrame | None = None,
) -> StagedDocuments:
    """Split ``files`` (inventory columns plus ``content`` or a readable
    ``path``) and write the rows under ``folder`` (a new work folder by
    default).  Returns a handle to read them back.  ``emit`` names the arrays
    whose elements are staged (all by default); every array is checked.  Files of
    ``large_bytes`` or more are shared by many tasks each.

    ``batches`` (path, batch), one row per path, limits the work to its files and
    keeps their rows apart by batch: file bytes are read once, however many
    batches are committed from them.

    ``lookup`` has one row per ``stem``, whose other columns are added to the
    inventory (null for files it does not name)."""
    folder = folder or new_work_folder(spark, "sections")
    inventory = files.drop("content")
    sections = ["section"]
    if batches is not None:
        # One row per file grows with the input, so it is shuffled to the files and their
        # batch goes through the splitter with them: the driver collects none of it.
        batches = stored_for_merge(batches)
        files = files.repartition(tasks_for_all_cores(files), "path").join(batches, "path")
        inventory = inventory.join(batches, "path")
        sections = ["batch", "section"]
    if lookup is not None:
        inventory = inventory.join(lookup.hint("merge"), "stem", "left")
    if batches is not None:
        inventory.repartition("batch").write.partitionBy("batch").parquet(folder + INVENTORY)
        inventory = spark.read.schema(inventory.schema).parquet(folder + INVENTORY)
    large = F.col("length") >= large_bytes
    rows = split_documents(files.filter(~large), arrays, check, required=required, emit=emit)
    if not inventory.filter(large).isEmpty():
        shared = split_large_documents(files.filter(large), arrays, check, required=required, emit=emit)
        if batches is not None:
            shared = shared.join(F.broadcast(inventory.filter(large).select("path", "batch").distinct()), "path")
        rows = rows.unionByName(shared)
    rows.write.partitionBy(*sections).parquet(folder)
    return StagedDocuments(spark, folder, inventory, tuple(arrays))
