"""Resumable loaders: TOC, allowed amounts and in-network files.

Each loader lists the work not yet committed (an anti join against the
store's log), splits it into batches, and commits each batch atomically:
the batch's rows and its per-key ledger rows become visible together or
not at all (see ``plans.store``).  A loader stopped at any point, even in
the middle of a write, can simply be run again; a second run over the same
inputs adds nothing.

Batches are ordered by arrival (modification time, then path) and formed
on the listing, which carries no file bytes, so planning stays cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import allowed_amounts as oon
from pricelens.operators import in_network as inn
from pricelens.operators import landing, toc
from pricelens.operators.downloads import archive_plan
from pricelens.plans.staging import StagedDocuments, stage_documents
from pricelens.plans.store import Store
from pricelens.plans.transfer import copy_contents
from pricelens.session import checkpoint_root
from pricelens.schemas import (
    ALLOWED_AMOUNTS_SCHEMA,
    IN_NETWORK_RATES_SCHEMA,
    PLAN_COLUMNS,
    PROVIDER_REFERENCES_SCHEMA,
    TOC_SCHEMA,
)
from pricelens.sources.splitter import amounts_are_numbers

# Hook called with a step name ("data_written", "batch_committed"); tests
# raise from it to stop a load at that point.
StepHook = Callable[[str], None]

DEFAULT_FILES_PER_BATCH = 2000
DEFAULT_URLS_PER_BATCH = 20000

#: Batches grow with the load instead of becoming more than about twice this number:
#: each has a fixed cost, and a stopped load repeats a small part of its work either way.
MOST_BATCHES = 8


def _noop(step: str) -> None:
    return None


def arrival_batches(pending: DataFrame, per_batch: int, order: list[str]) -> list[DataFrame]:
    """The batches of ``number_batches``, each as its own listing."""
    numbered, ids = number_batches(pending, per_batch, order)
    return [numbered.filter(F.col("batch") == i).drop("batch") for i in ids]


def number_batches(pending: DataFrame, per_batch: int, order: list[str]) -> tuple[DataFrame, list[int]]:
    """Split a listing into batches of about ``per_batch`` rows (more when they
    would be too many, see ``MOST_BATCHES``), in arrival order: the listing with its
    ``batch`` number, and the numbers in use.

    ``order[0]`` is the arrival column: a timestamp (files, grouped by UTC
    arrival day) or text (URLs, one group).  Only the row count per day
    reaches the driver; consecutive days are packed into batches of about
    ``per_batch`` rows, and a day with more rows than that is split by a
    hash of the row.  No global sort or single-partition window is needed.
    The listing is checkpointed so every batch sees the same assignment.
    """
    spark = pending.sparkSession
    checkpoint_root(spark)
    if pending.schema[order[0]].dataType.typeName() == "timestamp":
        day = F.floor(F.unix_micros(F.col(order[0])) / F.lit(86_400_000_000))
    else:
        day = F.lit(0).cast("bigint")
    keyed = pending.withColumn("_day", day).checkpoint()
    counts = sorted((r[0], r[1]) for r in keyed.groupBy("_day").count().collect())
    per_batch = max(per_batch, -(-sum(n for _, n in counts) // MOST_BATCHES))
    plan: list[tuple[int, int, int]] = []  # (first day, parts, first batch), oldest first
    batch, filled = 0, 0
    for d, n in counts:
        if n > per_batch:
            if filled:
                batch, filled = batch + 1, 0
            parts = -(-n // per_batch)
            plan.append((d, parts, batch))
            batch += parts
            continue
        if filled and filled + n > per_batch:
            batch, filled = batch + 1, 0
        if not filled:
            plan.append((d, 1, batch))
        filled += n
    last = batch + bool(filled)
    if last <= 1:  # everything fits one batch
        return keyed.drop("_day").withColumn("batch", F.lit(0)), [0] * last
    # A few ranges of days, so their batches are an expression and need no join.
    row_hash = F.xxhash64(*[F.col(c) for c in order])
    number = F.coalesce(*[
        F.when(F.col("_day") >= d, F.pmod(row_hash, F.lit(parts)).cast("int") + first) for d, parts, first in reversed(plan)
    ])
    return keyed.withColumn("batch", number).drop("_day").checkpoint(), list(range(last))


def stage_in_batches(spark: SparkSession, files: DataFrame, pending: DataFrame, per_batch: int, arrays: list[str],
                     **options) -> Iterator[StagedDocuments]:
    """Split the ``pending`` ones (path, modificationTime) of ``files`` in one pass
    over the bytes, and yield the staged rows batch by batch, in arrival order.
    ``options`` are those of ``stage_documents``."""
    numbered, ids = number_batches(pending, per_batch, ["modificationTime", "path"])
    if ids:
        batches = numbered.groupBy("path").agg(F.min("batch").alias("batch"))
        staged = stage_documents(spark, files, arrays, batches=batches, **options)
        yield from (staged.batch(i) for i in ids)


def _stage_pending(spark: SparkSession, files: DataFrame, store: Store, *args, **options) -> Iterator[StagedDocuments]:
    """``stage_in_batches`` for every file that ``store`` has not committed yet."""
    committed = store.committed_keys().withColumnRenamed("key", "path")
    pending = files.select("path", "modificationTime").join(committed.hint("merge"), "path", "left_anti")
    return stage_in_batches(spark, files, pending, *args, **options)


def _info(**cols) -> F.Column:
    return F.to_json(F.struct(*[c.alias(k) for k, c in cols.items()]))


# ------------------------------------------------------------------ TOC


TOC_DATASETS = {"toc": TOC_SCHEMA}


def load_toc(
    spark: SparkSession,
    urls: DataFrame,
    toc_fetches: DataFrame,
    store_root: str,
    per_batch: int = DEFAULT_URLS_PER_BATCH,
    hook: StepHook = _noop,
) -> Store:
    """Append the TOC rows of every URL not loaded yet.

    Each distinct URL is loaded once.  URLs that give no document are
    recorded in the log with a reason (``no_success_fetch`` or
    ``not_json_object``) and retried by the next run; their log rows rank
    below a loaded one, so a later success replaces nothing and adds the
    rows once.
    """
    store = Store(spark, store_root, TOC_DATASETS)
    loaded = store.log().filter(F.col("version") == "1").select(F.col("key").alias("url"))
    pending = urls.select("url").distinct().join(loaded, "url", "left_anti")
    fetched = toc.latest_success(toc_fetches).select("url", "ok", "body")
    fetched = fetched.join(pending, "url", "left_semi").checkpoint()  # read once for all batches and their logs
    for batch in arrival_batches(pending, per_batch, ["url"]):
        batch = batch.join(fetched, "url", "left")
        docs = batch.filter("ok").select("url", "body", F.col("url").alias("_key"))
        rows = toc.flatten_toc(docs, carry=["_key"])
        ok = F.coalesce(F.col("ok"), F.lit(False))
        reason = F.when(F.col("ok").isNull(), F.lit("no_success_fetch")).when(~ok, F.lit("not_json_object"))
        log = batch.select(
            F.col("url").alias("key"),
            F.when(ok, F.lit("1")).otherwise(F.lit("0")).alias("version"),
            _info(status=F.when(ok, F.lit("loaded")).otherwise(F.lit("failed")), reason=reason).alias("info"),
        )
        store.commit({"toc": rows.withColumn("_version", F.lit("1"))}, log)
        hook("batch_committed")
    return store


# ------------------------------------------------------------------ allowed amounts


OON_DATASETS = {"allowed_amounts": ALLOWED_AMOUNTS_SCHEMA}


@dataclass
class AllowedAmountLoad:
    store: Store
    archive: Store | None

    def rows(self) -> DataFrame:
        return self.store.read("allowed_amounts")

    def ledger(self) -> DataFrame:
        """One row per landed allowed-amount file seen: path, fn, status,
        reason, n_rows, last_updated_on."""
        info = F.from_json(
            "info", "fn string, status string, reason string, n_rows bigint, last_updated_on date"
        )
        return self.store.current().select(F.col("key").alias("path"), info.alias("i")).select("path", "i.*")


def allowed_amount_batches(
    spark: SparkSession, files: DataFrame, plans: DataFrame, per_batch: int = DEFAULT_FILES_PER_BATCH
) -> Iterator[tuple[StagedDocuments, DataFrame]]:
    """Allowed-amount ``files`` batch by batch, in arrival order: the staged batch and
    its allowed_amounts rows with their ``path``."""
    pending, by_stem = files.select("path", "modificationTime"), plans.withColumnRenamed("fn", "stem")
    for staged in stage_in_batches(spark, files, pending, per_batch, ["out_of_network"], check=amounts_are_numbers, lookup=by_stem):
        yield staged, staged_rows(staged, staged_files(staged), oon.DEFAULT_PARENT)


def load_allowed_amounts(
    spark: SparkSession,
    landed: DataFrame,
    plans: DataFrame,
    store_root: str,
    archive_folder: str | None = None,
    parent: str = oon.DEFAULT_PARENT,
    per_batch: int = DEFAULT_FILES_PER_BATCH,
    hook: StepHook = _noop,
) -> AllowedAmountLoad:
    """Quarantine, flatten, append and archive every allowed-amount file of
    ``landed`` not yet in the ledger.

    All files are split and checked in one pass over their bytes, and their plans
    are looked up once, so a batch handles only its own files.  Per batch:
    write the accepted files' rows, then commit the ledger rows (path,
    status, reason, row count, document date).  Accepted files are copied
    to ``archive_folder`` only after their batch is committed; the copy is
    itself recorded, so each file is archived once.
    """
    store = Store(spark, store_root, OON_DATASETS)
    archive = Store(spark, store_root + "/_archive", {}) if archive_folder else None
    files = landing.files_of_kind(landed, landing.KIND_ALLOWED)
    by_stem = plans.withColumnRenamed("fn", "stem")
    for staged in _stage_pending(spark, files, store, per_batch, ["out_of_network"], check=amounts_are_numbers, lookup=by_stem):
        _commit_allowed_amounts(store, staged, parent, hook)
        hook("batch_committed")
    if archive is not None:
        archive_accepted(spark, store, archive, landed, archive_folder)
    return AllowedAmountLoad(store, archive)


def staged_files(staged: StagedDocuments) -> DataFrame:
    """``allowed_amount_files`` of a batch, with the plans looked up for its inventory."""
    plans = staged.inventory.select(F.col("stem").alias("fn"), *PLAN_COLUMNS).distinct()
    return oon.allowed_amount_files(staged.headers(), staged.inventory, plans)


def staged_rows(staged: StagedDocuments, files: DataFrame, parent: str) -> DataFrame:
    """allowed_amounts rows of a batch, with their ``path``; ``files`` names the
    accepted ones."""
    return oon.flatten_allowed_amounts(staged.section("out_of_network"), files, parent, with_path=True)


def _commit_allowed_amounts(store: Store, staged: StagedDocuments, parent, hook) -> None:
    files = staged_files(staged).checkpoint()
    rows = staged_rows(staged, files, parent)
    keyed = rows.withColumn("_key", F.col("path")).withColumn("_version", F.lit("")).drop("path")
    cid = store.begin()
    written = store.write(cid, "allowed_amounts", keyed)
    hook("data_written")
    # Row counts come from the written rows (no second flatten).
    counts = written.groupBy(F.col("_key").alias("path")).agg(F.count("*").alias("n_rows"))
    status = staged.status().join(staged.inventory.select("path", F.col("stem").alias("fn")).hint("merge"), "path")
    dates = files.select("path", "last_updated_on")
    ledger = status.join(counts.hint("merge"), "path", "left").join(dates.hint("merge"), "path", "left")
    log = ledger.select(
        F.col("path").alias("key"),
        F.lit("").alias("version"),
        _info(
            fn=F.col("fn"), status=F.col("status"), reason=F.col("reason"),
            n_rows=F.coalesce(F.col("n_rows"), F.lit(0)), last_updated_on=F.col("last_updated_on"),
        ).alias("info"),
    )
    store.finish(cid, log)


def archive_accepted(spark: SparkSession, store: Store, archive: Store, landed: DataFrame, folder: str) -> DataFrame:
    """Copy accepted, committed, not yet archived files to ``folder`` under
    their landed name and record each copy, with what the archive held under
    that name before ('same' or 'different' bytes).  Returns that record.

    The landed file itself is left in place: removing it is the landing
    folder's own clean-up, driven by the archive log.  A 'different' file was
    not archived, so its landed copy must stay.
    """
    accepted = store.current().filter(F.get_json_object("info", "$.status") == "ok").select(F.col("key").alias("path"))
    todo = accepted.join(archive.committed_keys().withColumnRenamed("key", "path"), "path", "left_anti")
    plan = archive_plan(todo, folder)
    with_bytes = plan.join(landed.select("path", "content"), "path")
    copied = copy_contents(with_bytes, "archive_path").checkpoint()
    log = copied.select(F.col("path").alias("key"), F.lit("").alias("version"), _info(
        archive_path=F.col("archive_path"), bytes=F.col("bytes"), status=F.col("status")).alias("info"))
    archive.commit({}, log)
    return copied


# ------------------------------------------------------------------ in-network


INN_DATASETS = {
    "provider_references": PROVIDER_REFERENCES_SCHEMA,
    "in_network_rates": IN_NETWORK_RATES_SCHEMA,
}


def load_in_network(
    spark: SparkSession,
    landed: DataFrame,
    store_root: str,
    per_batch: int = DEFAULT_FILES_PER_BATCH,
    hook: StepHook = _noop,
    tables: Sequence[str] = tuple(INN_DATASETS),
) -> Store:
    """Load provider references and rates of every in-network file not yet
    in the ledger; both tables of a batch become visible together.

    ``tables`` may name one of the two, for a store that holds only that one:
    the elements of the other are checked and counted, but not written.

    The ledger row of each file holds its status, reason, array sizes and
    the number of items missing a required key.
    """
    store = Store(spark, store_root, INN_DATASETS)
    files = landing.files_of_kind(landed, landing.KIND_IN_NETWORK)
    arrays = [inn.SECTION_REFERENCES, inn.SECTION_ITEMS]
    flatten = {
        "provider_references": (inn.SECTION_REFERENCES, inn.flatten_provider_references),
        "in_network_rates": (inn.SECTION_ITEMS, inn.flatten_in_network_rates),
    }
    emit = [flatten[table][0] for table in tables]
    for staged in _stage_pending(spark, files, store, per_batch, arrays, required=inn.REQUIRED_ITEM_KEYS, emit=emit):
        dim = inn.in_network_files(staged.headers(), staged.inventory)
        status = staged.status().join(staged.inventory.select("path", F.col("stem").alias("source")).hint("merge"), "path")
        log = status.select(
            F.col("path").alias("key"),
            F.lit("").alias("version"),
            _info(
                source=F.col("source"), status=F.col("status"), reason=F.col("reason"),
                n_items=F.coalesce(F.col("counts")[inn.SECTION_ITEMS], F.lit(0)),
                n_references=F.coalesce(F.col("counts")[inn.SECTION_REFERENCES], F.lit(0)),
                n_items_missing_keys=F.coalesce(F.col("counts")[f"{inn.SECTION_ITEMS}_missing_keys"], F.lit(0)),
            ).alias("info"),
        )
        cid = store.begin()
        for table in tables:
            section, rows_of = flatten[table]
            rows = rows_of(staged.section(section), dim, with_path=True, spread=True)  # dim names the accepted files
            store.write(cid, table, rows.withColumn("_key", F.col("path")).withColumn("_version", F.lit("")))
        hook("data_written")
        store.finish(cid, log)
        hook("batch_committed")
    return store
