"""Named jobs over a folder of raw input tables.

Each public function takes ``(spark, folder)``, where ``folder`` holds the
raw tables as ``<name>.parquet`` (see ``pricelens.sources.tables``), and
returns the job's result as a DataFrame.  Jobs that load documents stage
them first under the shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import whole_number, ymd_date
from pricelens.operators import allowed_amounts as oon
from pricelens.operators import in_network as inn
from pricelens.operators import analytics, downloads, graph, landing, model, similarity, toc
from pricelens.plans import archive, loaders, merges
from pricelens.plans.staging import StagedDocuments, stage_documents
from pricelens.session import new_work_folder
from pricelens.sources.splitter import SECTION_HEADER, amounts_are_numbers
from pricelens.schemas import PLAN_COLUMNS, TOC_COLUMNS, TOC_SCHEMA
from pricelens.sources.tables import RawTables

# ------------------------------------------------------------------ helpers


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)


def backfill_rows(raw: RawTables) -> DataFrame:
    """TOC rows of every indexed URL, each distinct URL once."""
    return toc.toc_rows(toc.all_index_urls(raw.toc_index), raw.toc_fetches)


def stage_allowed_amounts(spark: SparkSession, raw: RawTables, emit: list[str] | None = None) -> StagedDocuments:
    """Split every landed allowed-amount file (with the amount type check);
    ``emit`` as in ``stage_documents``."""
    files = landing.files_of_kind(raw.landed_files, landing.KIND_ALLOWED)
    return stage_documents(spark, files, ["out_of_network"], check=amounts_are_numbers, emit=emit)


def stage_in_network(spark: SparkSession, raw: RawTables, emit: list[str] | None = None) -> StagedDocuments:
    """Split every landed in-network file into its two arrays and header;
    ``emit`` as in ``stage_documents``."""
    files = landing.files_of_kind(raw.landed_files, landing.KIND_IN_NETWORK)
    return stage_documents(
        spark, files, [inn.SECTION_REFERENCES, inn.SECTION_ITEMS], required=inn.REQUIRED_ITEM_KEYS, emit=emit
    )


def quarantine_report(staged: StagedDocuments, key: str) -> DataFrame:
    """path, <key> (stem), status, reason for every staged file."""
    return staged.status().join(staged.inventory.select("path", F.col("stem").alias(key)), "path").select(
        "path", key, "status", "reason", "counts"
    )


def allowed_amount_rows(spark: SparkSession, raw: RawTables, staged: StagedDocuments | None = None,
                        with_path: bool = False, parent: str = oon.DEFAULT_PARENT) -> DataFrame:
    staged = staged or stage_allowed_amounts(spark, raw)
    plans = toc.plan_metadata(backfill_rows(raw))
    files = oon.allowed_amount_files(staged.headers(), staged.inventory, plans)
    return oon.flatten_allowed_amounts(staged.ok_section("out_of_network"), files, parent, with_path=with_path)


def _inn_files(staged: StagedDocuments) -> DataFrame:
    return inn.in_network_files(staged.headers(), staged.inventory)


def provider_reference_rows(spark: SparkSession, raw: RawTables, staged: StagedDocuments | None = None) -> DataFrame:
    staged = staged or stage_in_network(spark, raw, emit=[inn.SECTION_REFERENCES])
    return inn.flatten_provider_references(staged.ok_section(inn.SECTION_REFERENCES), _inn_files(staged))


def in_network_rate_rows(spark: SparkSession, raw: RawTables, staged: StagedDocuments | None = None, by_code: bool = False) -> DataFrame:
    """in_network_rates rows; ``by_code`` as in ``flatten_in_network_rates``."""
    staged = staged or stage_in_network(spark, raw, emit=[inn.SECTION_ITEMS])
    return inn.flatten_in_network_rates(staged.ok_section(inn.SECTION_ITEMS), _inn_files(staged), by_code=by_code)


# ------------------------------------------------------------------ TOC


def toc_latest_index(spark: SparkSession, folder: str) -> DataFrame:
    """The URL index snapshot to load."""
    return toc.latest_index(_raw(spark, folder).toc_index)


def toc_index_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines of the latest URL index."""
    return toc.index_urls(_raw(spark, folder).toc_index)


def toc_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest index's TOC documents into a toc table (blank lines
    dropped; each URL without a document recorded with a reason) and
    return its rows, a URL listed twice in the index counting twice."""
    raw = _raw(spark, folder)
    urls = toc.index_urls(raw.toc_index)
    store = loaders.load_toc(spark, urls, raw.toc_fetches, new_work_folder(spark, "toc"))
    listed = urls.groupBy(F.col("url").alias("_key")).agg(F.count("*").alias("_times"))
    rows = store.read("toc", with_key=True).join(listed, "_key")
    repeated = rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_times").cast("int"))))
    return repeated.select(*TOC_COLUMNS)


def toc_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Load every indexed snapshot's TOC documents, each distinct URL once,
    into a toc table and return its rows."""
    raw = _raw(spark, folder)
    urls = toc.all_index_urls(raw.toc_index)
    return loaders.load_toc(spark, urls, raw.toc_fetches, new_work_folder(spark, "toc")).read("toc")


def toc_fetch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded / failed / missing per URL of the latest index."""
    raw = _raw(spark, folder)
    return toc.fetch_report(toc.index_urls(raw.toc_index), raw.toc_fetches)


def location_file_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Name parts and file key of every distinct TOC location."""
    rows = backfill_rows(_raw(spark, folder))
    return toc.location_file_keys(rows.select("location").filter(F.col("location").isNotNull()).distinct())


def distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct file URLs of the TOC with their row counts."""
    return toc.distinct_locations(backfill_rows(_raw(spark, folder)))


def plan_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """The allowed-amount plan lookup, one row per file key."""
    return toc.plan_metadata(backfill_rows(_raw(spark, folder)))


# ------------------------------------------------------------------ landing folder


def landing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file with decoded name, stem and kind."""
    return landing.landing_inventory(_raw(spark, folder).landed_files)


def identical_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files with byte-identical content."""
    return landing.identical_landed_files(_raw(spark, folder).landed_files)


def redownloaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files landed again although already archived."""
    raw = _raw(spark, folder)
    return landing.redownloaded_files(raw.landed_files, raw.archived_files)


def late_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that landed more than two weeks after their snapshot date."""
    return landing.late_landed_files(_raw(spark, folder).landed_files)


# ------------------------------------------------------------------ allowed amounts


def oon_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Status and reason for every landed allowed-amount file."""
    raw = _raw(spark, folder)
    return quarantine_report(stage_allowed_amounts(spark, raw, emit=[]), "fn").drop("counts")


def oon_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed allowed-amount file: quarantine bad files with a
    reason, append the accepted files' rows to the allowed_amounts table,
    write the per-file ledger, then archive the accepted files.  Returns
    the table's rows."""
    raw = _raw(spark, folder)
    root = new_work_folder(spark, "allowed-amounts")
    plans = toc.plan_metadata(backfill_rows(raw))
    load = loaders.load_allowed_amounts(spark, raw.landed_files, plans, root, archive_folder=root + "/archive")
    return load.rows()


def oon_file_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed allowed-amount file: status, reason, rows, document date."""
    raw = _raw(spark, folder)
    staged = stage_allowed_amounts(spark, raw)
    rows = allowed_amount_rows(spark, raw, staged, with_path=True)
    counts = rows.groupBy("path").agg(F.count("*").alias("n_rows"))
    dates = staged.headers().select(
        "path", ymd_date(F.from_json("element", "last_updated_on string").getField("last_updated_on")).alias("last_updated_on")
    )
    report = quarantine_report(staged, "fn")
    return (
        report.join(counts, "path", "left")
        .join(dates, "path", "left")
        .select("path", "fn", "status", "reason", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "last_updated_on")
    )


# ------------------------------------------------------------------ in-network


def inn_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read status of every landed in-network file with its array sizes."""
    raw = _raw(spark, folder)
    report = quarantine_report(stage_in_network(spark, raw, emit=[]), "source")
    return report.select(
        "path", "source", "status", "reason",
        F.coalesce(F.col("counts")[inn.SECTION_ITEMS], F.lit(0)).alias("n_items"),
        F.coalesce(F.col("counts")[inn.SECTION_REFERENCES], F.lit(0)).alias("n_references"),
    )


def in_network_sections(staged: StagedDocuments) -> DataFrame:
    """Element and header rows of every accepted file: path, source, section,
    ordinal, element."""
    rows = None
    for section in (inn.SECTION_REFERENCES, inn.SECTION_ITEMS, SECTION_HEADER):
        part = staged.ok_section(section).select("path", F.lit(section).alias("section"), "ordinal", "element")
        rows = part if rows is None else rows.unionByName(part)
    return rows.join(staged.inventory.select("path", F.col("stem").alias("source")), "path").select(
        "path", "source", "section", "ordinal", "element"
    )


def inn_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Staged element rows of every accepted in-network file."""
    return in_network_sections(stage_in_network(spark, _raw(spark, folder))).drop("path")


def inn_header(spark: SparkSession, folder: str) -> DataFrame:
    """One header record per accepted in-network file."""
    raw = _raw(spark, folder)
    return _inn_files(stage_in_network(spark, raw, emit=[])).select(
        "source", "reporting_entity_name", "reporting_entity_type", "last_updated_on", "version"
    )


def inn_provider_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed in-network file and return the provider_references
    table: one row per provider group of each accepted file."""
    root, table = new_work_folder(spark, "in-network"), "provider_references"
    return loaders.load_in_network(spark, _raw(spark, folder).landed_files, root, tables=[table]).read(table)


def inn_rate_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the rates of every landed in-network file, with a per-file ledger
    counting items that miss a required key, and return the in_network_rates
    table."""
    root, table = new_work_folder(spark, "in-network"), "in_network_rates"
    return loaders.load_in_network(spark, _raw(spark, folder).landed_files, root, tables=[table]).read(table)


# ------------------------------------------------------------------ allowed-amount reports


def _oon_rows(spark: SparkSession, folder: str) -> DataFrame:
    return allowed_amount_rows(spark, _raw(spark, folder))


def oon_billed_allowed_by_employer_code(spark: SparkSession, folder: str) -> DataFrame:
    """Billed and allowed out-of-network sums per employer and billing code."""
    return analytics.oon_billed_allowed_by_employer_code(_oon_rows(spark, folder))


def oon_allowed_ratio_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed / billed per billing class and place of service."""
    return analytics.oon_allowed_ratio_by_class(_oon_rows(spark, folder))


def top_tins_by_oon_billed(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty TINs with the largest billed out-of-network charges."""
    return analytics.top_tins_by_oon_billed(_oon_rows(spark, folder))


def oon_rows_per_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-network rows, files, employers and sums per plan."""
    return analytics.oon_rows_per_plan(_oon_rows(spark, folder))


def oon_npi_billed(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-network billing per listed NPI."""
    return analytics.oon_npi_billed(_oon_rows(spark, folder))


def oon_service_code_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Place-of-service codes per billing class on allowed amounts."""
    return analytics.oon_service_code_mix(_oon_rows(spark, folder))


# ------------------------------------------------------------------ in-network reports


def _inn_tables(spark: SparkSession, folder: str, by_code: bool = True) -> tuple[DataFrame, DataFrame]:
    raw = _raw(spark, folder)
    staged = stage_in_network(spark, raw)
    return in_network_rate_rows(spark, raw, staged, by_code), provider_reference_rows(spark, raw, staged)


def billing_code_rate_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rate count, files, min, max, mean per code type, code and class."""
    return analytics.billing_code_rate_stats(in_network_rate_rows(spark, _raw(spark, folder)))


def billing_code_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate rate deciles and quartiles per billing code."""
    return analytics.billing_code_rate_quantiles(in_network_rate_rows(spark, _raw(spark, folder)))


def top_codes_by_rate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 billing codes with the most rate rows."""
    return analytics.top_codes_by_rate_rows(in_network_rate_rows(spark, _raw(spark, folder)))


def rate_expiration_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Expired and unreadable expiration dates per in-network file."""
    return analytics.rate_expiration_audit(in_network_rate_rows(spark, _raw(spark, folder)))


def in_network_rate_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated in_network_rates rows collapsed with their copy counts."""
    return analytics.in_network_rate_dedupe(in_network_rate_rows(spark, _raw(spark, folder), by_code=True))


def provider_group_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Provider groups by TIN and NPI set across files."""
    return analytics.provider_group_canonical(provider_reference_rows(spark, _raw(spark, folder)))


def rates_with_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Rates resolved to provider groups and NPIs."""
    rates, refs = _inn_tables(spark, folder, by_code=False)
    return analytics.rates_with_providers(rates, refs)


def distinct_npis_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct NPIs per billing code."""
    rates, refs = _inn_tables(spark, folder)
    return analytics.distinct_npis_per_code(rates, refs)


def npi_code_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rates, TINs and rate range per NPI and billing code."""
    rates, refs = _inn_tables(spark, folder)
    return analytics.npi_code_rates(rates, refs)


def tin_rate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Codes, rows, files and rate range per provider TIN."""
    rates, refs = _inn_tables(spark, folder)
    return analytics.tin_rate_summary(rates, refs)


def rate_changes_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rate changes between snapshot dates per code, class and TIN."""
    rates, refs = _inn_tables(spark, folder)
    return analytics.rate_changes_by_snapshot(rates, refs)


def rate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rates more than ten times above or below their billing code's median."""
    return analytics.rate_outliers(in_network_rate_rows(spark, _raw(spark, folder)))


def _employer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (employer, file_key) pairs of the newest tables of contents."""
    listed = toc.with_file_keys(toc_current(spark, folder)).filter(F.col("file_key").isNotNull())
    return listed.select("employer", "file_key").distinct()


def employer_code_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Negotiated rates per employer and billing code, over the in-network
    files that the employer's newest table of contents lists."""
    return analytics.employer_code_rates(_employer_files(spark, folder), in_network_rate_rows(spark, _raw(spark, folder)))


def cheapest_providers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cheapest providers per employer and billing code, over the in-network
    files that the employer's newest table of contents lists."""
    rates, refs = _inn_tables(spark, folder)
    return analytics.cheapest_providers(_employer_files(spark, folder), rates, refs)


def oon_claims_of_network_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-network payments to providers with an in-network rate for the code."""
    rates, refs = _inn_tables(spark, folder)
    return analytics.oon_claims_of_network_providers(rates, refs, _oon_rows(spark, folder))


def inn_reference_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Rate rows whose provider reference names no group in their file."""
    raw = _raw(spark, folder)
    staged = stage_in_network(spark, raw)
    rates = in_network_rate_rows(spark, raw, staged)
    ids = staged.ok_section(inn.SECTION_REFERENCES).select(
        "path", whole_number(F.get_json_object("element", "$.provider_group_id")).alias("provider_group_id")
    ).join(staged.inventory.select("path", F.col("stem").alias("source")), "path")
    return analytics.reference_integrity(rates, ids)


def duplicate_in_network_items(spark: SparkSession, folder: str) -> DataFrame:
    """In-network items published more than once within a file."""
    raw = _raw(spark, folder)
    staged = stage_in_network(spark, raw, emit=[inn.SECTION_ITEMS])
    items = staged.ok_section(inn.SECTION_ITEMS).join(
        staged.inventory.select("path", F.col("stem").alias("source")), "path"
    )
    return analytics.duplicate_items(items)


def in_vs_out_of_network(spark: SparkSession, folder: str) -> DataFrame:
    """In-network rates against out-of-network allowed amounts per code."""
    raw = _raw(spark, folder)
    return analytics.in_vs_out_of_network(in_network_rate_rows(spark, raw), allowed_amount_rows(spark, raw))


def billing_code_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Billing codes of both file kinds with their most common name."""
    raw = _raw(spark, folder)
    return analytics.billing_code_catalog(in_network_rate_rows(spark, raw), allowed_amount_rows(spark, raw))


def npi_format_report(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded NPIs that are not ten-digit numbers."""
    raw = _raw(spark, folder)
    return analytics.npi_format_report(provider_reference_rows(spark, raw), allowed_amount_rows(spark, raw))


# ------------------------------------------------------------------ TOC reports and graphs


def _toc_keyed(spark: SparkSession, folder: str) -> DataFrame:
    return toc.with_file_keys(backfill_rows(_raw(spark, folder)))


def shared_network_files(spark: SparkSession, folder: str) -> DataFrame:
    """Employers, plans and TOCs listing each in-network file."""
    return toc.shared_network_files(_toc_keyed(spark, folder))


def employer_plan_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """TOCs, plans and files per employer and snapshot date."""
    return toc.employer_plan_file_counts(_toc_keyed(spark, folder))


def plan_network_files(spark: SparkSession, folder: str) -> DataFrame:
    """In-network files pricing each plan per snapshot date."""
    return toc.plan_network_files(_toc_keyed(spark, folder))


def toc_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Files added or removed between an employer's snapshot dates."""
    return toc.toc_snapshot_diff(_toc_keyed(spark, folder))


def employer_network_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Employers clustered through the in-network files they share."""
    links = toc.employer_file_edges(_toc_keyed(spark, folder))
    edges = links.select(
        F.concat(F.lit("E:"), "employer").alias("src"), F.concat(F.lit("F:"), "file_key").alias("dst")
    )
    comps = graph.connected_components(edges).filter(F.col("node").startswith("E:"))
    employers = comps.select(
        F.substring("node", 3, 1 << 30).alias("employer"), F.substring("component", 3, 1 << 30).alias("cluster")
    )
    sizes = employers.groupBy("cluster").agg(F.count("*").alias("size"))
    return employers.join(sizes, "cluster").select("employer", "cluster", "size")


def provider_entity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Organizations: components of TINs and NPIs linked by provider groups."""
    refs = provider_reference_rows(spark, _raw(spark, folder)).filter(F.col("tin_value").isNotNull())
    tin_node = F.concat(F.lit("T:"), F.col("tin_value"))
    edges = refs.select(tin_node.alias("src"), F.explode("npi_lst").alias("npi")).select(
        "src", F.concat(F.lit("N:"), F.col("npi")).alias("dst")
    ).filter(F.col("dst").isNotNull()).distinct()
    linked = graph.connected_components(edges)
    tins = refs.select(tin_node.alias("node")).distinct()
    alone = graph.isolated_nodes(tins.join(linked.select("node"), "node", "left_anti"))
    return linked.unionByName(alone)


# ------------------------------------------------------------------ download planning


def oon_download_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed-amount files still to download, one per name."""
    raw = _raw(spark, folder)
    return downloads.oon_download_plan(backfill_rows(raw), raw.landed_files, raw.archived_files)


def inn_download_plan(spark: SparkSession, folder: str) -> DataFrame:
    """In-network files still to download, one per name."""
    raw = _raw(spark, folder)
    return downloads.inn_download_plan(backfill_rows(raw), raw.landed_files)


DEFAULT_STORAGE_URL = "https://storage.example.test/public"


def download_requests(spark: SparkSession, folder: str, base: str = DEFAULT_STORAGE_URL) -> DataFrame:
    """URL and file name of every download still to make, both kinds."""
    return downloads.download_requests(oon_download_plan(spark, folder), inn_download_plan(spark, folder), base)


def pending_inn_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of in-network files still to download."""
    return downloads.pending_count(inn_download_plan(spark, folder))


def download_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """File names claimed by several distinct locations."""
    return downloads.download_name_conflicts(backfill_rows(_raw(spark, folder)))


DEFAULT_EMPLOYER_TEXT = "SUMMIT-ADMIN"


def inn_employer_files(spark: SparkSession, folder: str) -> DataFrame:
    """One employer's in-network files and their landed copies."""
    raw = _raw(spark, folder)
    return downloads.employer_in_network_files(backfill_rows(raw), raw.landed_files, DEFAULT_EMPLOYER_TEXT)


DEFAULT_ARCHIVE_FOLDER = "file:/mnt/mrf/archive/allowed_amounts/"


def accepted_allowed_amounts(spark: SparkSession, raw: RawTables) -> DataFrame:
    """(path): landed allowed-amount files that pass every check."""
    return stage_allowed_amounts(spark, raw, emit=[]).status().filter(F.col("status") == "ok").select("path")


def oon_archive(spark: SparkSession, folder: str, archive_folder: str = DEFAULT_ARCHIVE_FOLDER) -> DataFrame:
    """Load every landed allowed-amount file, then archive the accepted ones.

    The copies go to a new folder of this run, which is to be put in place as
    ``archive_folder``; returned are the landed paths and their places there."""
    raw = _raw(spark, folder)
    root = new_work_folder(spark, "allowed-amounts")
    load = loaders.load_allowed_amounts(spark, raw.landed_files, toc.plan_metadata(backfill_rows(raw)), root)
    accepted = load.ledger().filter(F.col("status") == "ok").select("path")
    files = raw.landed_files.join(accepted, "path", "left_semi")
    done = archive.archive_files(spark, files, root + "/archive", root + "/_archive", replace=True)
    return downloads.archive_plan(done, archive_folder)


# ------------------------------------------------------------------ resumable loads and merges


def toc_ingest_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Load every indexed URL's TOC rows into a store, run twice: the
    second run finds every URL recorded and adds nothing."""
    raw = _raw(spark, folder)
    root = new_work_folder(spark, "toc")
    urls = toc.all_index_urls(raw.toc_index)
    for _ in range(2):
        store = loaders.load_toc(spark, urls, raw.toc_fetches, root)
    return store.read("toc")


def oon_ingest_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Load, ledger and archive allowed-amount files, run twice; the
    result is the allowed_amounts rows after the second run."""
    raw = _raw(spark, folder)
    root = new_work_folder(spark, "allowed-amounts")
    plans = toc.plan_metadata(backfill_rows(raw))
    for _ in range(2):
        load = loaders.load_allowed_amounts(spark, raw.landed_files, plans, root, archive_folder=root + "/archive")
    return load.rows()


def inn_ingest_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Load provider references and rates of in-network files, run twice;
    the result is the in_network_rates rows after the second run."""
    raw = _raw(spark, folder)
    root = new_work_folder(spark, "in-network")
    for _ in range(2):
        store = loaders.load_in_network(spark, raw.landed_files, root)
    return store.read("in_network_rates")


def _snapshots(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """The dated TOC rows of each snapshot, oldest first.  They are stored by date
    once, so that each snapshot reads its own rows alone."""
    place = new_work_folder(spark, "snapshots")
    rows = backfill_rows(_raw(spark, folder)).filter(F.col("date").isNotNull())
    rows.withColumn("snapshot", F.col("date")).write.partitionBy("snapshot").parquet(place)
    stored = spark.read.schema(f"{TOC_SCHEMA}, snapshot date").parquet(place)
    for (date,) in sorted(stored.select("snapshot").distinct().collect()):
        yield stored.filter(F.col("snapshot") == F.lit(date)).drop("snapshot")


def toc_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current TOC: snapshots merged one date at a time, keyed by employer."""
    root = new_work_folder(spark, "toc-current")
    for snapshot in _snapshots(spark, folder):
        merges.merge_toc_current(spark, snapshot, root)
    return merges.toc_current_store(spark, root).read("toc")


def plan_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each version of an employer's plans appeared and was dropped,
    snapshots merged one date at a time."""
    root = new_work_folder(spark, "plan-history")
    for snapshot in _snapshots(spark, folder):
        merges.merge_plan_snapshot(spark, snapshot, root)
    return merges.plan_history_view(merges.plan_store(spark, root))


def oon_plan_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted allowed-amount file under the plan versions valid at its own date."""
    raw = _raw(spark, folder)
    staged = stage_allowed_amounts(spark, raw, emit=[])
    files = oon.allowed_amount_files(staged.headers(), staged.inventory, toc.plan_metadata(backfill_rows(raw)))
    files = files.select("path", "fn", "last_updated_on", "employer", "plan_id")
    return oon.plans_as_of(files, plan_history(spark, folder))


def allowed_amounts_merge(spark: SparkSession, folder: str) -> DataFrame:
    """allowed_amounts upserted by file key, files loaded in arrival order."""
    raw = _raw(spark, folder)
    files = landing.files_of_kind(raw.landed_files, landing.KIND_ALLOWED)
    root = new_work_folder(spark, "allowed-amounts-merge")
    for staged, rows in loaders.allowed_amount_batches(spark, files, toc.plan_metadata(backfill_rows(raw))):
        accepted = staged.status().filter(F.col("status") == "ok").select("path")
        loaded = accepted.join(staged.inventory.select("path", F.col("stem").alias("fn"), "modificationTime"), "path")
        merges.merge_allowed_amounts(spark, rows, loaded, root)
    return merges.allowed_amounts_store(spark, root).read("allowed_amounts")


def plan_metadata_backfill(spark: SparkSession, folder: str, cutoff: str = "2024-06-01") -> DataFrame:
    """Load allowed amounts while only tables of contents dated before ``cutoff``
    are known, then correct the plan columns of the stored rows from all of them.
    Returns one row per corrected file key; had_plan tells whether it had a plan
    before."""
    raw = _raw(spark, folder)
    root = new_work_folder(spark, "plan-backfill")
    rows = backfill_rows(raw).checkpoint()
    early = toc.plan_metadata(rows.filter(F.col("date") < F.lit(cutoff).cast("date"))).checkpoint()
    load = loaders.load_allowed_amounts(spark, raw.landed_files, early, root, archive_folder=root + "/archive")
    corrected = merges.correct_plans(load.store, toc.plan_metadata(rows))
    had_plan = early.select("fn", F.lit(True).alias("had_plan"))
    return corrected.join(had_plan, "fn", "left").select(
        "fn", "n_rows", F.coalesce("had_plan", F.lit(False)).alias("had_plan"), *PLAN_COLUMNS
    )


def npi_directory_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Provider directory keyed by NPI, merging in-network files in arrival order."""
    raw = _raw(spark, folder)
    staged = stage_in_network(spark, raw, emit=[inn.SECTION_REFERENCES])
    refs = provider_reference_rows(spark, raw, staged).checkpoint()
    files = staged.status().filter(F.col("status") == "ok").join(
        staged.inventory.select("path", F.col("stem").alias("source"), "modificationTime"), "path"
    ).select("source", "modificationTime", merges.load_order("modificationTime", "source").alias("order"))
    root = new_work_folder(spark, "npi-directory")
    for batch in loaders.arrival_batches(files, loaders.DEFAULT_FILES_PER_BATCH, ["modificationTime", "source"]):
        order = batch.select("source", "order")
        merges.merge_npi_directory(spark, refs.join(order.select("source"), "source", "left_semi"), order, root)
    return merges.npi_directory_view(merges.directory_store(spark, root))


# ------------------------------------------------------------------ model


def allowed_amount_model(spark: SparkSession, folder: str, model_folder: str | None = None) -> DataFrame:
    """Fit the allowed-amount model on all but the last fifth of files,
    save it to ``model_folder`` (a new work folder by default) for scoring new
    files, and return its predictions for the held-out files."""
    rows = model.labelled(allowed_amount_rows(spark, _raw(spark, folder))).checkpoint()
    train, test = model.split_by_file(rows)
    fitted = model.fit(train)
    fitted.write().save(model_folder or new_work_folder(spark, "allowed-amount-model"))
    return model.score(fitted, test)


# ------------------------------------------------------------------ network similarity


def similar_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Per in-network file, the other file whose NPI set overlaps it most."""
    return similarity.most_similar(provider_reference_rows(spark, _raw(spark, folder)))


def similar_networks_approx(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash estimate of each file's most similar other file."""
    return similarity.most_similar_approx(provider_reference_rows(spark, _raw(spark, folder)))


# ------------------------------------------------------------------ per-file ledgers


def inn_file_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed in-network file: status, reason, array sizes, items
    missing a required key, and provider and rate rows it contributes."""
    raw = _raw(spark, folder)
    staged = stage_in_network(spark, raw)
    report = quarantine_report(staged, "source")
    files = _inn_files(staged)
    refs = inn.flatten_provider_references(staged.ok_section(inn.SECTION_REFERENCES), files, with_path=True)
    rates = inn.flatten_in_network_rates(staged.ok_section(inn.SECTION_ITEMS), files, with_path=True)
    n_refs = refs.groupBy("path").agg(F.count("*").alias("n_provider_rows"))
    n_rates = rates.groupBy("path").agg(F.count("*").alias("n_rate_rows"))
    zero = F.lit(0).cast("bigint")
    counts = F.col("counts")
    return (
        report.join(n_refs, "path", "left").join(n_rates, "path", "left")
        .select(
            "path", "source", "status", "reason",
            F.coalesce(counts[inn.SECTION_ITEMS], zero).alias("n_items"),
            F.coalesce(counts[inn.SECTION_REFERENCES], zero).alias("n_references"),
            F.coalesce(counts[f"{inn.SECTION_ITEMS}_missing_keys"], zero).alias("n_items_missing_keys"),
            F.coalesce("n_provider_rows", zero).alias("n_provider_rows"),
            F.coalesce("n_rate_rows", zero).alias("n_rate_rows"),
        )
    )


def toc_fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """URLs of every index snapshot still without a usable document (no
    status-200 fetch, or its latest 200 body is not one JSON object): the
    list to fetch next, with the fetches made so far."""
    raw = _raw(spark, folder)
    report = toc.fetch_report(toc.all_index_urls(raw.toc_index), raw.toc_fetches)
    return report.filter(F.col("status") != "loaded")
