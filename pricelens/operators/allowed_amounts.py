"""Allowed-amount (out-of-network) documents -> the ``allowed_amounts`` table.

Document::

    {reporting_entity_name, reporting_entity_type, last_updated_on,
     sourceSystem_plan, version,
     out_of_network: [{name, description, billing_code, billing_code_type,
                       billing_code_type_version,
                       allowed_amounts: [{billing_class, service_code: [..],
                                          tin: {type, value},
                                          payments: [{allowed_amount,
                                                      providers: [{billed_charge,
                                                                   npi: [..]}]}]}]}]}

One output row per item x allowed amount x payment x provider.  Per-file
values (header fields, plan metadata) are resolved once per file and
joined to the items before the explodes, so the lookup costs one row per
file instead of one per output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import first_or_null, id_text, id_text_list, ymd_date
from pricelens.operators.joins import stored_for_merge
from pricelens.schemas import ALLOWED_AMOUNTS_COLUMNS, DOCUMENT_HEADER_SCHEMA, OON_ITEM_SCHEMA, PLAN_COLUMNS

# The payer that publishes the files; a parameter of every allowed-amount load.
DEFAULT_PARENT = "Evergreen Mutual Health Plan"


def tin_text(value) -> F.Column:
    """Allowed-amount TIN: identifier text minus one trailing '.0'."""
    return F.regexp_replace(id_text(value), r"\.0$", "")


def allowed_amount_files(headers: DataFrame, inventory: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per accepted file: path, fn (its stem), the document header
    fields and the six plan columns (null when the TOC does not list fn).

    ``headers`` holds (path, element) header rows; ``plans`` is
    ``toc.plan_metadata`` (one row per fn, so the left join never
    multiplies rows).
    """
    h = headers.select("path", F.from_json("element", DOCUMENT_HEADER_SCHEMA).alias("h"))
    files = h.join(inventory.select("path", F.col("stem").alias("fn")).hint("merge"), "path")
    files = files.select(
        "path",
        "fn",
        F.col("h.reporting_entity_name").alias("reporting_entity_name"),
        F.col("h.reporting_entity_type").alias("reporting_entity_type"),
        F.col("h.sourceSystem_plan").alias("sourceSystem_plan"),
        F.col("h.version").alias("version"),
        ymd_date(F.col("h.last_updated_on")).alias("last_updated_on"),
    )
    return files.join(plans.hint("merge"), "fn", "left")


def flatten_allowed_amounts(
    items: DataFrame, files: DataFrame, parent: str = DEFAULT_PARENT, with_path: bool = False
) -> DataFrame:
    """Flatten ``out_of_network`` elements (path, element) into allowed_amounts
    rows; ``files`` is ``allowed_amount_files`` output.  ``with_path`` adds
    the landed path as a last column (for per-file ledgers).

    Values are computed at the level they belong to (TIN and service codes
    per allowed amount) before the next explode.  These files are small and many, so
    their items are shuffled to the values of their file.
    """
    file_dim = stored_for_merge(files)
    parsed = items.select("path", F.from_json("element", OON_ITEM_SCHEMA).alias("it")).join(file_dim, "path")
    file_cols = list(files.columns)
    per_item = parsed.select(
        *file_cols,
        F.col("it.billing_code").alias("billing_code"),
        F.col("it.name").alias("name"),
        F.col("it.description").alias("description"),
        F.col("it.billing_code_type").alias("billing_code_type"),
        F.col("it.billing_code_type_version").alias("billing_code_type_version"),
        F.explode("it.allowed_amounts").alias("aa"),
    )
    item_cols = file_cols + ["billing_code", "name", "description", "billing_code_type", "billing_code_type_version"]
    codes = F.coalesce(F.col("aa.service_code"), F.array().cast("array<string>"))
    per_amount = per_item.select(
        *item_cols,
        F.col("aa.billing_class").alias("billing_class"),
        F.col("aa.tin.type").alias("tin_type"),
        tin_text(F.col("aa.tin.value")).alias("tin_value"),
        codes.alias("service_code_lst"),
        F.explode("aa.payments").alias("p"),
    )
    amount_cols = item_cols + ["billing_class", "tin_type", "tin_value", "service_code_lst"]
    per_payment = per_amount.select(
        *amount_cols,
        F.col("p.allowed_amount").alias("allowed_amount"),
        F.explode("p.providers").alias("pr"),
    )
    npis = id_text_list(F.col("pr.npi"))
    rows = per_payment.select(
        *amount_cols,
        "allowed_amount",
        F.col("pr.billed_charge").alias("billed_charge"),
        npis.alias("npi_lst"),
    )
    return rows.select(
        F.lit(parent).alias("parent"),
        first_or_null(F.col("npi_lst")).alias("npi"),
        "tin_type", "tin_value", "billed_charge", "allowed_amount",
        first_or_null(F.col("service_code_lst")).alias("service_code"),
        "billing_class", "billing_code", "name", "description", "billing_code_type",
        "billing_code_type_version", "reporting_entity_name", "reporting_entity_type",
        "sourceSystem_plan", "version", "npi_lst", "service_code_lst", "last_updated_on", "fn",
        *PLAN_COLUMNS,
        "path",
    ).select(*ALLOWED_AMOUNTS_COLUMNS, *(["path"] if with_path else []))


def plans_as_of(files: DataFrame, history: DataFrame) -> DataFrame:
    """Each file (path, fn, last_updated_on, employer, plan_id) with every version of
    its plan in ``history`` (see ``plan_history_view``) that was valid at the file's own
    date; a file without one gives a row with nulls.

    Joined on employer and plan; the few versions of a plan are then compared by date.
    """
    h = history.select(
        F.col("employer").alias("_employer"), F.col("plan_id").alias("_plan_id"),
        "plan_id_type", "plan_name", "plan_market_type", "valid_from", "valid_to",
    )
    dated = F.col("last_updated_on")
    valid = (F.col("valid_from") <= dated) & (F.col("valid_to").isNull() | (F.col("valid_to") > dated))
    same_plan = (F.col("employer") == F.col("_employer")) & (F.col("plan_id") == F.col("_plan_id"))
    return files.join(h, same_plan & valid, "left").select(
        "path", "fn", "last_updated_on", "employer", "plan_id", "plan_id_type", "plan_name", "plan_market_type", "valid_from"
    )
