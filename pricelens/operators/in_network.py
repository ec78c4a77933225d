"""In-network rate documents -> ``provider_references`` and ``in_network_rates``.

Document (top-level keys in any order; the header may come last)::

    {reporting_entity_name, reporting_entity_type, last_updated_on, version,
     provider_references: [{provider_group_id,
                            provider_groups: [{npi: [..], tin: {type, value}}]}],
     in_network: [{negotiation_arrangement, name, billing_code_type,
                   billing_code_type_version, billing_code, description,
                   negotiated_rates: [{provider_references: [id],
                                       negotiated_prices: [{negotiated_type,
                                         negotiated_rate, expiration_date,
                                         billing_class, service_code?,
                                         billing_code_modifier?,
                                         additional_information?}]}]}]}

The two arrays arrive as staged element rows (see ``plans.staging``), so
parsing and the fan-out of prices x provider references run in parallel
over row-group splits, not one task per file.  Rates point at providers by
(source, provider_reference) = (source, provider_group_id); the id is
local to its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import id_text, id_text_list, join_codes, whole_number, ymd_date
from pricelens.operators.joins import broadcast_if_small, dealt_out, spread_over_tasks
from pricelens.schemas import (
    DOCUMENT_HEADER_SCHEMA,
    IN_NETWORK_ITEM_SCHEMA,
    IN_NETWORK_RATES_COLUMNS,
    PROVIDER_REFERENCE_SCHEMA,
    PROVIDER_REFERENCES_COLUMNS,
)

SECTION_ITEMS = "in_network"
SECTION_REFERENCES = "provider_references"
NPI_CHARS = 10

# Keys every in_network item should carry; items missing one are counted
# per file (the splitter counts them while parsing).
REQUIRED_ITEM_KEYS = {
    SECTION_ITEMS: [
        "negotiation_arrangement", "name", "billing_code_type", "billing_code_type_version",
        "billing_code", "description", "negotiated_rates",
    ]
}

_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def rate_value(v: Column) -> Column:
    """A negotiated rate: the number, or a string's decimal value, else null."""
    kind = F.schema_of_variant(v)
    text = v.cast("string")
    numeric = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
    return (
        F.when(numeric, v.try_cast("double"))
        .when((kind == "STRING") & text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast("double"))
    )


def in_network_files(headers: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per accepted file: path, source (stem), header fields."""
    h = headers.select("path", F.from_json("element", DOCUMENT_HEADER_SCHEMA).alias("h"))
    return h.join(inventory.select("path", F.col("stem").alias("source")).hint("merge"), "path").select(
        "path",
        "source",
        F.col("h.reporting_entity_name").alias("reporting_entity_name"),
        F.col("h.reporting_entity_type").alias("reporting_entity_type"),
        ymd_date(F.col("h.last_updated_on")).alias("last_updated_on"),
        F.col("h.version").alias("version"),
    )


def _with_files(elements: DataFrame, dim: DataFrame, spread: bool) -> DataFrame:
    """Staged ``elements`` with the values of their file."""
    return spread_over_tasks(elements, dim, "element") if spread else elements.join(broadcast_if_small(dim), "path")


def flatten_provider_references(refs: DataFrame, files: DataFrame, with_path: bool = False, spread: bool = False) -> DataFrame:
    """``provider_references`` elements (path, element) -> one row per
    provider group: tin_value, tin_type, npi_lst, provider_group_id, source.

    NPIs stay a list, each cut to its first 10 characters; an empty or
    absent list keeps its row.  ``spread`` as in ``flatten_in_network_rates``.
    """
    elements = _with_files(refs.select("path", "element"), files.select("path", "source"), spread)
    parsed = elements.select("path", "source", F.from_json("element", PROVIDER_REFERENCE_SCHEMA).alias("r"))
    groups = parsed.select(
        "path", "source", whole_number("r.provider_group_id").alias("provider_group_id"),
        F.explode("r.provider_groups").alias("g"),
    )
    extra = ["path"] if with_path else []
    return groups.select(
        id_text(F.col("g.tin.value")).alias("tin_value"),
        F.col("g.tin.type").alias("tin_type"),
        id_text_list(F.col("g.npi"), NPI_CHARS).alias("npi_lst"),
        "provider_group_id",
        "source",
        "path",
    ).select(*PROVIDER_REFERENCES_COLUMNS, *extra)


def flatten_in_network_rates(
    items: DataFrame, files: DataFrame, with_path: bool = False, by_code: bool = False, spread: bool = False
) -> DataFrame:
    """``in_network`` elements (path, element) -> one row per item x
    negotiated rate x price x provider reference id (in_network_rates).

    Service codes and modifiers are joined with ';' ('' when absent); the
    header's entity name and type come from the per-file dimension.

    Every value is computed at the level it belongs to, before the next explode.
    With ``by_code``, prices are shuffled by source and billing code before they are
    repeated for each of their provider references: grouping the rows by these two
    and any other columns then needs no shuffle of its own.  With ``spread``, items are
    dealt evenly over all tasks before they are parsed, for rows that are written as they come.
    """
    dim = files.select("path", "source", "reporting_entity_name", "reporting_entity_type")
    elements = _with_files(items.select("path", "element"), dim, spread)
    parsed = elements.select(*dim.columns, F.from_json("element", IN_NETWORK_ITEM_SCHEMA).alias("it"))
    columns = [
        "path", "source", "reporting_entity_name", "reporting_entity_type",
        "negotiation_arrangement", "name", "billing_code_type", "billing_code_type_version",
        "billing_code", "description",
    ]
    per_item = parsed.select(*columns[:4], *[F.col(f"it.{c}").alias(c) for c in columns[4:]], F.col("it.negotiated_rates").alias("rates"))
    per_rate = per_item.select(*columns, F.explode("rates").alias("r")).select(
        *columns, F.transform("r.provider_references", whole_number).alias("refs"), F.col("r.negotiated_prices").alias("prices")
    )
    per_price = per_rate.select(*columns, "refs", F.explode("prices").alias("pp")).select(
        *columns,
        F.col("pp.negotiated_type").alias("negotiated_type"),
        rate_value(F.col("pp.negotiated_rate")).alias("negotiated_rate"),
        F.col("pp.expiration_date").alias("expiration_date"),
        F.col("pp.billing_class").alias("billing_class"),
        join_codes(F.col("pp.service_code")).alias("service_code"),
        join_codes(F.col("pp.billing_code_modifier")).alias("billing_code_modifier"),
        F.col("pp.additional_information").alias("additional_information"),
        "refs",
    )
    if by_code:
        per_price = dealt_out(per_price, "source", "billing_code")
    rows = per_price.select("*", F.explode("refs").alias("provider_reference"))
    return rows.select(*IN_NETWORK_RATES_COLUMNS, *(["path"] if with_path else []))
