"""Declared schemas: input documents (for ``from_json``) and output tables.

Every schema is fixed, so types never drift between batches.  Identifiers
(NPI, TIN values) and amounts that may arrive as text are read as
``VARIANT`` and typed by ``pricelens.functions``; provider group ids, which may
be integers, floats or text, as strings.  JSON scans prune only
top-level fields, so document schemas list just the keys the jobs read.
"""

from __future__ import annotations

# ------------------------------------------------------------------ inputs

TOC_DOCUMENT_SCHEMA = (
    "reporting_entity_name string, reporting_entity_type string, "
    "reporting_structure array<struct<"
    "reporting_plans: array<struct<plan_name: string, plan_id: string, plan_id_type: string, plan_market_type: string>>, "
    "in_network_files: array<struct<description: string, location: string>>, "
    "allowed_amount_file: struct<description: string, location: string>>>"
)

# Header of an allowed-amount or in-network document (top-level scalars).
DOCUMENT_HEADER_SCHEMA = (
    "reporting_entity_name string, reporting_entity_type string, last_updated_on string, "
    "sourceSystem_plan string, version string"
)

# One element of ``out_of_network`` in an allowed-amount document.
OON_ITEM_SCHEMA = (
    "name string, description string, billing_code string, billing_code_type string, "
    "billing_code_type_version string, "
    "allowed_amounts array<struct<billing_class: string, service_code: array<string>, "
    "tin: struct<type: string, value: variant>, "
    "payments: array<struct<allowed_amount: double, "
    "providers: array<struct<billed_charge: double, npi: array<variant>>>>>>>"
)

# One element of ``provider_references`` in an in-network document.
PROVIDER_REFERENCE_SCHEMA = (
    "provider_group_id string, "
    "provider_groups array<struct<npi: array<variant>, tin: struct<type: string, value: variant>>>"
)

# One element of ``in_network`` in an in-network document.
IN_NETWORK_ITEM_SCHEMA = (
    "negotiation_arrangement string, name string, billing_code_type string, "
    "billing_code_type_version string, billing_code string, description string, "
    "negotiated_rates array<struct<provider_references: array<string>, "
    "negotiated_prices: array<struct<negotiated_type: string, negotiated_rate: variant, "
    "expiration_date: string, billing_class: string, service_code: array<string>, "
    "billing_code_modifier: array<string>, additional_information: string>>>>"
)

# ------------------------------------------------------------------ outputs

TOC_COLUMNS = [
    "filename", "date", "employer", "entity_name", "entity_type", "plan_name", "plan_id",
    "plan_id_type", "plan_market_type", "description", "location",
]
TOC_SCHEMA = (
    "filename string, date date, employer string, entity_name string, entity_type string, "
    "plan_name string, plan_id string, plan_id_type string, plan_market_type string, "
    "description string, location string"
)

PROVIDER_REFERENCES_COLUMNS = ["tin_value", "tin_type", "npi_lst", "provider_group_id", "source"]
PROVIDER_REFERENCES_SCHEMA = (
    "tin_value string, tin_type string, npi_lst array<string>, provider_group_id bigint, source string"
)

IN_NETWORK_RATES_COLUMNS = [
    "negotiation_arrangement", "service_code", "billing_class", "billing_code", "name",
    "description", "billing_code_type", "billing_code_type_version", "billing_code_modifier",
    "negotiated_type", "negotiated_rate", "expiration_date", "additional_information",
    "provider_reference", "reporting_entity_name", "reporting_entity_type", "source",
]
IN_NETWORK_RATES_SCHEMA = (
    "negotiation_arrangement string, service_code string, billing_class string, billing_code string, "
    "name string, description string, billing_code_type string, billing_code_type_version string, "
    "billing_code_modifier string, negotiated_type string, negotiated_rate double, expiration_date string, "
    "additional_information string, provider_reference bigint, reporting_entity_name string, "
    "reporting_entity_type string, source string"
)

PLAN_COLUMNS = ["plan_id", "plan_id_type", "plan_market_type", "employer", "entity_name", "entity_type"]

ALLOWED_AMOUNTS_COLUMNS = [
    "parent", "npi", "tin_type", "tin_value", "billed_charge", "allowed_amount", "service_code",
    "billing_class", "billing_code", "name", "description", "billing_code_type",
    "billing_code_type_version", "reporting_entity_name", "reporting_entity_type",
    "sourceSystem_plan", "version", "npi_lst", "service_code_lst", "last_updated_on", "fn",
    *PLAN_COLUMNS,
]
ALLOWED_AMOUNTS_SCHEMA = (
    "parent string, npi string, tin_type string, tin_value string, billed_charge double, "
    "allowed_amount double, service_code string, billing_class string, billing_code string, "
    "name string, description string, billing_code_type string, billing_code_type_version string, "
    "reporting_entity_name string, reporting_entity_type string, sourceSystem_plan string, "
    "version string, npi_lst array<string>, service_code_lst array<string>, last_updated_on date, "
    "fn string, plan_id string, plan_id_type string, plan_market_type string, employer string, "
    "entity_name string, entity_type string"
)
