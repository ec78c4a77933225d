"""Builders for small, made-up machine-readable files used by the tests."""

from __future__ import annotations

import gzip
import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

LANDED_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def gz(text: str | bytes) -> bytes:
    data = text.encode("utf-8") if isinstance(text, str) else text
    return gzip.compress(data, mtime=0)


def landed(spark: SparkSession, files: dict[str, bytes], folder: str = "file:/landing") -> DataFrame:
    """A landed-files listing holding the given name -> bytes."""
    t = datetime(2024, 6, 1, tzinfo=timezone.utc)
    rows = [(f"{folder}/{name}", t, len(b), bytearray(b)) for name, b in files.items()]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def toc_tables(spark: SparkSession, url: str, doc: dict, index_file: str = "toc_index_2024-05-01.txt"):
    """toc_index and toc_fetches frames for one fetched TOC document."""
    index = spark.createDataFrame([(index_file, url)], "index_file string, line string")
    fetched = spark.createDataFrame(
        [(url, datetime(2024, 5, 2, tzinfo=timezone.utc), 200, json.dumps(doc))],
        "url string, fetched_at timestamp, http_status int, body string",
    )
    return index, fetched


# A TOC document: two plans share one structure's files; one structure has
# no plans, one has no files.
TOC_URL = "https://payer.example/toc/2024-05-01_ACME-AIR_index.json?v=1"
TOC_DOC = {
    "reporting_entity_name": "Example Health",
    "reporting_structure": [
        {
            "reporting_plans": [
                {"plan_name": "Gold", "plan_id": "111", "plan_id_type": "EIN", "plan_market_type": "group"},
                {"plan_name": "Silver", "plan_id": "222", "plan_id_type": "EIN", "plan_market_type": "group"},
            ],
            "in_network_files": [
                {"description": "rates", "location": "https://payer.example/d?fd=m5&fn=a_in-network-rates.json.gz"}
            ],
            "allowed_amount_file": {
                "description": "allowed amount file",
                "location": "https://payer.example/d?fd=m5&fn=a_allowed-amounts.json.gz",
            },
        },
        {
            "reporting_plans": [{"plan_name": "Bronze"}],
            "allowed_amount_file": {
                "description": "allowed amount file",
                "location": "https://payer.example/f/b_allowed-amounts.json.gz",
            },
        },
        {"reporting_plans": [], "in_network_files": [{"description": "no plans", "location": "x"}]},
        {"reporting_plans": [{"plan_name": "No files"}]},
    ],
}

# An in-network document with mixed identifier tokens, an empty group list
# and a rate without provider references.
IN_NETWORK_DOC = """{"reporting_entity_name": "Example Health", "reporting_entity_type": "insurer",
 "provider_references": [
  {"provider_groups": [
    {"npi": [1111111111, 2222222222.0, "333333333399"], "tin": {"type": "ein", "value": "012345678"}},
    {"npi": [], "tin": {"type": "ein", "value": 987654321}}],
   "provider_group_id": 1},
  {"provider_groups": [], "provider_group_id": 2}],
 "in_network": [
  {"negotiation_arrangement": "ffs", "name": "Visit", "billing_code_type": "CPT",
   "billing_code_type_version": "2024", "billing_code": "99213", "description": "Office visit",
   "negotiated_rates": [
    {"provider_references": [1, 2],
     "negotiated_prices": [
      {"negotiated_type": "negotiated", "negotiated_rate": 80.5, "expiration_date": "9999-12-31",
       "billing_class": "professional", "service_code": ["22", "11"],
       "billing_code_modifier": ["25"], "additional_information": "note"},
      {"negotiated_type": "negotiated", "negotiated_rate": 120, "expiration_date": "9999-12-31",
       "billing_class": "institutional"}]},
    {"provider_references": [],
     "negotiated_prices": [
      {"negotiated_type": "negotiated", "negotiated_rate": 1, "expiration_date": "9999-12-31",
       "billing_class": "professional"}]}]}]}"""

# An allowed-amount document: float and quoted TINs, empty NPI lists, a
# payment without providers and an item without allowed amounts.
ALLOWED_DOC = """{"reporting_entity_name": "Example Health", "last_updated_on": "2024-5-1", "version": "1.0.0",
 "out_of_network": [
  {"name": "Visit", "billing_code": "99213", "billing_code_type": "CPT",
   "allowed_amounts": [
    {"billing_class": "professional", "service_code": ["22", "11"],
     "tin": {"type": "ein", "value": 123456789.0},
     "payments": [
      {"allowed_amount": 60, "providers": [
        {"billed_charge": 100.25, "npi": [1234567890.0, 1999999999]},
        {"billed_charge": 90, "npi": []}]},
      {"allowed_amount": 5, "providers": []}]},
    {"tin": {"type": "ein", "value": "012345678.0"},
     "payments": [{"allowed_amount": 70.5, "providers": [{"billed_charge": 110, "npi": ["123456789012"]}]}]},
    {"payments": [{"allowed_amount": 1, "providers": [{}]}]}]},
  {"billing_code": "00000"}]}"""
