"""TOC, allowed-amount and in-network flattening on small made-up files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricelens.operators import allowed_amounts as oon
from pricelens.operators import in_network as inn
from pricelens.operators import landing, toc
from pricelens.plans.staging import stage_documents
from pricelens.sources.splitter import amounts_are_numbers
from tests.documents import ALLOWED_DOC, IN_NETWORK_DOC, TOC_DOC, TOC_URL, gz, landed, toc_tables


def toc_rows(spark):
    index, fetches = toc_tables(spark, TOC_URL, TOC_DOC)
    return toc.toc_rows(toc.index_urls(index), fetches)


def test_flatten_toc(spark):
    rows = toc_rows(spark).collect()
    assert len(rows) == 5
    assert {r.filename for r in rows} == {"2024-05-01_ACME-AIR_index.json"}
    assert {(r.date, r.employer, r.entity_name, r.entity_type) for r in rows} == {
        (dt.date(2024, 5, 1), "ACME-AIR", "Example Health", "")
    }
    got = sorted((r.plan_name, r.plan_id, r.description) for r in rows)
    assert got == sorted(
        [
            ("Gold", "111", "rates"),
            ("Gold", "111", "allowed amount file"),
            ("Silver", "222", "rates"),
            ("Silver", "222", "allowed amount file"),
            ("Bronze", None, "allowed amount file"),
        ]
    )


def test_plan_metadata_takes_greatest_row(spark):
    meta = {r.fn: r for r in toc.plan_metadata(toc_rows(spark)).collect()}
    assert set(meta) == {"a_allowed-amounts.json", "b_allowed-amounts.json"}
    assert meta["a_allowed-amounts.json"].plan_id == "222"
    assert meta["b_allowed-amounts.json"].employer == "ACME-AIR"


def test_distinct_locations(spark):
    assert toc.distinct_locations(toc_rows(spark)).count() == 3


def _stage(spark, files, kind, arrays, check=None):
    listing = landing.files_of_kind(landed(spark, files), kind)
    return stage_documents(spark, listing, arrays, check)


def test_allowed_amounts(spark):
    staged = _stage(spark, {"a_allowed-amounts.json.gz": gz(ALLOWED_DOC)}, landing.KIND_ALLOWED, ["out_of_network"], amounts_are_numbers)
    plans = toc.plan_metadata(toc_rows(spark))
    files = oon.allowed_amount_files(staged.headers(), staged.inventory, plans)
    rows = oon.flatten_allowed_amounts(staged.ok_section("out_of_network"), files).collect()
    assert len(rows) == 4
    assert {(r.fn, r.last_updated_on, r.plan_id, r.employer) for r in rows} == {
        ("a_allowed-amounts.json", dt.date(2024, 5, 1), "222", "ACME-AIR")
    }
    got = sorted(
        [(r.npi, r.tin_value, r.billed_charge, r.allowed_amount, r.service_code, r.npi_lst, r.service_code_lst) for r in rows],
        key=str,
    )
    expected = sorted(
        [
            ("1234567890", "123456789", 100.25, 60.0, "22", ["1234567890", "1999999999"], ["22", "11"]),
            (None, "123456789", 90.0, 60.0, "22", [], ["22", "11"]),
            ("123456789012", "012345678", 110.0, 70.5, None, ["123456789012"], []),
            (None, None, None, 1.0, None, [], []),
        ],
        key=str,
    )
    assert got == expected


def test_allowed_amounts_unlisted_file_has_null_plan(spark):
    staged = _stage(spark, {"zz_allowed-amounts.json.gz": gz(ALLOWED_DOC)}, landing.KIND_ALLOWED, ["out_of_network"])
    files = oon.allowed_amount_files(staged.headers(), staged.inventory, toc.plan_metadata(toc_rows(spark)))
    rows = oon.flatten_allowed_amounts(staged.ok_section("out_of_network"), files).collect()
    assert len(rows) == 4 and all(r.plan_id is None and r.employer is None for r in rows)


def test_in_network(spark):
    staged = _stage(
        spark, {"a_in-network-rates.json.gz": gz(IN_NETWORK_DOC)}, landing.KIND_IN_NETWORK,
        [inn.SECTION_REFERENCES, inn.SECTION_ITEMS],
    )
    files = inn.in_network_files(staged.headers(), staged.inventory)
    refs = inn.flatten_provider_references(staged.ok_section(inn.SECTION_REFERENCES), files).collect()
    assert sorted((r.tin_value, r.tin_type, r.npi_lst, r.provider_group_id, r.source) for r in refs) == [
        ("012345678", "ein", ["1111111111", "2222222222", "3333333333"], 1, "a_in-network-rates.json"),
        ("987654321", "ein", [], 1, "a_in-network-rates.json"),
    ]
    rates = inn.flatten_in_network_rates(staged.ok_section(inn.SECTION_ITEMS), files).collect()
    got = sorted((r.service_code, r.billing_code_modifier, r.negotiated_rate, r.additional_information, r.provider_reference) for r in rates)
    assert got == [
        ("", "", 120.0, None, 1),
        ("", "", 120.0, None, 2),
        ("22;11", "25", 80.5, "note", 1),
        ("22;11", "25", 80.5, "note", 2),
    ]
    assert {(r.reporting_entity_name, r.reporting_entity_type, r.source) for r in rates} == {
        ("Example Health", "insurer", "a_in-network-rates.json")
    }


def test_rate_given_as_text(spark):
    doc = IN_NETWORK_DOC.replace('"negotiated_rate": 80.5', '"negotiated_rate": "80.50"').replace(
        '"negotiated_rate": 120', '"negotiated_rate": "n/a"'
    )
    staged = _stage(spark, {"t_in-network-rates.json.gz": gz(doc)}, landing.KIND_IN_NETWORK, [inn.SECTION_ITEMS])
    files = inn.in_network_files(staged.headers(), staged.inventory)
    rates = inn.flatten_in_network_rates(staged.ok_section(inn.SECTION_ITEMS), files)
    assert sorted({r.negotiated_rate for r in rates.collect()}, key=str) == [80.5, None]


def test_quarantined_file_gives_no_rows(spark):
    broken = gz(IN_NETWORK_DOC)[:-30]
    staged = _stage(
        spark, {"b_in-network-rates.json.gz": broken}, landing.KIND_IN_NETWORK, [inn.SECTION_REFERENCES, inn.SECTION_ITEMS]
    )
    assert [(r.status, r.reason) for r in staged.status().collect()] == [("quarantined", "bad_gzip")]
    assert staged.ok_section(inn.SECTION_ITEMS).count() == 0
