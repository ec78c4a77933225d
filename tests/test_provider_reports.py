"""Rate, claim and plan-history reports on small rows made up for the tests,
with expected rows written by hand or found by brute force."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from pricelens.operators import analytics, downloads, in_network

RATES = ("source string, provider_reference bigint, billing_code_type string, billing_code string, "
         "billing_class string, negotiated_type string, negotiated_rate double")
REFS = "source string, provider_group_id bigint, tin_value string, npi_lst array<string>"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_outliers_match_sorted_medians(spark):
    rng = random.Random(3)
    data = []
    for code in ("A", "B", None):
        for _ in range(rng.choice([7, 60, 61])):
            rate = rng.choice([1.0, 5.0, 7.5, 8.0, 100.0, 0.2, None])
            data.append((rng.choice(["f", "g"]), 1, "CPT", code, None, "negotiated", rate))
    by_code = defaultdict(list)
    for r in data:
        if r[6] is not None:
            by_code[r[3]].append(r[6])
    expected = defaultdict(int)
    for source, _, kind, code, cls, neg, rate in data:
        if rate is None:
            continue
        ordered = sorted(by_code[code])
        median = ordered[(len(ordered) - 1) // 2]
        if rate > 10 * median or 10 * rate < median:
            expected[(source, kind, code, cls, neg, rate, median)] += 1
    got = {tuple(r[:6]) + (r[7],): r[6] for r in rows(analytics.rate_outliers(spark.createDataFrame(data, RATES)))}
    assert got == dict(expected) and got


def test_employer_rates_count_each_file_once(spark):
    rates = spark.createDataFrame(
        [("f", 1, "CPT", "A", None, "negotiated", 10.0), ("f", 2, "CPT", "A", None, "negotiated", 20.0),
         ("g", 1, "CPT", "A", None, "negotiated", 60.0), ("g", 1, "CPT", "A", None, "negotiated", None),
         ("h", 1, "CPT", "A", None, "negotiated", 1.0)], RATES)
    files = spark.createDataFrame([("e1", "f"), ("e1", "g"), ("e2", "f"), ("e2", "not landed")], "employer string, file_key string")
    assert rows(analytics.employer_code_rates(files, rates)) == [
        ("e1", "CPT", "A", None, "negotiated", 2, 3, 10.0, 60.0, 30.0),
        ("e2", "CPT", "A", None, "negotiated", 1, 2, 10.0, 20.0, 15.0),
    ]


def test_claims_of_network_providers(spark):
    rates = spark.createDataFrame(
        [("f", 1, "CPT", "A", None, "negotiated", 10.0), ("f", 1, "CPT", "A", None, None, 30.0),
         ("f", 1, "CPT", "A", None, "percentage", 99.0), ("f", 2, "CPT", "B", None, "negotiated", 5.0)], RATES)
    refs = spark.createDataFrame([("f", 1, "t", ["1234567890", None]), ("f", 1, "u", ["1234567890"]), ("f", 2, "t", [])], REFS)
    oon = spark.createDataFrame(
        [(["1234567890123", "1234567890"], "A", 31.0), (["1234567890"], "A", 30.0), (["1234567890"], "A", 30.0),
         (["1234567890"], "A", None), (["1234567890"], "B", 1.0), ([None], "A", 1.0)],
        "npi_lst array<string>, billing_code string, allowed_amount double")
    assert rows(analytics.oon_claims_of_network_providers(rates, refs, oon)) == [
        ("1234567890", "A", 3, 91.0, 10.0, 30.0, 1)
    ]


def test_duplicate_items_compare_values(spark):
    items = spark.createDataFrame(
        [("f", 0, '{"billing_code": "A", "rate": 100}'), ("f", 1, '{"rate":1e2,"billing_code":"A"}'),
         ("f", 2, '{"rate": 100.5, "billing_code": "A"}'), ("f", 3, '{"rate": "100", "billing_code": "A"}'),
         ("g", 0, '{"billing_code": "A", "rate": 100}')], "source string, ordinal bigint, element string")
    assert rows(analytics.duplicate_items(items)) == [("f", 0, "A", 2)]


def test_requests_name_storage_and_token_need(spark):
    plan = "name string, location string, request_path string"
    oon = spark.createDataFrame([("a", "https://h/a", None), ("b", "https://h/b", "folder/b%20c")], plan)
    inn = spark.createDataFrame([("a", "https://h/i", "folder/a")], plan)
    assert rows(downloads.download_requests(oon, inn, "https://store.test/x/")) == [
        ("allowed_amounts", "a", "https://h/a", False),
        ("allowed_amounts", "b", "https://store.test/x/folder/b%20c", True),
        ("in_network", "a", "https://store.test/x/folder/a", True),
    ]


def shuffled_rows(plan) -> int:
    """Rows written to all shuffles of an executed plan."""
    kind = plan.nodeName()
    if "QueryStage" in kind:
        return shuffled_rows(plan.plan())
    if kind == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    metric, children = plan.metrics().get("shuffleRecordsWritten"), plan.children()
    here = metric.get().value() if kind == "Exchange" and metric.isDefined() else 0
    return here + sum(shuffled_rows(children.apply(i)) for i in range(children.size()))


@pytest.mark.parametrize("report", ["npi_code_rates", "oon_claims_of_network_providers", "cheapest_providers"])
def test_rates_are_not_shuffled_for_each_npi_or_employer(spark, report):
    # A file of 20 provider groups with 40 NPIs and 50 codes each, used by 50 employers.
    rates = spark.createDataFrame(
        [("f", g, "CPT", f"c{c}", None, "negotiated", float(g + c)) for g in range(20) for c in range(50)], RATES)
    refs = spark.createDataFrame([("f", g, f"t{g:02d}", [f"{g * 40 + i:010d}" for i in range(40)]) for g in range(20)], REFS)
    if report == "npi_code_rates":
        result, expected = analytics.npi_code_rates(rates, refs), 800 * 50
    elif report == "cheapest_providers":
        files = spark.createDataFrame([(f"e{i}", "f") for i in range(50)], "employer string, file_key string")
        result, expected = analytics.cheapest_providers(files, rates, refs), 50 * 50 * 10
    else:
        oon = spark.createDataFrame([(["0000000041"], "c7", 9.0)], "npi_lst array<string>, billing_code string, allowed_amount double")
        result, expected = analytics.oon_claims_of_network_providers(rates, refs, oon), 1
    assert len(result.collect()) == expected
    assert shuffled_rows(result._jdf.queryExecution().executedPlan()) < 5000


def exchanges(df) -> list[str]:
    """The shuffles of the physical plan before it runs, each once."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]


def test_employers_and_codes_are_not_shuffled_together(spark):
    rates = spark.createDataFrame([("f", 1, "CPT", "A", None, "negotiated", 10.0)], RATES)
    files = spark.createDataFrame([("e1", "f")], "employer string, file_key string")
    assert not [e for e in exchanges(analytics.employer_code_rates(files, rates)) if "employer" in e]


def test_means_and_changes_share_a_shuffle(spark):
    rates = spark.createDataFrame([("2024-01-01_f", 1, "CPT", "A", None, "negotiated", 10.0)], RATES)
    refs = spark.createDataFrame([("2024-01-01_f", 1, "t", ["1"])], REFS)
    found = exchanges(analytics.rate_changes_by_snapshot(rates, refs))
    assert len([e for e in found if "tin_value" in e]) == 1


def test_rates_dealt_out_by_code_are_the_same_and_grouped_in_place(spark):
    item = {"billing_code": "A", "negotiated_rates": [
        {"provider_references": [1, 2, 2], "negotiated_prices": [{"negotiated_rate": 5}, {"negotiated_rate": "7.5"}]},
        {"provider_references": None, "negotiated_prices": [{"negotiated_rate": 9}]},
    ]}
    items = spark.createDataFrame([("p", json.dumps(item))] * 2, "path string, element string")
    files = spark.createDataFrame([("p", "f", "n", "t")], "path string, source string, reporting_entity_name string, reporting_entity_type string")
    dealt = in_network.flatten_in_network_rates(items, files, by_code=True)
    assert rows(dealt) == rows(in_network.flatten_in_network_rates(items, files)) and dealt.count() == 12
    copies = analytics.in_network_rate_dedupe(dealt)
    assert not [e for e in exchanges(copies) if "provider_reference" in e]
    assert sorted(r.n_copies for r in copies.collect()) == [2, 2, 4, 4]


def test_rates_are_read_before_they_are_repeated_for_providers(spark):
    items = spark.createDataFrame([("p", "{}")], "path string, element string")
    files = spark.createDataFrame([("p", "f", "n", "t")], "path string, source string, reporting_entity_name string, reporting_entity_type string")
    plan = in_network.flatten_in_network_rates(items, files)._jdf.queryExecution().optimizedPlan().toString()
    assert "AS negotiated_rate#" in plan and "AS negotiated_rate#" not in plan.partition("Generate explode(")[0]


def test_items_spread_over_tasks_give_the_same_rows(spark):
    price = {"negotiated_rate": 5, "negotiated_type": "fee"}
    items = [("p", json.dumps({"billing_code": str(i), "negotiated_rates": [
        {"provider_references": [1, 2], "negotiated_prices": [price]}]})) for i in range(40)]
    items = spark.createDataFrame(items + items[:3], "path string, element string")
    files = spark.createDataFrame([("p", "f", "n", "t")], "path string, source string, reporting_entity_name string, reporting_entity_type string")
    spread = in_network.flatten_in_network_rates(items, files, spread=True)
    assert rows(spread) == rows(in_network.flatten_in_network_rates(items, files)) and spread.count() == 86
    assert spread.rdd.getNumPartitions() == 4 * spark.sparkContext.defaultParallelism
    assert "Broadcast" not in spread._jdf.queryExecution().executedPlan().toString()


def test_rates_are_not_sorted_to_meet_their_providers(spark):
    rates = spark.createDataFrame([("f", 1, "CPT", "A", None, "negotiated", 10.0)], RATES)
    refs = spark.createDataFrame([("f", 1, "t", ["1", "2"])], REFS)
    found = analytics.rates_with_providers(rates, refs)
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r.npi for r in found.collect()] == ["1", "2"]
