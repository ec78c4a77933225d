"""Rare but valid inputs keep their rows; invalid ones are refused.  All
documents here are made up for the tests."""

from __future__ import annotations

import json

import pytest

from pricelens.functions import decode_file_name, whole_number
from pricelens.operators import in_network as inn
from pricelens.operators.analytics import npi_format_report
from pricelens.operators.toc import is_one_json_object
from pricelens.plans.store import Store

FILES = "path string, source string, reporting_entity_name string, reporting_entity_type string"


def test_references_as_floats_and_text_keep_their_rows(spark):
    files = spark.createDataFrame([("p", "s", "n", "t")], FILES)
    price = {"negotiated_rate": 5, "negotiated_type": "fee"}
    item = {"billing_code": "1", "negotiated_rates": [{"provider_references": [2.0, "3", 4], "negotiated_prices": [price]}]}
    items = spark.createDataFrame([("p", json.dumps(item))], "path string, element string")
    assert sorted(r.provider_reference for r in inn.flatten_in_network_rates(items, files).collect()) == [2, 3, 4]
    group = {"provider_group_id": 2.0, "provider_groups": [{"npi": [1], "tin": {"type": "ein", "value": "9"}}]}
    refs = spark.createDataFrame([("p", json.dumps(group))], "path string, element string")
    assert [r.provider_group_id for r in inn.flatten_provider_references(refs, files).collect()] == [2]


def test_whole_number(spark):
    rows = spark.createDataFrame([("7",), ("7.0",), ("1e3",), ("7.5",), ("x",), (None,), ("9007199254740993",)], "t string")
    assert [r[0] for r in rows.select(whole_number("t")).collect()] == [7, 7, 1000, None, None, None, 9007199254740993]


@pytest.mark.parametrize(
    "body, ok",
    [('{"a": 1}', True), (' {"a": [1, {"b": "]"}]}\n', True), ("{}", True), ('{"a":1}] junk', False), ('{"a":1} junk', False),
     ("{'a':1}", False), ('{"a":1},{"b":2}', False), ('{"a":1},5] junk', False), ('{"a":', False), ("[1]", False), ("", False), (None, False)],
)
def test_one_json_object(spark, body, ok):
    row = spark.createDataFrame([(body,)], "body string")
    assert row.select(is_one_json_object(row.body)).first()[0] is ok


def test_file_name_that_is_not_utf8_is_kept(spark):
    row = spark.createDataFrame([("caf%E9_allowed-amounts.json.gz",)], "n string")
    assert row.select(decode_file_name("n")).first()[0] == "caf�_allowed-amounts.json.gz"


def test_npi_with_a_line_end_is_reported(spark):
    refs = spark.createDataFrame([(["1234567890\n", "1234567890"],)], "npi_lst array<string>")
    assert [r.npi for r in npi_format_report(refs, refs.limit(0)).collect()] == ["1234567890\n"]


def test_log_is_one_file_and_its_work_is_spread(spark, tmp_path):
    from pyspark.sql import functions as F

    rows = spark.range(0, 8, 1, 4).select(F.col("id").cast("string").alias("key"), F.lit("").alias("version"))
    rows = rows.withColumn("info", F.spark_partition_id().cast("string"))
    store = Store(spark, str(tmp_path / "s"), {})
    store.commit({}, rows)
    assert len({r.info for r in store.log().collect()}) == 4
    assert len(list((tmp_path / "s/log").glob("*/part-*.parquet"))) == 1
