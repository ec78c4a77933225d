"""The three document loaders against plain-Python flattening of the same
landed files (sf0.001 and the odd copy with nulls and repeats)."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricelens import jobs
from tests import brute
from tests.oracle import _norm


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("which", ["sf0.001", "odd", "sf0.01"])
def test_in_network_rates(spark, data_dir, which):
    folder = str(data_dir / which)
    got = bag(jobs.inn_rate_ingest(spark, folder).collect())
    assert got == bag(brute.in_network_rates(folder))


@pytest.mark.parametrize("which", ["sf0.001", "odd", "sf0.01"])
def test_provider_references(spark, data_dir, which):
    folder = str(data_dir / which)
    got = bag(jobs.inn_provider_ingest(spark, folder).collect())
    assert got == bag(brute.provider_references(folder))


@pytest.mark.parametrize("which", ["sf0.001", "odd", "sf0.01"])
def test_allowed_amounts(spark, data_dir, which):
    folder = str(data_dir / which)
    df = jobs.oon_ingest(spark, folder).drop("parent", "plan_id", "plan_id_type", "plan_market_type", "employer", "entity_name", "entity_type")
    assert bag(df.collect()) == bag(brute.allowed_amounts_core(folder))
