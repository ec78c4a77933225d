"""Connected components, network similarity and the allowed-amount model
against brute-force computations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pricelens import jobs
from pricelens.operators import graph, model


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in list(parent):
        comps.setdefault(find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in comps.values() for n in ms}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    # A long chain (deep labels), a star (a hub) and random sparse edges.
    edges = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    edges += [("hub", f"s{i}") for i in range(40)]
    edges += [(f"r{rng.randrange(50)}", f"r{rng.randrange(50)}") for _ in range(40)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: (r.component, r.size) for r in graph.connected_components(df).collect()}
    assert got == union_find_components(edges)


def test_provider_components_cover_every_tin(spark, small):
    comps = jobs.provider_entity_components(spark, small)
    refs = jobs.inn_provider_ingest(spark, small).filter(F.col("tin_value").isNotNull())
    tins = {f"T:{r.tin_value}" for r in refs.select("tin_value").distinct().collect()}
    nodes = {r.node for r in comps.collect()}
    assert tins <= nodes
    assert comps.count() == comps.select("node").distinct().count()


def brute_best(sets):
    out = {}
    for a, A in sets.items():
        best = None
        for b, B in sets.items():
            c = len(A & B)
            if a == b or c == 0:
                continue
            key = (-c / len(A | B), b)
            if best is None or key < best[0]:
                best = (key, b, c)
        if best:
            out[a] = (best[1], best[2], -best[0][0])
    return out


@pytest.fixture(scope="module")
def refs(spark, data_dir):
    return jobs.inn_provider_ingest(spark, str(data_dir / "sf0.01")).checkpoint()


def test_model_beats_median(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    scored = jobs.allowed_amount_model(spark, folder)
    rows = model.labelled(jobs.allowed_amount_rows(spark, jobs._raw(spark, folder)))
    train, test = model.split_by_file(rows)
    assert scored.count() == test.count()
    assert train.join(test.select("fn").distinct(), "fn", "left_semi").count() == 0
    mae, baseline = model.mean_absolute_errors(scored, train)
    assert mae <= 0.8 * baseline
