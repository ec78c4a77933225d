"""Resumable loads stopped at every step, merges in any order."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricelens import jobs
from pricelens.operators import landing, toc
from pricelens.plans import loaders
from pricelens.plans.store import Store
from pricelens.schemas import PLAN_COLUMNS
from pricelens.session import new_work_folder
from pricelens.sources.splitter import split_documents
from tests.documents import gz, landed
from tests.oracle import _norm


class Stop(Exception):
    pass


def bag(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def stop_at(step, times=1):
    seen = {"n": 0}

    def hook(s):
        if s == step:
            seen["n"] += 1
            if seen["n"] == times:
                raise Stop(s)

    return hook


@pytest.mark.parametrize("step", ["data_written", "batch_committed"])
def test_allowed_amounts_resume(spark, small, step):
    raw = jobs._raw(spark, small)
    plans = toc.plan_metadata(jobs.backfill_rows(raw))
    root = new_work_folder(spark, "resume-test")
    with pytest.raises(Stop):
        loaders.load_allowed_amounts(spark, raw.landed_files, plans, root, per_batch=3, hook=stop_at(step))
    for _ in range(2):
        load = loaders.load_allowed_amounts(spark, raw.landed_files, plans, root, per_batch=3)
    assert bag(load.rows()) == bag(jobs.oon_ingest(spark, small))
    ledger = load.ledger()
    assert ledger.count() == ledger.select("path").distinct().count()
    assert ledger.count() == jobs.oon_quarantine(spark, small).count()


@pytest.mark.parametrize("step", ["data_written", "batch_committed"])
def test_in_network_resume(spark, small, step):
    raw = jobs._raw(spark, small)
    root = new_work_folder(spark, "resume-test")
    with pytest.raises(Stop):
        loaders.load_in_network(spark, raw.landed_files, root, per_batch=1, hook=stop_at(step))
    for _ in range(2):
        store = loaders.load_in_network(spark, raw.landed_files, root, per_batch=1)
    assert bag(store.read("in_network_rates")) == bag(jobs.inn_rate_ingest(spark, small))
    assert bag(store.read("provider_references")) == bag(jobs.inn_provider_ingest(spark, small))


def test_batches_hold_their_own_files_and_plans(spark):
    names = [f"f{i}_allowed-amounts.json" for i in range(5)]
    files = landing.files_of_kind(landed(spark, {f"{n}.gz": gz('{"out_of_network": []}') for n in names}), landing.KIND_ALLOWED)
    plans = spark.createDataFrame([(n, "p" + n[1]) for n in names[:3] + ["other"]], "fn string, plan_id string")
    plans = plans.select("fn", *[F.col("plan_id").alias(c) for c in PLAN_COLUMNS])
    found = {}
    for staged, _ in loaders.allowed_amount_batches(spark, files, plans, per_batch=2):
        places = {p.partition("/batch=")[2].partition("/")[0] for p in staged.inventory.inputFiles() + staged.status().inputFiles()}
        got = {r.stem: r.plan_id for r in staged.inventory.collect()}
        assert len(places) == bool(got) and staged.status().count() == len(got)
        assert not got.keys() & found.keys()
        found |= got
    assert found == {n: "p" + n[1] if n in names[:3] else None for n in names}


def test_batches_are_few_and_joined_without_broadcasts(spark):
    files = {f"f{i}_allowed-amounts.json.gz": gz('{"out_of_network": []}') for i in range(4)}
    files = landing.files_of_kind(landed(spark, files), landing.KIND_ALLOWED)
    plans = spark.createDataFrame([], "fn string, " + ", ".join(f"{c} string" for c in PLAN_COLUMNS))
    batches = [rows._jdf.queryExecution().executedPlan().toString() for _, rows in loaders.allowed_amount_batches(spark, files, plans, per_batch=2)]
    assert batches and not any("Broadcast" in plan for plan in batches)
    many = spark.range(200).select(F.concat(F.lit("f"), "id").alias("path"), F.timestamp_seconds(F.col("id") * 40_000).alias("modificationTime"))
    numbered, ids = loaders.number_batches(many, 1, ["modificationTime", "path"])
    assert 1 < len(ids) <= 2 * loaders.MOST_BATCHES
    assert numbered.count() == 200 and numbered.filter(~F.col("batch").isin(ids)).isEmpty()


def test_toc_resume(spark, small):
    raw = jobs._raw(spark, small)
    root = new_work_folder(spark, "resume-test")
    urls = toc.all_index_urls(raw.toc_index)
    with pytest.raises(Stop):
        loaders.load_toc(spark, urls, raw.toc_fetches, root, per_batch=2, hook=stop_at("batch_committed", 2))
    for _ in range(2):
        store = loaders.load_toc(spark, urls, raw.toc_fetches, root, per_batch=2)
    assert bag(store.read("toc")) == bag(jobs.toc_backfill(spark, small))


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_rows_are_joined_to_the_log_only_where_a_key_was_replaced(spark):
    store = Store(spark, new_work_folder(spark, "read-test"), {"t": "v bigint"})

    def commit(key, version, value):
        log = spark.createDataFrame([(key, version, None)], "key string, version string, info string")
        store.commit({"t": log.selectExpr(f"{value}L AS v", "key AS _key", "version AS _version")}, log)

    commit("a", "1", 1)
    commit("b", "1", 2)
    assert "Join" not in physical_plan(store.read("t"))
    assert bag(store.read("t")) == {(1,): 1, (2,): 1}
    commit("a", "2", 3)
    commit("a", "2", 4)  # an equal version changes nothing
    commit("b", "0", 5)
    assert bag(store.read("t")) == {(3,): 1, (2,): 1}


def test_batches_are_numbered_and_staged_without_passing_files_through_the_driver(spark):
    days = [landed(spark, {f"{d}_F{i}_allowed-amounts.json.gz": gz('{"out_of_network": []}') for i in range(4)}) for d in range(3)]
    later = [day.withColumn("modificationTime", F.col("modificationTime") + F.make_dt_interval(F.lit(d))) for d, day in enumerate(days)]
    files = landing.files_of_kind(later[0].union(later[1]).union(later[2]), landing.KIND_ALLOWED)
    numbered, ids = loaders.number_batches(files.select("path", "modificationTime"), 3, ["modificationTime", "path"])
    assert numbered.count() == 12 and {r.batch for r in numbered.collect()} <= set(ids) and len(ids) == 6
    rows = split_documents(files.join(numbered.select("path", "batch").hint("merge"), "path"), ["out_of_network"])
    assert {(r.path, r.batch) for r in rows.collect()} == {(r.path, r.batch) for r in numbered.collect()}
    assert "Broadcast" not in physical_plan(rows)
