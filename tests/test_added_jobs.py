"""The fetch plan and the in-network file ledger against plain Python."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd

from pricelens import jobs
from tests import brute


def _one_object(body) -> bool:
    try:
        return isinstance(json.loads(body), dict)
    except (TypeError, ValueError):
        return False


def test_toc_fetch_plan(spark, odd):
    index = pd.read_parquet(f"{odd}/toc_index.parquet")
    fetches = pd.read_parquet(f"{odd}/toc_fetches.parquet")
    urls = {u.strip() for u in index.line if u.strip()}
    expected = {}
    for url in urls:
        mine = fetches[fetches.url == url]
        ok = mine[mine.http_status == 200].sort_values(["fetched_at", "body"])
        loaded = len(ok) > 0 and _one_object(ok.body.iloc[-1])
        if not loaded:
            last = mine.sort_values(["fetched_at", "http_status"]).http_status
            expected[url] = (len(mine), int(last.iloc[-1]) if len(mine) else None)
    got = {r.url: (r.n_fetches, r.last_status) for r in jobs.toc_fetch_plan(spark, odd).collect()}
    assert got == expected


def test_inn_file_ledger(spark, small):
    ledger = {r.source: r for r in jobs.inn_file_ledger(spark, small).collect()}
    rates = Counter(row[-1] for row in brute.in_network_rates(small))
    refs = Counter(row[-1] for row in brute.provider_references(small))
    landed = pd.read_parquet(f"{small}/landed_files.parquet")
    for path, content in zip(landed.path, landed.content):
        name = brute._name(path)
        if not name.endswith("in-network-rates.json.gz"):
            continue
        source = brute._stem(name)
        doc = brute.read_doc(content)
        row = ledger[source]
        if doc is None:
            assert row.status == "quarantined" and row.n_rate_rows == 0
            continue
        items = doc.get("in_network") or []
        required = ["negotiation_arrangement", "name", "billing_code_type", "billing_code_type_version",
                    "billing_code", "description", "negotiated_rates"]
        missing = sum(1 for it in items if not isinstance(it, dict) or any(k not in it for k in required))
        assert (row.status, row.n_items, row.n_references) == ("ok", len(items), len(doc.get("provider_references") or []))
        assert row.n_items_missing_keys == missing
        assert (row.n_rate_rows, row.n_provider_rows) == (rates[source], refs[source])
