"""Report operators against pandas over the same input rows (the odd copy
of the tables: nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import datetime as dt
import math
import re

import pandas as pd
import pytest

from pricelens import jobs
from pricelens.operators import analytics


def _na(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _key(v):
    if _na(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    return v


def same(spark_df, expected: pd.DataFrame, keys: list[str]):
    got = {tuple(_key(r[k]) for k in keys): r.asDict() for r in spark_df.collect()}
    want = {tuple(_key(row[k]) for k in keys): row for row in expected.to_dict("records")}
    assert set(got) == set(want), (sorted(set(got) - set(want), key=str)[:3], sorted(set(want) - set(got), key=str)[:3])
    for k, w in want.items():
        g = got[k]
        for col, wv in w.items():
            gv = g[col]
            if _na(wv) or _na(gv):
                assert _na(wv) and _na(gv), (k, col, gv, wv)
            elif isinstance(wv, float) or isinstance(gv, float):
                assert math.isclose(gv, wv, rel_tol=1e-9, abs_tol=1e-9), (k, col, gv, wv)
            else:
                assert _key(gv) == _key(wv), (k, col, gv, wv)


def sum_or_none(s: pd.Series):
    s = s.dropna()
    return float(s.sum()) if len(s) else None


def _tables(spark, folder):
    raw = jobs._raw(spark, folder)
    staged = jobs.stage_in_network(spark, raw)
    rates = jobs.in_network_rate_rows(spark, raw, staged).checkpoint()
    refs = jobs.provider_reference_rows(spark, raw, staged).checkpoint()
    oon = jobs.allowed_amount_rows(spark, raw).checkpoint()
    return {
        "rates": (rates, rates.toPandas()),
        "refs": (refs, refs.toPandas()),
        "oon": (oon, oon.toPandas()),
    }


@pytest.fixture(scope="module")
def tables(spark, odd):
    return _tables(spark, odd)


@pytest.fixture(scope="module")
def small_tables(spark, small):
    """The smallest data set, for the reports that fan out to one row per
    rate, group and NPI."""
    return _tables(spark, small)


def groups(df, keys):
    return df.groupby(keys, dropna=False, sort=False)


def test_oon_by_employer_code(tables):
    df, pdf = tables["oon"]
    exp = groups(pdf, ["employer", "billing_code"]).apply(
        lambda g: pd.Series({"n_rows": len(g), "n_files": g.fn.nunique(), "billed": sum_or_none(g.billed_charge),
                             "allowed": sum_or_none(g.allowed_amount)}), include_groups=False).reset_index()
    same(analytics.oon_billed_allowed_by_employer_code(df), exp, ["employer", "billing_code"])


def test_oon_ratio_by_class(tables):
    df, pdf = tables["oon"]
    both = pdf[pdf.billed_charge.notna() & pdf.allowed_amount.notna()]
    exp = groups(both, ["billing_class", "service_code"]).apply(
        lambda g: pd.Series({"n_rows": len(g), "billed": g.billed_charge.sum(), "allowed": g.allowed_amount.sum()}),
        include_groups=False).reset_index()
    exp["ratio"] = [a / b if b != 0 else None for a, b in zip(exp.allowed, exp.billed)]
    same(analytics.oon_allowed_ratio_by_class(df), exp, ["billing_class", "service_code"])


def test_top_tins(tables):
    df, pdf = tables["oon"]
    t = pdf[pdf.tin_value.notna()].groupby("tin_value").agg(
        billed=("billed_charge", lambda s: float(s.dropna().sum())), n_rows=("tin_value", "size")).reset_index()
    t = t.sort_values(["billed", "tin_value"], ascending=[False, True]).head(20)
    t["rank"] = range(1, len(t) + 1)
    same(analytics.top_tins_by_oon_billed(df), t, ["rank"])


def test_oon_rows_per_plan(tables):
    df, pdf = tables["oon"]
    exp = groups(pdf, ["plan_id", "plan_id_type"]).apply(
        lambda g: pd.Series({"n_rows": len(g), "n_files": g.fn.nunique(), "n_employers": g.employer.nunique(),
                             "billed": sum_or_none(g.billed_charge), "allowed": sum_or_none(g.allowed_amount)}),
        include_groups=False).reset_index()
    same(analytics.oon_rows_per_plan(df), exp, ["plan_id", "plan_id_type"])


def _explode_distinct(pdf, col, name):
    rows = []
    for rec in pdf.to_dict("records"):
        for v in dict.fromkeys(list(rec[col])):
            rows.append({**rec, name: v})
    return pd.DataFrame(rows)


def test_oon_npi_billed(tables):
    df, pdf = tables["oon"]
    ex = _explode_distinct(pdf.drop(columns=["npi"]), "npi_lst", "npi")
    exp = groups(ex, ["npi"]).apply(lambda g: pd.Series({
        "n_rows": len(g), "billed": sum_or_none(g.billed_charge), "allowed": sum_or_none(g.allowed_amount)}),
        include_groups=False).reset_index()
    same(analytics.oon_npi_billed(df), exp, ["npi"])


def test_oon_service_code_mix(tables):
    df, pdf = tables["oon"]
    ex = _explode_distinct(pdf.drop(columns=["service_code"]), "service_code_lst", "service_code")
    exp = groups(ex, ["billing_class", "service_code"]).apply(lambda g: pd.Series({
        "n_rows": len(g), "allowed": sum_or_none(g.allowed_amount)}), include_groups=False).reset_index()
    same(analytics.oon_service_code_mix(df), exp, ["billing_class", "service_code"])


def test_rate_stats(tables):
    df, pdf = tables["rates"]
    r = pdf[pdf.negotiated_rate.notna()]
    exp = groups(r, ["billing_code_type", "billing_code", "billing_class"]).agg(
        n_rows=("negotiated_rate", "size"), n_sources=("source", "nunique"), min_rate=("negotiated_rate", "min"),
        max_rate=("negotiated_rate", "max"), mean_rate=("negotiated_rate", "mean")).reset_index()
    same(analytics.billing_code_rate_stats(df), exp, ["billing_code_type", "billing_code", "billing_class"])


def test_top_codes(tables):
    df, pdf = tables["rates"]
    t = pdf[pdf.billing_code.notna()].groupby("billing_code").size().rename("n_rows").reset_index()
    t = t.sort_values(["n_rows", "billing_code"], ascending=[False, True]).head(25)
    t["rank"] = range(1, len(t) + 1)
    same(analytics.top_codes_by_rate_rows(df), t, ["rank"])


def test_quantiles_within_rank_error(tables):
    df, pdf = tables["rates"]
    got = {r.billing_code: r for r in analytics.billing_code_rate_quantiles(df).collect()}
    r = pdf[pdf.negotiated_rate.notna()]
    for code, g in groups(r, ["billing_code"]):
        code = code[0] if isinstance(code, tuple) else code
        code = None if _na(code) else code
        vals = sorted(g.negotiated_rate)
        n = len(vals)
        row = got[code]
        assert row.n_rows == n
        for q, col in zip(analytics.QUANTILES, ["p10", "p25", "p50", "p75", "p90"]):
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_expiration_audit(tables):
    df, pdf = tables["rates"]

    def readable(s):
        if not isinstance(s, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
            return None
        try:
            return dt.date.fromisoformat(s)
        except ValueError:
            return None

    d = pdf.expiration_date.map(readable)
    pdf = pdf.assign(_exp=[x is not None and x < dt.date(2025, 1, 1) for x in d], _bad=d.isna())
    exp = pdf.groupby("source").agg(n_rows=("source", "size"), n_expired=("_exp", "sum"), n_unreadable=("_bad", "sum")).reset_index()
    same(analytics.rate_expiration_audit(df), exp, ["source"])


def test_rate_dedupe(tables):
    df, pdf = tables["rates"]
    cols = list(pdf.columns)
    exp = groups(pdf, cols).size().rename("n_copies").reset_index()
    same(analytics.in_network_rate_dedupe(df), exp, cols)


def test_provider_group_canonical(tables):
    df, pdf = tables["refs"]
    pdf = pdf.assign(npis=[tuple(sorted(set(x))) for x in pdf.npi_lst])
    exp = groups(pdf, ["tin_type", "tin_value", "npis"]).agg(
        n_sources=("source", "nunique"), n_rows=("source", "size"), min_source=("source", "min")).reset_index()
    same(analytics.provider_group_canonical(df), exp, ["tin_type", "tin_value", "npis"])


def _pairs(rates, refs):
    g = refs.rename(columns={"provider_group_id": "provider_reference"})[["source", "provider_reference", "tin_value", "npi_lst"]]
    return rates.merge(g, on=["source", "provider_reference"])


def test_rates_with_providers_and_npi_reports(small_tables):
    rates_df, rates = small_tables["rates"]
    refs_df, refs = small_tables["refs"]
    pairs = _pairs(rates, refs)
    keep = ["source", "billing_code", "billing_class", "negotiated_type", "negotiated_rate", "tin_value"]
    wp = pairs[keep].assign(npi=pairs.npi_lst.map(list)).explode("npi")
    wp["npi"] = wp.npi.astype(object).where(wp.npi.notna(), None)
    spark_wp = analytics.rates_with_providers(rates_df, refs_df)
    cols = list(wp.columns)
    same(spark_wp.groupBy(*cols).count(), groups(wp, cols).size().rename("count").reset_index(), cols)

    nn = wp[wp.npi.notna() & wp.negotiated_rate.notna()]
    exp = groups(nn, ["npi", "billing_code"]).agg(
        n_rows=("npi", "size"), n_tins=("tin_value", "nunique"), min_rate=("negotiated_rate", "min"),
        max_rate=("negotiated_rate", "max")).reset_index()
    same(analytics.npi_code_rates(rates_df, refs_df), exp, ["npi", "billing_code"])

    counts = groups(wp[wp.npi.notna()], ["billing_code"]).agg(n_rate_rows=("npi", "size"), exact=("npi", "nunique")).reset_index()
    got = {r.billing_code: r for r in analytics.distinct_npis_per_code(rates_df, refs_df).collect()}
    for rec in counts.to_dict("records"):
        code = None if _na(rec["billing_code"]) else rec["billing_code"]
        assert got[code].n_rate_rows == rec["n_rate_rows"]
        assert abs(got[code].n_npis - rec["exact"]) <= 0.05 * rec["exact"]


def test_tin_summary_and_changes(small_tables):
    rates_df, rates = small_tables["rates"]
    refs_df, refs = small_tables["refs"]
    pairs = _pairs(rates, refs)
    exp = groups(pairs, ["tin_value"]).agg(
        n_codes=("billing_code", "nunique"), n_rows=("source", "size"), n_sources=("source", "nunique"),
        min_rate=("negotiated_rate", "min"), max_rate=("negotiated_rate", "max")).reset_index()
    same(analytics.tin_rate_summary(rates_df, refs_df), exp, ["tin_value"])

    p = pairs[pairs.negotiated_rate.notna()].copy()
    tok = p.source.str.split("_").str[0]
    p["date"] = [dt.date.fromisoformat(t) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t) and "_" in s else None
                 for t, s in zip(tok, p.source)]
    p = p[p.date.notna()]
    key = ["billing_code", "billing_class", "tin_value"]
    m = groups(p, key + ["date"]).negotiated_rate.mean().rename("mean").reset_index()
    m = m.sort_values(key + ["date"], na_position="first")
    rows = []
    for _, g in groups(m, key):
        g = g.sort_values("date")
        prev = None
        for rec in g.to_dict("records"):
            if prev is not None:
                rows.append({**rec, "prev_date": prev["date"], "prev_mean": prev["mean"],
                             "change": rec["mean"] / prev["mean"] - 1 if prev["mean"] != 0 else None})
            prev = rec
    exp = pd.DataFrame(rows)
    same(analytics.rate_changes_by_snapshot(rates_df, refs_df), exp, key + ["date"])


def test_both_tables(tables):
    rates_df, rates = tables["rates"]
    oon_df, oon = tables["oon"]
    refs_df, refs = tables["refs"]
    i = rates[rates.negotiated_rate.notna() & rates.billing_code.notna()].groupby("billing_code").negotiated_rate.agg(["size", "mean"])
    o = oon[oon.allowed_amount.notna() & oon.billing_code.notna()].groupby("billing_code").allowed_amount.agg(["size", "mean"])
    both = i.join(o, lsuffix="_i", rsuffix="_o", how="inner").reset_index()
    exp = pd.DataFrame({"billing_code": both.billing_code, "in_rows": both.size_i, "in_mean": both.mean_i,
                        "oon_rows": both.size_o, "oon_mean": both.mean_o,
                        "ratio": [b / a if a != 0 else None for a, b in zip(both.mean_i, both.mean_o)]})
    same(analytics.in_vs_out_of_network(rates_df, oon_df), exp, ["billing_code"])

    u = pd.concat([rates[["billing_code_type", "billing_code", "name"]].assign(src="inn"),
                   oon[["billing_code_type", "billing_code", "name"]].assign(src="oon")])
    u = u[u.billing_code.notna()]
    rows = []
    for k, g in groups(u, ["billing_code_type", "billing_code"]):
        names = g.name.dropna().value_counts()
        best = sorted(names.items(), key=lambda kv: (-kv[1], kv[0]))[0][0] if len(names) else None
        rows.append({"billing_code_type": k[0], "billing_code": k[1], "name": best, "n_names": len(names),
                     "in_network_rows": int((g.src == "inn").sum()), "oon_rows": int((g.src == "oon").sum())})
    same(analytics.billing_code_catalog(rates_df, oon_df), pd.DataFrame(rows), ["billing_code_type", "billing_code"])

    ten = re.compile(r"[0-9]{10}")
    rows = []
    for origin, frame in (("in_network", refs), ("allowed_amounts", oon)):
        for lst in frame.npi_lst:
            for n in lst:
                if n is None or not ten.fullmatch(n):
                    rows.append((origin, n))
    exp = pd.DataFrame(rows, columns=["origin", "npi"]).groupby(["origin", "npi"], dropna=False).size().rename("n").reset_index()
    same(analytics.npi_format_report(refs_df, oon_df), exp, ["origin", "npi"])
