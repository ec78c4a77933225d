"""Plain-Python reference loaders over the raw tables, for comparing jobs.

They read every landed file with ``gzip``/``json`` in one process, so they
are only for small test data.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json
import re
from urllib.parse import unquote, unquote_to_bytes

import pandas as pd

OK_NUMBER = (int, float)


def _name(path: str) -> str:
    return unquote(path.rsplit("/", 1)[-1].replace("+", "%2B"))


def _stem(name: str) -> str:
    i = name.rfind(".")
    return name[:i] if i > 0 else name


def _ymd(s):
    if not isinstance(s, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", s):
        return None
    y, m, d = (int(x) for x in s.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _id_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return None
    return str(int(v))


def _is_num(v):
    return v is None or (isinstance(v, OK_NUMBER) and not isinstance(v, bool))


def read_doc(content: bytes):
    """The parsed document, or None when the file would be quarantined."""
    if not content or content[:2] != b"\x1f\x8b":
        return None
    try:
        raw = gzip.decompress(content)
        doc = json.loads(raw.decode("utf-8"), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except Exception:
        return None
    return doc if isinstance(doc, dict) else None


def _list(v):
    return v if isinstance(v, list) else []


def _get(d, k):
    return d.get(k) if isinstance(d, dict) else None


def in_network_rates(folder: str) -> list[tuple]:
    lf = pd.read_parquet(f"{folder}/landed_files.parquet")
    out = []
    for path, content in zip(lf.path, lf.content):
        name = _name(path)
        if not name.endswith("in-network-rates.json.gz"):
            continue
        doc = read_doc(content)
        if doc is None:
            continue
        src = _stem(name)
        for it in _list(doc.get("in_network")):
            for r in _list(_get(it, "negotiated_rates")):
                for p in _list(_get(r, "negotiated_prices")):
                    rate = _get(p, "negotiated_rate")
                    if isinstance(rate, str):
                        try:
                            rate = float(rate) if re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", rate) else None
                        except ValueError:
                            rate = None
                    elif isinstance(rate, bool) or not isinstance(rate, OK_NUMBER):
                        rate = None
                    for ref in _list(_get(r, "provider_references")):
                        out.append((
                            _get(it, "negotiation_arrangement"), ";".join(_list(_get(p, "service_code"))),
                            _get(p, "billing_class"), _get(it, "billing_code"), _get(it, "name"), _get(it, "description"),
                            _get(it, "billing_code_type"), _get(it, "billing_code_type_version"),
                            ";".join(_list(_get(p, "billing_code_modifier"))), _get(p, "negotiated_type"),
                            None if rate is None else float(rate), _get(p, "expiration_date"), _get(p, "additional_information"),
                            ref, doc.get("reporting_entity_name"), doc.get("reporting_entity_type"), src,
                        ))
    return out


def provider_references(folder: str) -> list[tuple]:
    lf = pd.read_parquet(f"{folder}/landed_files.parquet")
    out = []
    for path, content in zip(lf.path, lf.content):
        name = _name(path)
        if not name.endswith("in-network-rates.json.gz"):
            continue
        doc = read_doc(content)
        if doc is None:
            continue
        for ref in _list(doc.get("provider_references")):
            for g in _list(_get(ref, "provider_groups")):
                tin = _get(g, "tin")
                npis = tuple((_id_text(n) or "")[:10] if _id_text(n) is not None else None for n in _list(_get(g, "npi")))
                out.append((_id_text(_get(tin, "value")), _get(tin, "type"), npis, _get(ref, "provider_group_id"), _stem(name)))
    return out


def allowed_amounts_core(folder: str) -> list[tuple]:
    """allowed_amounts rows without the six plan columns."""
    lf = pd.read_parquet(f"{folder}/landed_files.parquet")
    out = []
    for path, content in zip(lf.path, lf.content):
        name = _name(path)
        if not name.endswith("allowed-amounts.json.gz"):
            continue
        doc = read_doc(content)
        if doc is None:
            continue
        items = _list(doc.get("out_of_network"))
        if not all(
            _is_num(_get(p, "allowed_amount")) and all(_is_num(_get(pr, "billed_charge")) for pr in _list(_get(p, "providers")))
            for it in items for aa in _list(_get(it, "allowed_amounts")) for p in _list(_get(aa, "payments"))
        ):
            continue
        fn = _stem(name)
        for it in items:
            for aa in _list(_get(it, "allowed_amounts")):
                tin = _id_text(_get(_get(aa, "tin"), "value"))
                if tin is not None and tin.endswith(".0"):
                    tin = tin[:-2]
                codes = tuple(_list(_get(aa, "service_code")))
                for p in _list(_get(aa, "payments")):
                    for pr in _list(_get(p, "providers")):
                        npis = tuple(_id_text(n) for n in _list(_get(pr, "npi")))
                        amt = _get(p, "allowed_amount")
                        bc = _get(pr, "billed_charge")
                        out.append((
                            npis[0] if npis else None, _get(_get(aa, "tin"), "type"), tin,
                            None if bc is None else float(bc), None if amt is None else float(amt),
                            codes[0] if codes else None, _get(aa, "billing_class"), _get(it, "billing_code"),
                            _get(it, "name"), _get(it, "description"), _get(it, "billing_code_type"),
                            _get(it, "billing_code_type_version"), doc.get("reporting_entity_name"),
                            doc.get("reporting_entity_type"), doc.get("sourceSystem_plan"), doc.get("version"),
                            npis, codes, _ymd(doc.get("last_updated_on")), fn,
                        ))
    return out
