"""The streaming splitter against json.loads, on good and broken files."""

from __future__ import annotations

import gzip
import json
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.sources import splitter
from pricelens.sources.splitter import SECTION_HEADER, SECTION_STATUS, amounts_are_numbers, split_one
from tests.documents import ALLOWED_DOC, IN_NETWORK_DOC, gz


def run(content: bytes, arrays=("provider_references", "in_network"), check=None, chunk=None):
    chunks = [content[i : i + chunk] for i in range(0, len(content), chunk)] if chunk else [content]
    rows = list(split_one("p", iter(chunks), content[:2], arrays, check))
    status = rows[-1]
    assert status[1] == SECTION_STATUS
    return rows[:-1], status[4], status[5], json.loads(status[3])


def test_in_network_elements_and_header():
    rows, status, reason, counts = run(gz(IN_NETWORK_DOC))
    assert (status, reason) == ("ok", None)
    assert counts == {"provider_references": 2, "in_network": 1}
    doc = json.loads(IN_NETWORK_DOC)
    refs = [json.loads(r[3]) for r in rows if r[1] == "provider_references"]
    assert refs == doc["provider_references"]
    header = [json.loads(r[3]) for r in rows if r[1] == SECTION_HEADER]
    assert header == [{"reporting_entity_name": "Example Health", "reporting_entity_type": "insurer"}]


def test_header_after_arrays_and_tiny_buffers(monkeypatch):
    monkeypatch.setattr(splitter, "_TEXT_CHUNK", 7)
    doc = '{"in_network": [{"a": 1.50}, {"b": "x\\u00e9"}], "version": "2", "provider_references": []}'
    rows, status, _, counts = run(gz(doc), chunk=3)
    assert status == "ok" and counts == {"provider_references": 0, "in_network": 2}
    assert [r[3] for r in rows if r[1] == "in_network"] == ['{"a": 1.50}', '{"b": "x\\u00e9"}']
    assert json.loads(rows[-1][3]) == {"version": "2"}


GOOD = gz('{"out_of_network": []}')


@pytest.mark.parametrize(
    "content, reason",
    [
        (b"", "empty"),
        (gz(b""), "empty"),
        (b"<html>error</html>", "not_gzip"),
        (GOOD[:-8] + b"\x00\x00\x00\x00" + GOOD[-4:], "bad_gzip"),
        (GOOD[: len(GOOD) // 2], "bad_gzip"),
        (gz('{"out_of_network": [}'), "bad_json"),
        (gz('{"out_of_network": []} junk'), "bad_json"),
        (gz('{"a": NaN}'), "bad_json"),
        (gz(b'{"a": "\xff"}'), "bad_json"),
        (gz("   "), "bad_json"),
        (gz('{"out_of_network": [{"allowed_amounts": [{"payments": [{"allowed_amount": "12"}]}]}]}'), "bad_type"),
    ],
)
def test_quarantine_reasons(content, reason):
    _, status, got, counts = run(content, arrays=("out_of_network",), check=amounts_are_numbers)
    assert (status, got) == ("quarantined", reason)
    assert counts == {"out_of_network": 0}


def test_empty_object_is_ok_and_members_concatenate():
    assert run(gz("{}"), arrays=("out_of_network",))[1] == "ok"
    two = gz('{"out_of_network": [1,') + gz(" 2]}")
    rows, status, _, counts = run(two, arrays=("out_of_network",), chunk=5)
    assert status == "ok" and [r[3] for r in rows[:2]] == ["1", "2"]


def test_allowed_document_passes_type_check():
    _, status, reason, counts = run(gz(ALLOWED_DOC), arrays=("out_of_network",), check=amounts_are_numbers)
    assert (status, reason, counts) == ("ok", None, {"out_of_network": 2})


json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=8,
)


@settings(max_examples=60, deadline=None)
@given(
    st.dictionaries(st.sampled_from(["a", "b", "in_network", "x y"]), json_values, max_size=4),
    st.lists(json_values, max_size=5),
    st.integers(min_value=1, max_value=40),
    st.booleans(),
)
def test_agrees_with_json_loads(doc, items, chunk, indent):
    doc = dict(doc)
    doc["in_network"] = items
    text = json.dumps(doc, indent=2 if indent else None)
    rows, status, _, counts = run(gz(text), arrays=("in_network",), chunk=chunk)
    assert status == "ok"
    assert [json.loads(r[3]) for r in rows if r[1] == "in_network"] == items
    header = json.loads([r[3] for r in rows if r[1] == SECTION_HEADER][0])
    assert header == {k: v for k, v in doc.items() if k != "in_network"}


def test_malformed_element_rejected_without_reading_on(monkeypatch):
    monkeypatch.setattr(splitter, "_TEXT_CHUNK", 256)
    # Made-up broken document: an invalid element early, then a long tail.
    doc = '{"in_network": [{"a": 1}, {"b": tru, "c": 2}, ' + ", ".join(['{"x": 1}'] * 20000) + "]}"
    source = splitter.GzipText(iter([gz(doc)]))
    rows = []
    with pytest.raises(splitter.Rejected) as bad:
        for row in splitter._parse_document(source, ["in_network"], None):
            rows.append(row)
    assert bad.value.reason == "bad_json"
    assert len(rows) == 1
    assert source.total_out < len(doc) // 4


@pytest.mark.parametrize("number", ["6.61462799118755e-275", "1.5", "-12E+3", "7" * 5000])
def test_numbers_at_the_window_edge_are_read_whole(number):
    # Every window length, so that the number is cut at each of its places.
    for chunk in range(1, 12):
        rows, status, _, _ = run(gz('{"in_network": [' + number + '], "n": ' + number + "}"), arrays=("in_network",), chunk=chunk)
        assert status == "ok"
        assert [r[3] for r in rows if r[1] == "in_network"] == [number]


def test_odd_documents_get_a_status():
    # Made-up headers: half a surrogate pair, and nesting beyond any parser.
    rows, status, _, _ = run(gz('{"name": "a\\ud800b"}'), arrays=())
    assert status == "ok" and all(r[3].encode() for r in rows)
    assert run(gz('{"name": ' + "[" * 200_000 + "]" * 200_000 + "}"), arrays=())[1:3] == ("quarantined", "bad_json")
