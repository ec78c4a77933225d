"""Column functions against worked examples and Python's urllib."""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote, unquote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelens.functions import (
    ascii_name,
    decode_file_name,
    file_stem,
    id_text,
    iso_date,
    percent_encode,
    query_param,
    ymd_date,
)

# raw fn value -> (decoded, ascii name, percent-encoded)
URL_CASES = [
    ("a.json.gz", "a.json.gz", "a.json.gz", "a.json.gz"),
    ("CAFÉ.json.gz", "CAFÉ.json.gz", "CAF.json.gz", "CAF%C3%89.json.gz"),
    ("CAF%C3%89.json.gz", "CAFÉ.json.gz", "CAF.json.gz", "CAF%C3%89.json.gz"),
    ("a+b c.json.gz", "a b c.json.gz", "a b c.json.gz", "a%20b%20c.json.gz"),
    ("A%26B%2B~*.gz", "A&B+~*.gz", "A&B+~*.gz", "A&B%2B~%2A.gz"),
    ("100%_x.gz", "100%_x.gz", "100%_x.gz", "100%25_x.gz"),
    ("a.gz&fn=b.gz", "a.gz", "a.gz", "a.gz"),
]


def test_url_parts(spark):
    rows = [(f"https://payer.example/d?fd=m5&fn={raw}",) for raw, *_ in URL_CASES]
    df = spark.createDataFrame(rows, "url string")
    fn = query_param(F.col("url"), "fn")
    out = df.select(fn.alias("fn"), ascii_name(fn).alias("a"), percent_encode(fn).alias("e")).collect()
    for (raw, dec, asc, enc), r in zip(URL_CASES, out):
        assert (r.fn, r.a, r.e) == (dec, asc, enc), raw


def test_query_param_first_non_blank_and_absent(spark):
    df = spark.createDataFrame(
        [("https://h/d?fn=&fd=x&fn=b.gz#frag",), ("https://h/f/c.gz",), ("https://h/d?fn=%FF",)], "url string"
    )
    out = [r[0] for r in df.select(query_param(F.col("url"), "fn")).collect()]
    assert out == ["b.gz", None, None]


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FF), min_size=1, max_size=12))
def test_percent_encode_matches_urllib(spark, text):
    got = spark.createDataFrame([(text,)], "s string").select(percent_encode(F.col("s"))).first()[0]
    assert got == quote(text, safe="_.-~?=/:&")


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet="ab%+ 2F9cÉ", min_size=0, max_size=10))
def test_query_decode_matches_urllib(spark, text):
    import re

    if re.search(r"%[0-9A-Fa-f]{2}", text) and not _valid_utf8_escapes(text):
        return
    url = "https://h/d?fn=" + text.replace("&", "").replace("#", "")
    got = spark.createDataFrame([(url,)], "u string").select(query_param(F.col("u"), "fn")).first()[0]
    value = url.split("fn=", 1)[1]
    expected = unquote_plus(value) if value.strip() else None
    assert got == expected


def _valid_utf8_escapes(text: str) -> bool:
    from urllib.parse import unquote_to_bytes

    try:
        unquote_to_bytes(text).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_file_names(spark):
    df = spark.createDataFrame(
        [("file:/a/b/x%20y+z.json.gz",), ("file:/a/.rc",), ("file:/a/plain",), ("file:/a/%C3%85b.gz",)], "p string"
    )
    name = decode_file_name(F.substring_index(F.col("p"), "/", -1))
    out = df.select(name.alias("n"), file_stem(name).alias("s")).collect()
    assert [(r.n, r.s) for r in out] == [
        ("x y+z.json.gz", "x y+z.json"),
        (".rc", ".rc"),
        ("plain", "plain"),
        ("Åb.gz", "Åb"),
    ]


def test_dates(spark):
    df = spark.createDataFrame([("2024-5-1",), ("2024-05-01",), ("05/01/2024",), ("2024-13-01",), (None,)], "s string")
    out = df.select(ymd_date(F.col("s")).alias("y"), iso_date(F.col("s")).alias("i")).collect()
    d = dt.date(2024, 5, 1)
    assert [(r.y, r.i) for r in out] == [(d, None), (d, d), (None, None), (None, None), (None, None)]


@pytest.mark.parametrize(
    "token, expected",
    [("1234567890", "1234567890"), ("1234567890.0", "1234567890"), ('"0123.0"', "0123.0"), ("12.7", "12"), ('"12-3"', "12-3")],
)
def test_id_text(spark, token, expected):
    df = spark.createDataFrame([(f'{{"v": {token}}}',)], "s string")
    got = df.select(id_text(F.from_json("s", "v variant").getField("v"))).first()[0]
    assert got == expected
