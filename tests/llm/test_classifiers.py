"""Classifiers by held-out accuracy, and web archive records by round trip."""

from __future__ import annotations

import gzip
import json
import random

from pyspark.sql import functions as F

from pricelens.llm import language, toxicity, warc

PLAIN = "river stone window garden letter morning yellow seven water paper".split()


def test_toxicity_held_out(spark):
    # Made-up insults stand for toxic words.
    draw = random.Random(5)
    text = lambda bad: " ".join(draw.choice(["blarg", "snurf"]) if bad and draw.random() < 0.2 else draw.choice(PLAIN) for _ in range(40))
    unlabelled = [text(draw.random() < 0.2) for _ in range(400)]
    model = toxicity.fit([text(True) for _ in range(100)], unlabelled, prior=0.2)
    rows = [(text(i % 2 == 0), i % 2 == 0) for i in range(200)] + [(None, False), ("", False)]
    got = spark.createDataFrame(rows, "text string, bad boolean").select("bad", model.score(F.col("text")).alias("score")).collect()
    assert sum((r.score >= 0.7) == r.bad for r in got) > 0.97 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id bigint, toxic int"), F.lit(True))
    assert docs.select(model.score(F.col("text"))).first()[0] < 0.1


def test_language_held_out(spark):
    draw = random.Random(6)
    parts = {"xx": ["ka", "to", "ri", "mo"], "yy": ["sch", "ung", "en", "er"]}
    text = lambda lang, n: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 60), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    network = language.learn(spark.createDataFrame([*rows, (None, None, None)], "doc_id bigint, text string, lang string"), F.lit(True))
    test = [(text(lang, n), lang) for lang in parts for n in (10, 60, 900)] + [(None, "und"), ("12 !?", "und"), ("", "und")]
    got = spark.createDataFrame(test, "text string, lang string").select("lang", network.predict(F.col("text")).alias("p")).collect()
    assert all(r.lang == r.p.lang_pred for r in got)


def test_every_language_is_learned(spark):
    draw = random.Random(8)
    # Made-up languages, each with letters of its own.
    letters = {f"l{i:02}": draw.sample("abcdefghijklmnopqrstuvwxyz", 5) for i in range(60)}
    text = lambda lang: " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(60))
    rows = [(i, text(lang), lang) for i, lang in enumerate([*letters] * 8)]
    network = language.learn(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), F.lit(True), most_texts=240)
    assert network.languages == [*letters]
    found = [(lang, network.languages[int(network.probabilities(language.windows(text(lang))).mean(0).argmax())]) for lang in [*letters] * 3]
    assert sum(a == b for a, b in found) > 0.9 * len(found)


def response(body: bytes, kind: str = "text/html; charset=latin-1", more: str = "") -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: {kind}\r\n{more}\r\n".encode() + body
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Target-URI: http://a/\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_derived_records(spark):
    page = "<title>T &amp; U</title><script>no</script><p>Caf\xe9<br>b <b>c</b></p><a href='/x?a=1&amp;b'>l</a>".encode("latin-1")
    rows = [(1, response(page)), (2, gzip.compress(response(gzip.compress(b"plain"), "text/plain", "Content-Encoding: gzip\r\n"))),
            (3, response(b"\x89PNG", "image/png")), (4, None), (5, b"junk"), (6, b"WARC/1.0\r\nWARC-Type: request\r\n\r\n"),
            # Damaged on purpose: a compressed body and a chunk size.
            (7, response(gzip.compress(b"plain" * 99)[:10] + b"\xff" * 20, "text/plain", "Content-Encoding: gzip\r\n")),
            (8, response(b"-5\r\nplain\r\n", "text/plain", "Transfer-Encoding: chunked\r\n"))]
    got = {(r.key, r.warc_type): r for r in warc.derivatives(spark.createDataFrame(rows, "key int, record binary"), "key").collect()}
    assert set(got) == {(1, "metadata"), (1, "conversion"), (2, "metadata"), (2, "conversion"), (3, "metadata"), *((k, None) for k in (4, 5, 7, 8))}
    first, headers, rest = warc.read_headers(bytes(got[1, "conversion"].record))
    block = rest[: int(headers["Content-Length"])]
    assert block.decode() == "Café\nb c\nl" and headers["WARC-Refers-To"] == "<urn:x:1>"
    assert headers["WARC-Block-Digest"] == warc.digest(block) and headers["WARC-Payload-Digest"] == warc.digest(page)
    facts = json.loads(warc.read_headers(bytes(got[1, "metadata"].record))[2])
    assert facts["title"] == "T & U" and facts["links"] == [{"tag": "a", "url": "/x?a=1&b"}]
    assert warc.read_headers(bytes(got[2, "conversion"].record))[2].strip() == b"plain"
    assert all(got[k, None].problem for k in (4, 5, 7, 8))
