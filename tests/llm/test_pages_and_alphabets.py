"""Pages of any shape in linear time, and alphabets told apart by their bytes."""

from __future__ import annotations

import time
import zlib

import numpy as np
import pytest

from pricelens.llm import language, warc


def test_page_parts():
    # Made-up page with a hidden script, a comment, unclosed parts and a link to each side.
    page = warc.read_page(
        "<!DOCTYPE html><Title>A &amp; B</tiTle ><p>One<br>two <b>th</b>ree<!-- <a href=x> --><script src='s.js'>if (a<b) '<p>'</script>"
        "<noscript>no <img src=i.png> script</noscript><div>5 < 6 &lt; 7</div><a class=k href=\"/u?a=1&amp;b=2\">link</a> <!-- left open <style> p"
    )
    assert page.title == "A & B"
    assert [(k["tag"], k["url"]) for k in page.links] == [("script", "s.js"), ("img", "i.png"), ("a", "/u?a=1&b=2")]
    assert page.text == "One\ntwo three\n5 < 6 < 7\nlink <!-- left open p"
    assert warc.read_page("") == warc.Page(None, [], "")


@pytest.mark.parametrize("part", ["<!--", "<script>", "<a ", "<title>", "</", "<a href='", "<noscript>", "&", "<p", "</script "])
def test_odd_pages_take_no_longer_than_their_length(part):
    begun = time.process_time()
    warc.read_page(part * (2_000_000 // len(part)))
    assert time.process_time() - begun < 10


def test_encoded_bodies():
    text = b"some text " * 9
    raw = zlib.compressobj(wbits=-15)
    assert warc.entity({"content-encoding": "deflate"}, zlib.compress(text)) == text
    assert warc.entity({"Content-Encoding": "Deflate"}, raw.compress(text) + raw.flush()) == text
    chunks = b"".join(b"1;x\r\n" + bytes([b]) + b"\r\n" for b in text) + b"0\r\n\r\n"
    assert warc.entity({"Transfer-Encoding": "chunked"}, chunks) == text
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 60\r\n\r\nHTTP/1.1 200 OK\r\nContent-Encoding: br\r\n\r\n" + b"?" * 20
    [row] = warc.derive_records(record)
    assert row[:-1] == (None,) * 8 and "br" in row[-1]


def test_alphabets_are_told_apart():
    # Made-up words: the letters stand at the same places of each alphabet, so only the bytes differ.
    draw = np.random.default_rng(3)
    first = {"el": 0x3B1, "ru": 0x431, "he": 0x5D1, "ar": 0x631}
    word = lambda start: "".join(chr(start + i) for i in draw.integers(0, 10, draw.integers(2, 9)))
    text = lambda start, n: " ".join(word(start) for _ in range(n))
    samples = [(text(start, 60), lang) for lang, start in first.items() for _ in range(20)]
    network = language.fit([t for t, _ in samples], [lang for _, lang in samples], steps=150)
    for lang, start in first.items():
        for n in (4, 300):
            shares = network.probabilities(language.windows(text(start, n))).mean(0)
            assert network.languages[int(shares.argmax())] == lang
