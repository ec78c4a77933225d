"""Importance resampling against a plain computation, document by document."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from pricelens.llm import resampling

DOCS = "doc_id bigint, text string, score string, rank int"  # score and rank clash with names in the result


def made_up_rows() -> list[tuple]:
    """Texts made up for the test: repeats, nulls, odd characters, one long text."""
    pool = "the cat sat on a mat Été 日本語 x1 _ NASA law court \x00 of".split(" ")
    rows = [(i, " ,"[i % 2].join(pool[(i * j + i) % len(pool)] for j in range(i % 70)), "s", 0) for i in range(400)]
    return rows + rows[40:60] + [(None, None, "s", 0), (None, "law " * 30, "s", 0), (900, "", "s", 0), (901, "court law " * 5000, "s", 0)]


def plain(rows: list[tuple], target: list[str | None], longest: int, n_buckets: int) -> list[tuple]:
    def features(text: str | None) -> tuple[int, list[int]]:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % n_buckets for r in runs]

    s, t = Counter(), Counter()
    for _, text, *_ in rows:
        s.update(features(text)[1])
    for text in target:
        t.update(features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + n_buckets) / ((s[b] + 1) * (t.total() + n_buckets))))
    found = []
    for doc_id, text, *_ in rows:
        n_words, own = features(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        found.append([doc_id, n_words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    fit = sorted((r for r in found if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    for rank, row in enumerate(fit[: 10 * len(fit) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, found), key=str)


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_resampling_equals_plain_computation(spark, longest):
    rows, target = made_up_rows(), ["The court of law", None, "law; of the court", "mat"]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(docs, wanted, n_buckets=500, longest=longest).collect()
    assert sorted(map(tuple, found), key=str) == plain(rows, target, longest, 500)


def test_empty_tables(spark):
    docs = spark.createDataFrame(made_up_rows(), DOCS)
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs, docs.limit(0)).count() == docs.count()
    assert resampling.resample(docs.filter("length(text) < 9"), docs).filter("rank IS NOT NULL").count() == 0
