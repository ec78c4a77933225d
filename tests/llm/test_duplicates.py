"""Exact and near-duplicates against brute force on small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from pricelens.llm import exact_dup, near_dup
from pricelens.llm.components import components

DOCS = "doc_id bigint, text string, digest string"  # a column named like one of the operator's own


def test_exact_groups(spark):
    texts = ["a", "b", "a", "", None, "a", "A", "long " * 30_000, "long " * 30_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "", "x"), (None, "b", "x")]
    docs = spark.createDataFrame(rows, DOCS).repartition(7)
    for keep, best in (("largest", max), ("smallest", min)):
        groups = defaultdict(list)
        for i, t, _ in rows:
            groups[t or ""].append(i)
        got = exact_dup.exact_groups(docs, keep, fan_in=2).collect()
        assert len(got) == len(rows)
        digests = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
        for r in got:
            ids = digests[r.text_sha256]
            assert (r.keep_id, r.group_size) == (best(i for i in ids if i is not None), len(ids))
        assert sum(r.kept for r in got) == len(groups)
        kept = exact_dup.drop_exact_copies(docs, keep)
        assert kept.columns == docs.columns
        assert sorted((r.text or "") for r in kept.collect()) == sorted(groups)


def brute_fingerprint(text: str, k: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash():
    assert near_dup.simhash(" \n", 4) == 0
    for text in ("One", "É a\x0bB c  d e", " ".join(map(str, range(700))), "x " * 999):
        assert near_dup.simhash(text, 4) % 2**64 == brute_fingerprint(text)


def test_links_connect_what_brute_force_connects(spark):
    # Chains of fingerprints a few bits apart, among strangers.
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for _ in range(25):
        p = draw.choice(sorted(prints))
        for _ in range(3):
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                p ^= 1 << bit
            prints.add(p)
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    edges = near_dup.links(spark.createDataFrame([(signed(p),) for p in prints], "fingerprint bigint"))
    got = defaultdict(set)
    for r in components(edges).collect():
        got[r.root].add(r.node % 2**64)
    want, left = [], set(prints)
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            p = todo.pop()
            group.add(p)
            near = {q for q in left if (p ^ q).bit_count() <= 4}
            left -= near
            todo += near
        if len(group) > 1:
            want.append(group)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want))


def test_near_groups_with_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long, "x"), (2, long + " end", "x"), (9, None, "x"), (7, " ", "x"), (7, " ", "x"), (None, "other words here", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted((str(r.doc_id), r.component_id) for r in near_dup.near_groups(docs).collect())
    assert got == [("2", 2), ("5", 2), ("7", 7), ("7", 7), ("9", 7), ("None", None)]
    kept = near_dup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "7", "None"]
    nameless = spark.createDataFrame([(None, t, "x") for t in ("one two three four five", "six seven eight nine ten", None)], DOCS)
    assert near_dup.drop_near_copies(nameless).count() == 3
    empty = docs.limit(0)
    assert near_dup.near_groups(empty).count() == 0 == exact_dup.exact_groups(empty).count()


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert components(chain).agg(F.count("*"), F.count_distinct("root")).first() == (201, 1)
