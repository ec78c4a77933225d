"""Collocations against counting every phrase, and filters against plain sums."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.llm.collocations import collocations
from pricelens.llm.counting_filter import Packing, read_filter, summed, write_filter

DOCS = "doc_id bigint, lang string, text string, block int, id string"  # the last two clash with names used inside


def made_up_rows(seed: int) -> list[tuple]:
    """Random words in which some phrases return; made up for the test."""
    random = Random(seed)
    words = ["The", "é", "of", "\x1cx", "|", "new", "york", "city", "a-b", "ñandú", "日本"]
    rows = []
    for i in range(150):
        text = "".join(random.choice(words) + random.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". "]) for _ in range(random.randint(0, 60)))
        rows.append((i, random.choice(["en", "en", "en", "fr", None]), text + "in New York City" * (i % 3 == 0), 0, "x"))
    return rows + rows[:9] + [(None, "en", None, 0, "x"), (7, None, "", 0, "x"), (8, "xx", "never twice", 0, "x")]


def counted(rows: list[tuple], least: int, top: int) -> list[tuple]:
    runs, totals = defaultdict(Counter), Counter()
    for _, lang, text, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                runs[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in runs.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rated = []
        for p, a in often.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if not any(100 * b >= 80 * a for q, b in often.items() if inside(q)):
                rated.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rated)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def test_collocations_equal_counting_every_phrase(spark):
    rows = made_up_rows(1)
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    for sizes in ({}, {"block_words": 100, "part_words": 50}):
        assert sorted(map(tuple, collocations(docs, least=5, top=40, **sizes).collect())) == counted(rows, 5, 40)
    assert collocations(docs, least=10**6).count() == 0
    assert collocations(docs.limit(0)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.integers(2, 4), st.integers(1, 32), st.integers(0, 3), st.data())
def test_filters_lose_nothing(size, bits, skipped, data):
    packing, skipped = Packing(size, bits), min(skipped, bits)
    grams = data.draw(st.lists(st.tuples(*[st.integers(0, 2**bits - 1)] * size), min_size=1, max_size=60))
    grams += grams[: len(grams) // 2]
    left, right, n = summed(*packing.pack(list(np.array(grams, np.uint64).T)), None, packing)
    part = left >> np.uint64(packing.widths[0] - skipped) if skipped else np.zeros(len(left), np.uint64)
    merged = Counter()
    for p in np.unique(part):
        here = part == p
        stored = write_filter(left[here], right[here], n[here], packing, skipped)
        again = read_filter(int(here.sum()), int(p), packing, skipped, *stored)
        both = summed(*(np.concatenate([x, x]) for x in again), packing)
        for *gram, count in zip(*packing.unpack(*both[:2]), both[2]):
            merged[tuple(map(int, gram))] += int(count)
    assert merged == {gram: 2 * count for gram, count in Counter(grams).items()}
