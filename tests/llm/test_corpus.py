"""Mixing, packing, chat, licenses and quality on small tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricelens.llm import chat, licenses, mixing, packing, quality

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = {text: packing.WordTokenizer(TOKENIZER, text, remembered=500) for text in (False, True)}
WHOLE = {text: Tokenizer.from_file(TOKENIZER) for text in (False, True)}
WHOLE[True].encode_special_tokens = True
DOCS = "doc_id bigint, text string, source string, row bigint"  # row clashes with a name used inside


def texts(spark):
    rows = [(i, "w " * (i % 37), "abc"[i % 3], 0) for i in range(300)]
    return spark.createDataFrame([*rows, (300, "z " * 9000, None, 0), (301, None, "a", 0), (1, "w ", "b", 0)], DOCS)


def test_mix_meets_its_targets_and_is_spread(spark):
    docs = texts(spark)
    rows, parts = mixing.mix(docs, block_words=16)
    rows, parts = {r.row: r for r in rows.collect()}, parts.collect()
    assert len(rows) == docs.count()
    taken, by_source = Counter(), Counter()
    for p in parts:
        taken[p.row] += p.n_words
        by_source[rows[p.row].source_no] += p.n_words
    assert all(taken[k] <= 2 * r["size"] for k, r in rows.items())
    total = sum(r["size"] for r in rows.values())
    targets = {r.source_no: r.target for r in rows.values()}
    assert abs(sum(targets.values()) - 1.5 * total) < 1
    assert all(abs(by_source[s] - t) <= 1 for s, t in targets.items())
    # Each slot holds one block, and any tenth of the mix has about a tenth of each source.
    slots = defaultdict(int)
    for p in parts:
        slots[p.slot] += p.n_words
    assert max(slots.values()) <= 16
    end = max(slots) + 1
    for s, t in targets.items():
        first = sum(p.n_words for p in parts if p.slot < end / 10 and rows[p.row].source_no == s)
        assert abs(first - t / 10) < 0.04 * t + 64
    again = Counter((r.doc_id, r.text) for r in mixing.mixed_documents(docs).collect())
    assert again == Counter((r.doc_id, r.text) for r in mixing.mixed_documents(docs.repartition(3)).collect())
    assert sum(len((t or "").split()) * n for (_, t), n in again.items()) == sum(by_source.values())
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 0)], "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2).collect()}
    # 1,665 words by weights 3, 1, 2, 3: a stops at 20, the last at 0, c takes two thirds of the rest.
    assert got == pytest.approx({"a": 20, "b": 200, "c": 1445, None: 0})


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("ab é\n\t '.,1日 \x1c<|>"), max_size=40))
def test_word_ids_equal_whole_text_ids(text):
    words, whole = packing.word_tokenizer(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    [ids] = words.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_round_trip(spark):
    docs = texts(spark)
    pieces = packing.pack(docs, TOKENIZER, size=64, open_sequences=8).collect()
    whole, found, places = Tokenizer.from_file(TOKENIZER), defaultdict(dict), defaultdict(list)
    for p in pieces:
        places[p.sequence_id].append((p.offset, p.length))
        if p.doc_id != 1:  # two documents have this id
            found[p.doc_id][p.start] = np.frombuffer(p.tokens, "<u4").tolist()
    for row in docs.filter("doc_id != 1").collect():
        ids = sum((found[row.doc_id][k] for k in sorted(found[row.doc_id])), [])
        assert ids == whole.encode(row.text or "", add_special_tokens=False).ids + [2]
        assert len(found[row.doc_id]) == -(-len(ids) // 64)
    for row in places.values():
        row.sort()
        assert [a for a, _ in row] == [sum(n for _, n in row[:i]) for i in range(len(row))]
        assert sum(n for _, n in row) <= 64
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0


def test_every_speaker_is_the_assistant_once(spark):
    # A made-up talk of three, with a system prompt, a nameless turn and an empty one.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Ho"), (1, 3, "cy", None), (1, None, None, "?"), (None, 0, "ann", "x")]
    got = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"), part_turns=3).collect()
    views = defaultdict(dict)
    for r in got:
        assert sum(m.n_chars for m in r["mask"]) == len(r.text)
        views[r.conv_id, r.assistant][r.part] = r
    assert set(views) == {(1, "ann"), (1, "bob"), (1, "cy"), (1, "unknown"), (None, "ann")}
    parts = views[1, "bob"]
    at, trained = 0, []
    for m in parts[0]["mask"]:
        trained += [parts[0].text[at : at + m.n_chars]] if m.train else []
        at += m.n_chars
    assert sum(r.n_turns for r in parts.values()) == 5 and sorted(parts) == list(range(len(parts)))
    text = "".join(parts[k].text for k in sorted(parts))
    assert text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n<|im_start|>assistant\nHo<|im_end|>")
    assert trained in (["Ho<|im_end|>"], [])


def test_dialogues_are_cut_by_length_alone(spark):
    turns = [(conv, turn, "ab"[turn % 2], "x") for conv in range(200) for turn in range(200 if conv == 77 else 5)]
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")  # many tasks, whose borders fall inside dialogues
    try:
        table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
        got = chat.rotate_perspectives(table).collect()
    finally:
        spark.conf.set(merge, before)
    sizes = {(r.conv_id, r.assistant, r.part): r.n_turns for r in got}
    assert len(sizes) == len(got)
    long = {(77, who, part): n for who in "ab" for part, n in enumerate((64, 64, 64, 8))}
    assert sizes == long | {(conv, who, 0): 5 for conv in range(200) if conv != 77 for who in "ab"}


def test_licenses(spark):
    rows = [
        (1, "x MIT  License, mit-license; the General public LICENSE"),
        (2, "Licensed under CC BY-NC 4.0."),
        (3, "Redistribution and use in source and in binary forms, with or without modification"),
        (4, None),
        (5, "license mit general license"),
        (6, "licensed under " * 30),
        (7, "so " + "licensed under the well known apache license version 2 0 " * 2),
    ]
    got = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [(p.start, p.label) for p in got[1].phrases] == [(1, "mit"), (3, "mit"), (6, "gpl")]
    assert [n.label for n in got[2].notices] == ["cc-by-nc"] and [n.label for n in got[3].notices] == ["bsd"]
    assert (got[4].n_words, got[4].phrases, got[4].notices) == (0, [], [])
    assert (got[5].n_words, got[5].phrases) == (4, [])
    assert (got[6].n_words, got[6].notices) == (60, [])
    assert [(n.start, n.label) for n in got[7].notices] == [(1, "apache"), (11, "apache")]


def test_usual_license_notices_with_changed_words(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version 3"
    commons = "This work is licensed under a Creative Commons {} License."
    whole = {
        gnu.format("General Public License"): ["gpl"],
        gnu.format("Lesser General Public License"): ["lgpl"],
        gnu.format("Affero General Public License"): ["agpl"],
        commons.format("Attribution 4.0 International"): ["cc-by"],
        commons.format("Attribution-ShareAlike 3.0 Unported"): ["cc-by-sa"],
        commons.format("Attribution-NonCommercial-NoDerivs 2.0"): ["cc-by-nc-nd"],
        commons.format("Attribution-Share Alike 4.0 International"): ["cc-by-sa"],
        "Licensed under the MIT License, the Apache License, Version 2.0 or CC BY-SA 4.0": ["mit", "apache", "cc-by-sa"],
        "Licensed under the Eclipse Public License, Version 2.0": [],
        "under the MIT press": [],
        "Distributed under the Boost Software License, Version 1.0.": ["bsl"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": ["isc"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "under the terms of the Artistic License": ["artistic"],
        "He is licensed under the law of the general public": [],
        "subject to the terms of the Mozilla contract": [],
        "permission is hereby granted free of charge to any visitor": [],
        "The artist waived all copyright and related claims, and the work is in the public domain of ideas.": [],
        "Use of the source and of binary stars, with or without a telescope, is free": [],
    }
    # Each inner word but those that name the license is changed in turn.
    changed = {}
    for n in licenses.NOTICES:
        words = n.words.split()
        for i in range(1, len(words) - 1):
            if words[i] not in (n.name or "-").split():
                changed[" ".join([*words[:i], "changed", *words[i + 1 :]])] = [n.label]
    rows = list((whole | changed).items())
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id bigint, text string")
    got = {r.doc_id: [n.label for n in r.notices] for r in licenses.find_licenses(docs).collect()}
    assert [(text, got[i]) for i, (text, _) in enumerate(rows)] == rows


def test_quality(spark):
    draw = np.random.default_rng(1)
    word = lambda: "".join(draw.choice(list("etaoinshrdlu"), draw.integers(2, 9)))
    prose = " ".join(word() for _ in range(300))
    noise = " ".join("".join(chr(c) for c in draw.integers(33, 0x2000, 8)) for _ in range(300))
    rows = [(1, prose), (2, "the same words " * 400), (3, noise), (4, None), (5, "a b c\na b c\n\n#x")]
    got = {r.doc_id: r for r in quality.quality(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [got[i].kept for i in range(1, 6)] == [True, False, False, False, False]
    assert not got[3].base_failed and got[2].n_repeat_words == 1200
    assert (got[5].n_words, got[5].word_chars, got[5].n_symbols, got[5].n_dup_lines, got[5].n_repeat_words) == (7, 8, 1, 1, 6)


@pytest.mark.parametrize("first", [0x3B1, 0x430, 0x5D0, 0x915, 0xE01], ids=["Greek", "Cyrillic", "Hebrew", "Devanagari", "Thai"])
def test_quality_is_the_same_in_every_alphabet(first):
    draw = np.random.default_rng(2)
    word = lambda letters, n: "".join(draw.choice(list(letters), n))
    prose = " ".join(word("etaoinshrdlu", draw.integers(2, 9)) for _ in range(3000))
    noise = " ".join(word("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 60) for _ in range(200))
    # Made-up text: Latin letters are replaced one for one.
    other = {ord(c): first + i for i, c in enumerate("abcdefghijklmnopqrstuvwxyz")}
    compressor = zstandard.ZstdCompressor(level=3)
    kept = lambda text: quality.measure(text, compressor, 0.5)[-1]
    for text, good in ((prose[:600], True), (prose[:3000], True), (prose, True), (noise, False), ("the same words " * 400, False)):
        assert kept(text) == kept(text.translate(other)) == good
