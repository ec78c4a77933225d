"""Find license notices in documents by diagonal voting.

Every pair of neighbouring words of every document is hashed and joined with
the pairs of known notices.  A match votes for a diagonal: the document
position minus the position in the notice, which is where the notice would
begin.  Votes are counted per diagonal, close diagonals are merged (a word
added or left out moves the rest of a notice to the next one), and a span is
accepted when different positions of the notice, each where it should stand,
cover enough of it and show the words that name the license.  A few words said
over and over never add up to a notice.  Where notices of close variants stand in
the same place, the one that fits best is taken.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

#: Phrases that name a license wherever they stand.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)


class Notice(NamedTuple):
    """A passage that puts a work under a license; some words may differ."""

    label: str
    words: str
    #: Those of the words that must stand, as they tell the license from others and
    #: from ordinary prose.
    name: str = ""
    #: Shared by licenses whose notices differ in few words; if empty, the label.
    family: str = ""


def _gnu() -> list[Notice]:
    forms = ("licensed under the gnu {}general public license", "gnu {}general public license as published by the free software foundation")
    kinds = (("gpl", ""), ("lgpl", "lesser "), ("lgpl", "library "), ("agpl", "affero "))
    return [Notice(label, form.format(kind), f"{kind}general public license", "gnu") for form in forms for label, kind in kinds]


def _creative_commons() -> list[Notice]:
    """Every license from CC BY to CC BY-NC-ND, in full and in short, with the
    usual spellings of its parts."""
    spellings = {
        "nc": ("noncommercial", "non commercial"),
        "sa": ("sharealike", "share alike"),
        "nd": ("noderivatives", "noderivs", "no derivatives", "no derivs"),
    }
    notices = []
    for parts in ((), ("sa",), ("nc",), ("nd",), ("nc", "sa"), ("nc", "nd")):
        label, short = "-".join(("cc-by", *parts)), " ".join(("cc by", *parts))
        notices.append(Notice(label, f"licensed under {short} 4 0", short, "cc"))
        for spelled in product(*(spellings[p] for p in parts)):
            name = " ".join(("attribution", *spelled))
            for rest in ("license", "4 0 international license"):
                notices.append(Notice(label, f"licensed under a creative commons {name} {rest}", name, "cc"))
    return notices


NOTICES = (
    *(Notice("mit", f"{verb} under the mit {noun}", f"mit {noun}") for verb in ("released", "licensed") for noun in ("license", "licence")),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "obtaining a copy", "grant"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "obtaining a copy", "grant"),
    Notice("bsl", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", "organization obtaining a copy", "grant"),
    Notice("bsl", "distributed under the boost software license version 1 0", "boost software license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "without fee"),
    Notice("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely", "anyone commercial"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered"),
    Notice("artistic", "licensed under the artistic license 2 0", "artistic license"),
    Notice("artistic", "under the terms of the artistic license", "artistic license"),
    Notice("apache", "licensed under the apache license version 2 0", "apache"),
    Notice("apache", "you may obtain a copy of the license at http www apache org licenses license 2 0", "apache"),
    *_gnu(),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("mpl", "licensed under the mozilla public license", "mozilla public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", "source binary forms"),
    *_creative_commons(),
    *(Notice("cc0", f"dedicated to the public domain {by} cc0", f"{by} cc0") for by in ("under", "via", "with", "using")),
    Notice("cc0", "licensed under cc0 1 0 universal", "cc0"),
    Notice("cc0", "waived all copyright and related or neighboring rights to", "neighboring rights"),
)
#: ASCII letters in lower case, everything else in ASCII but digits a space.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def word_pairs(text: str) -> np.ndarray:
    """A hash for each word of ``text``, of it and the next one; the last word's
    is of it alone."""
    words = text.encode().translate(_FOLD).split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    hashes[:-1] = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    return hashes.view(np.int64)


def best_fitting(found: Sequence[Row]) -> list[tuple[int, str, float]]:
    """Start, label and score of the notices that no better one of their family
    overlaps; of equal scores, the one with more words found is better."""
    places = defaultdict(list)
    for n in sorted(found, key=lambda n: (-n.score, -n.n_found, n.start, n.label)):
        taken = places[n.family]
        i = bisect(taken, (n.start,))
        if (i == 0 or taken[i - 1][1] < n.start) and (i == len(taken) or n.last < taken[i][0]):
            taken.insert(i, (n.start, n.last, n.label, n.score))
    return sorted((start, label, score) for taken in places.values() for start, _, label, score in taken)


def find_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[Notice] = NOTICES,
    coverage: float = 0.5,
    gap: int = 2,
) -> DataFrame:
    """License notices in every row of ``docs`` (doc_id, text).

    ``phrases`` are (label, words), and these and ``notices`` have two words or
    more.  A phrase is found where all its words stand consecutively; a notice
    where its name and at least ``coverage`` of its word pairs do, on diagonals at
    most ``gap`` apart, unless one of its family fits the same place better.
    Returns one row per input row: doc_id, n_words, phrases (array of start,
    label; words count from 0), notices (array of start, label, score).  A null
    text is empty; repeated rows give repeated results.
    """

    @F.pandas_udf("array<bigint>")
    def pairs(text: pd.Series) -> pd.Series:
        return pd.Series([word_pairs(t or "") for t in text], dtype="object")

    named = lambda n: [i for i, word in enumerate(n.words.split()) if word in n.name.split()]
    known = [
        (int(pair), notice, position, len(n.words.split()) - 1, n.label, notice < len(phrases), named(n), n.family or n.label)
        for notice, n in enumerate((*(Notice(*p) for p in phrases), *notices))
        for position, pair in enumerate(word_pairs(n.words)[:-1])
    ]
    schema = "pair bigint, notice int, position bigint, n_pairs bigint, label string, phrase boolean, name array<bigint>, family string"
    # As many rows as the notices above have words.
    table = F.broadcast(docs.sparkSession.createDataFrame(known, schema))

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), pairs("text").alias("pairs"))
    rows = rows.select("doc_id", "row", F.size("pairs").cast("bigint").alias("n_words"), F.posexplode_outer("pairs").alias("at", "pair"))
    # A document's first word stays without a match, to stand for the document.
    hits = rows.join(table, "pair", "left").filter("notice is not null or at is null or at = 0")
    diagonals = hits.groupBy("row", "doc_id", "n_words", "notice", "label", "phrase", "n_pairs", (F.col("at") - F.col("position")).alias("diagonal")).agg(
        F.collect_set("position").alias("positions"),
        F.min("at").alias("first"),
        (F.max("at") + 1).alias("last"),
        F.first("name").alias("name"),
        F.first("family").alias("family"),
    )

    # A notice's positions may lie on the diagonals up to ``gap`` further on.
    close = Window.partitionBy("row", "notice").orderBy("diagonal").rangeBetween(0, gap)
    positions = F.when(F.col("phrase"), F.col("positions")).otherwise(F.array_distinct(F.flatten(F.collect_list("positions").over(close))))
    verified = diagonals.withColumn("last", F.max("last").over(close)).withColumn("positions", positions)
    verified = verified.withColumn("score", F.size("positions") / F.col("n_pairs"))
    # A word stands where the pair it begins or the pair it ends does.
    is_named = F.forall("name", lambda w: F.array_contains("positions", w) | F.array_contains("positions", w - 1))
    enough = F.col("score") >= F.when(F.col("phrase"), 1.0).otherwise(coverage)
    verified = verified.withColumn("found", F.coalesce(enough & is_named, F.lit(False)))
    # Verified diagonals at most ``gap`` from the one before are the same place.
    order = Window.partitionBy("row", "notice", "found").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > F.lit(gap)) | F.col("phrase"), F.lit(True))
    spans = (
        verified.withColumn("span", F.sum(apart.cast("int")).over(order))
        .groupBy("row", "doc_id", "n_words", "notice", "label", "phrase", "found", "span")
        .agg(
            F.max("score").alias("score"),
            F.min("first").alias("start"),
            F.max("last").alias("last"),
            F.max(F.size("positions")).alias("n_found"),
            F.first("family").alias("family"),
        )
    )
    notice = F.struct("start", "last", "family", "label", "score", "n_found")
    best = F.udf(lambda found: found and best_fitting(found), "array<struct<start: bigint, label: string, score: double>>")
    only = F.transform("notices", lambda n: F.struct(n["start"].alias("start"), n["label"].alias("label"), n["score"].alias("score")))
    return (
        spans.groupBy("row", "doc_id", "n_words")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("found") & F.col("phrase"), F.struct("start", "label")))).alias("phrases"),
            F.collect_list(F.when(F.col("found") & ~F.col("phrase"), notice)).alias("notices"),
        )
        # Python sees only the few documents with more than one.
        .withColumn("notices", F.coalesce(best(F.when(F.size("notices") > 1, F.col("notices"))), only))
        .drop("row")
    )
