"""Importance resampling towards a target collection.

Texts become bags of hashed word n-grams.  A bucket gains what it is more
frequent in the target than in the whole corpus (a difference of logarithms),
a document weighs the mean of its buckets' gains, and adding Gumbel noise to
the weights before taking the highest draws documents without replacement in
proportion to their importance.

A batch's texts are joined with a sentinel after each, and one pass of a regular
expression finds the words of all of them.  N-grams that would reach over a
sentinel are masked before the buckets are counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.storage import stored

#: A byte that no UTF-8 text holds.
SENTINEL = b"\xff"
WORD = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")
WEIGHTS_SCHEMA = "doc_id bigint, n_words bigint, n_features bigint, weight bigint"


class Buckets(dict):
    """Word to its bucket, and the sentinel to -1; remembers words seen before."""

    def __init__(self, n: int, remembered: int = 500_000):
        super().__init__({SENTINEL: -1})
        self.n, self.remembered = n, remembered

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.remembered:
            self.clear()
            self[SENTINEL] = -1
        found = self[word] = crc32(word) % self.n
        return found


def hashed_features(texts: list[bytes], buckets: Buckets, longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` words in ``texts``, the number of
    the text that each belongs to, and the number of words of each text."""
    found = WORD.findall(SENTINEL.join([*texts, b""]).lower())
    single = np.fromiter(map(buckets.__getitem__, found), np.int64, len(found))
    ends = np.flatnonzero(single < 0)
    n_words = np.diff(ends, prepend=-1) - 1
    at = np.flatnonzero(single >= 0)
    text_of = np.searchsorted(ends, at)
    hashed, owners = [single[at]], [text_of]
    for n in range(2, longest + 1):
        inside = at + n - 1 < ends[text_of]
        starts = at[inside].tolist()
        hashed.append(np.fromiter((crc32(b" ".join(found[i : i + n])) % buckets.n for i in starts), np.int64, len(starts)))
        owners.append(text_of[inside])
    return np.concatenate(hashed), np.concatenate(owners), n_words


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.to_pylist()]


def bucket_counts(docs: DataFrame, n_buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket.  Every task sums
    its own; what reaches the driver is one number for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, total = Buckets(n_buckets), np.zeros(n_buckets, np.int64)
        for batch in batches:
            total += np.bincount(hashed_features(_texts(batch.column(0)), buckets, longest)[0], minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
    table = np.zeros(n_buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        table[bucket] = n
    return table


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in
    the target than in the corpus, rounded down; one is added to every count."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight (the mean gain of the features,
    rounded down; 0 without any) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets(len(gains))
        for batch in batches:
            if not batch.num_rows:
                continue
            hashed, owner, n_words = hashed_features(_texts(batch.column(1)), buckets, longest)
            n = np.bincount(owner, minlength=batch.num_rows)
            # Sums of whole numbers far below 2**53 are exact.
            total = np.bincount(owner, gains[hashed], batch.num_rows).astype(np.int64)
            columns = [batch.column(0), pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, WEIGHTS_SCHEMA)


def gumbel_noise(seed: int) -> Column:
    """Thousandths of a Gumbel variate, rounded down, drawn from a hash of
    ``seed`` and doc_id: the same in every run and on every machine."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def ranked(scores: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``scores`` (doc_id, score and others) plus rank: 1, 2, 3 and so on for the
    ``percent`` of all eligible rows with the highest scores, equal ones by
    doc_id; null for the rest.

    Scores are whole numbers in a narrow range, so a table of how often each
    occurs tells where each score's ranks begin, and no task sorts them all.
    """
    counts = scores.filter(eligible).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    drawn = percent * int(counts["count"].sum()) // 100
    counts["before"] = counts["count"].cumsum() - counts["count"]
    counts = counts[counts["before"] < drawn]
    taken = F.lit(False)
    if len(counts):
        taken = F.coalesce(eligible & (F.col("score") >= int(counts["score"].min())), F.lit(False))
    begin = scores.sparkSession.createDataFrame(counts[["score", "before"]].values.tolist(), "score bigint, before bigint")
    within = F.expr("row_number() OVER (PARTITION BY score ORDER BY doc_id NULLS LAST)")
    rank = F.col("before") + F.col("_place")
    first = scores.filter(taken).withColumn("_place", within).join(F.broadcast(begin), "score")
    first = first.select(*scores.columns, F.when(rank <= drawn, rank).alias("rank"))
    return first.unionByName(scores.filter(~taken).withColumn("rank", F.lit(None).cast("bigint")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
             n_buckets: int = 10_000, longest: int = 1) -> DataFrame:
    """Draw the ``percent`` of ``docs`` (doc_id, text) most like ``target`` (text).

    Returns one row per input row: doc_id, n_words, n_features, weight, score
    and rank (null where not drawn).  Features are runs of 1 to ``longest``
    words; words are runs of digits, letters a-z (A-Z lower-cased) and anything
    beyond ASCII.  Only documents of ``least_words`` words or more are drawn.  A
    null text has no words; repeated rows are scored and drawn each for itself;
    a null doc_id counts as empty text for the noise and comes last among equals.
    Empty tables give an empty result or, as target, a uniform one.
    """
    gains = bucket_gains(bucket_counts(docs, n_buckets, longest), bucket_counts(target, n_buckets, longest))
    scores = weigh(docs, gains, longest).withColumn("score", F.col("weight") + gumbel_noise(seed))
    return ranked(stored(scores, "scores"), F.col("n_words") >= least_words, percent)
