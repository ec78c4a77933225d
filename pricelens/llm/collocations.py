"""Collocation mining: phrases whose words belong together.

Every language is counted for itself.  A phrase of two to four words that occurs
often enough is a candidate; its score compares how often it occurs with how
often its two parts do, at the cut where that looks worst.  Phrases that mostly
occur inside a longer one are left out.

Documents are numbered in blocks: each block lists its distinct words, asks for
the numbers of the frequent ones (no phrase has a rare word), and counts its
n-grams of numbers in compact filters.  These are dealt by their leading bits
and merged, one task for each range of bits, so a phrase that is everywhere
costs one entry a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.counting_filter import Packing, read_filter, summed, write_filter
from pricelens.llm.storage import stored

#: Characters that end a piece; no phrase reaches over them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_MARK = b"\xff"  # no UTF-8 text holds this byte
_MARKED = bytes.maketrans(BREAKS, _MARK * len(BREAKS))
LONGEST = 4
BLOCKS_SCHEMA = "block bigint, lang array<string>, word array<string>, n array<bigint>, places binary"
FILTER_SCHEMA = "size int, part bigint, n bigint, quotient_bits int, runs binary, left_rest binary, right binary, counters binary"


def word_blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """Documents in blocks of about ``block_words`` words: the distinct words of
    each language with their counts, and the texts as places in that list (32-bit
    numbers from 1; 0 ends a piece)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, size, texts, numbers = None, 0, [], {}
        following = count(1)

        def block() -> pa.RecordBatch:
            places = np.concatenate(texts)
            # Each language's words are numbered in turn, so lists are put in order.
            words = sorted((number, lang, word) for lang, known in numbers.items() for word, number in known.items() if number)
            n = np.bincount(places, minlength=len(words) + 1)[1:]
            columns = [name, [w[1] for w in words], [w[2].decode() for w in words], n, places.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], [f.split()[0] for f in BLOCKS_SCHEMA.split(", ")])

        for batch in batches:
            for row, lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                name = row if name is None else name
                words = (text or b"").lower().translate(_MARKED).replace(_MARK, b" \xff ").split()
                words.append(_MARK)
                known = numbers.get(lang)
                if known is None:
                    known = numbers[lang] = _Numbers(following)
                texts.append(np.fromiter(map(known.__getitem__, words), np.uint32, len(words)))
                size += len(words)
                if size >= block_words:
                    yield block()
                    name, size, texts, numbers = None, 0, [], {}
                    following = count(1)
        if texts:
            yield block()

    lang = F.coalesce("lang", F.lit("und"))
    return docs.select(F.monotonically_increasing_id(), lang, F.col("text").cast("binary")).mapInArrow(run, BLOCKS_SCHEMA)


class _Numbers(dict):
    """Word to its number, the next one for a new word."""

    def __init__(self, following: Iterator[int]):
        super().__init__({_MARK: 0})
        self.following = following

    def __missing__(self, word: bytes) -> int:
        found = self[word] = next(self.following)
        return found


def numbered(rows: DataFrame, *key: str) -> DataFrame:
    """``rows`` plus id: 1, 2, 3 and so on, in an order that ``key`` (unique)
    decides.  Rows are numbered within buckets of a hash; the driver sees only how
    many each bucket has."""
    buckets = 64 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))
    sizes = sorted(dealt.groupBy("_bucket").count().collect())
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    starts = rows.sparkSession.createDataFrame([(b, at) for (b, _), at in zip(sizes, before)], "_bucket int, _start bigint")
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*key))
    return dealt.withColumn("_place", place).join(F.broadcast(starts), "_bucket").select(
        *rows.columns, (F.col("_start") + F.col("_place")).alias("id")
    )


def frequent_runs(blocks: DataFrame, answers: DataFrame, n_words: int, n_tokens: int, least: int, part_words: int) -> DataFrame:
    """(ids, a): runs of two to four numbered words that occur ``least`` times or
    more.  ``answers`` (asking, pos, id) numbers the words of the blocks; the
    n-grams are dealt in parts of about ``part_words`` entries."""
    bits = max(n_words.bit_length(), 1)
    if bits > 32:
        raise ValueError("more than 4 billion frequent words")
    # A part is named by the highest bits of an entry, of which there are at least ``bits``.
    part_bits = min(max(n_tokens // part_words, 1).bit_length(), bits)
    packings = {size: Packing(size, bits) for size in range(2, LONGEST + 1)}

    def shard(block: pa.Table, found: pa.Table) -> pa.Table:
        ids = np.zeros(len(block.column("n")[0].values) + 1, np.uint64)
        ids[found.column("pos").to_numpy() + 1] = found.column("id").to_numpy()
        text = ids[np.frombuffer(block.column("places")[0].as_buffer(), np.uint32)]
        rows = []
        at = np.flatnonzero(text[:-1]) if len(text) else np.zeros(0, np.int64)
        for size, packing in packings.items():
            # Every text ends with a 0, so a run that starts inside stays inside.
            at = at[text[at + size - 1] > 0]
            left, right, n = summed(*packing.pack([text[at + i] for i in range(size)]), None, packing)
            part = left >> np.uint64(packing.widths[0] - part_bits)
            edges = np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1), append=part[-1:] + np.uint64(1))) if len(part) else []
            for a, b in zip(edges, edges[1:]):
                rows.append((size, int(part[a]), int(b - a), *write_filter(left[a:b], right[a:b], n[a:b], packing, part_bits)))
        return _table(rows, FILTER_SCHEMA)

    def merge(filters: pa.Table) -> pa.Table:
        size, part = filters.column("size")[0].as_py(), filters.column("part")[0].as_py()
        packing = packings[size]
        entries = [read_filter(r["n"], part, packing, part_bits, *list(r.values())[3:]) for r in _rows(filters)]
        left, right, n = summed(*map(np.concatenate, zip(*entries)), packing)
        often = n >= least
        numbers = np.stack(packing.unpack(left[often], right[often]), 1).astype(np.int64)
        return pa.table({"ids": pa.array(numbers.tolist(), pa.list_(pa.int64())), "a": n[often]})

    filters = blocks.select("block", "n", "places").groupBy("block").cogroup(answers.groupBy("asking")).applyInArrow(shard, FILTER_SCHEMA)
    return filters.groupBy("size", "part").applyInArrow(merge, "ids array<bigint>, a bigint")


def _rows(table: pa.Table) -> Iterator[dict]:
    for batch in table.to_batches():
        yield from batch.to_pylist()


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, columns)})


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, inside_percent: int = 80, block_words: int = 1_000_000,
                 part_words: int = 1_000_000) -> DataFrame:
    """The ``top`` collocations of each language in ``docs`` (lang, text).

    Returns lang, rank (from 1), phrase, a (how often it occurs, at least
    ``least`` times), l and r (how often its two parts do), n (words of the
    language) and score: 2,000,000 a / (l + r), rounded down, at the cut where
    that is lowest.  A phrase is left out when ``inside_percent`` of its
    occurrences or more may lie in one longer phrase.  Equal scores go by a, then
    by the phrase's bytes.

    A-Z are lower-cased; words stand between spaces and tabs, and no phrase
    reaches over a line end or one of ``. , ; : ! ?``.  A null lang counts as
    ``und``, a null text as empty; repeated rows count each time.
    """
    blocks = stored(word_blocks(docs, block_words), "blocks")
    asked = blocks.select("block", F.posexplode(F.arrays_zip("lang", "word", "n"))).select("block", "pos", "col.*")
    languages = asked.groupBy("lang").agg(F.sum("n").alias("n"))
    n_tokens = languages.agg(F.sum("n")).first()[0] or 0
    often = stored(asked.groupBy("lang", "word").agg(F.sum("n").alias("a")).filter(F.col("a") >= least), "often")
    words = stored(numbered(often, "lang", "word"), "words")
    answers = asked.join(words, ["lang", "word"]).select("block", "pos", "id").toDF("asking", "pos", "id")
    phrases = stored(frequent_runs(blocks, answers, words.count(), n_tokens, least, part_words), "phrases")

    # How often every part occurs, and where a phrase may be cut.
    known = phrases.unionByName(words.select(F.array("id").alias("ids"), "a"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)))
    cuts = cuts.withColumn("first", F.expr("slice(ids, 1, k)")).withColumn("rest", F.expr("slice(ids, k + 1, size(ids))"))
    cuts = cuts.join(known.toDF("first", "l"), "first").join(known.toDF("rest", "r"), "rest")
    score = F.expr("CAST(2000000 AS DECIMAL(18, 0)) * a div (CAST(l AS DECIMAL(19, 0)) + r)")
    scored = cuts.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # The most frequent longer phrase around each phrase.
    inner = phrases.filter(F.size("ids") > 2).withColumn("length", F.explode(F.expr("sequence(2, size(ids) - 1)")))
    inner = inner.withColumn("start", F.explode(F.expr("sequence(1, size(ids) - length + 1)")))
    longer = inner.groupBy(F.expr("slice(ids, start, length)").alias("ids")).agg(F.max("a").alias("longer"))
    apart = F.coalesce(F.col("longer"), F.lit(0)).cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * inside_percent
    alone = scored.join(longer, "ids", "left").filter(apart).select("ids", "a", "cut.*")

    spelled = alone.select("*", F.posexplode("ids").alias("pos", "id")).join(words.select("id", "lang", "word"), "id")
    spelled = spelled.groupBy("ids", "lang", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("words"))
    spelled = spelled.withColumn("phrase", F.array_join("words.word", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = spelled.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(languages, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
