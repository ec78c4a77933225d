"""Language-model scores from a probabilistic suffix tree.

The model reads a text byte by byte (words joined by one space, an end mark
behind the last) and predicts each symbol from as many symbols before it as
have proved useful.  Contexts of every length are counted over the whole
corpus.  A context is a candidate when it makes up at least ``least_share`` of
all places, and stays when the symbols after it differ from those after its
own shorter ending by more than chance explains (or when a longer context that
ends with it stays).  Its distribution is smoothed by that of the shorter one,
down to single symbols, so nothing has probability zero.

The share bounds the tree: at most 1 / least_share contexts of each length,
however large the corpus.  To score, the tree becomes an automaton whose state
is always the longest context that ends the text read so far; many stretches of
text run through it side by side.

A unigram score of the words is given for comparison.  Its word counts are
exact and unbounded, so they are joined, never broadcast: each block of
documents asks for the totals of the distinct words it holds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.storage import stored

END = 10  # closes every text, and is the context of its first symbol
NONE = 9  # stands where a context would reach past the start of a text
#: NUL would vanish from the codes of contexts; it is counted with \x01.
_FOLD = bytes([1, *range(1, 256)])
LOG_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def symbols(words: list[bytes]) -> bytes:
    """What the model reads of a text with these words."""
    return (b" ".join(words) + b"\n").translate(_FOLD)


def together(texts: Iterable[bytes], size: int = 2_000_000) -> Iterator[list[bytes]]:
    """Texts in lists of about ``size`` symbols: each symbol takes some dozen bytes
    while it is worked on."""
    some, n = [], 0
    for text in texts:
        some.append(text)
        n += len(text)
        if n >= size:
            yield some
            some, n = [], 0
    if some:
        yield some


# ------------------------------------------------------------------ counting


def symbol_runs(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of all runs of 1 to ``depth`` + 1 symbols in ``text``
    (whole texts, each with its end).  A code holds one byte for each symbol, the
    newest in the highest, so its highest bytes name the run's shorter endings."""
    before = np.concatenate([np.full(depth - 1, NONE, np.uint8), [np.uint8(END)], text])
    codes = text.astype(np.int64)
    inside = np.ones(len(text), bool)
    for back in range(1, depth + 1):
        symbol = before[depth - back : len(before) - back]
        codes = codes << 8 | np.where(inside, symbol, NONE)
        inside &= symbol != END
    found, counts = np.unique(codes, return_counts=True)
    all_found, all_counts = [], []
    for _ in range(depth + 1):
        whole = (found & 255) != NONE
        all_found.append(found[whole])
        all_counts.append(counts[whole])
        found >>= 8
        starts = np.flatnonzero(np.diff(found, prepend=-1))
        found, counts = found[starts], np.add.reduceat(counts, starts) if len(starts) else counts
    return np.concatenate(all_found), np.concatenate(all_counts)


def count_runs(docs: DataFrame, depth: int) -> DataFrame:
    """(code, n): the runs that ``symbol_runs`` finds in the texts of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (symbols((t.as_py() or b"").lower().split()) for t in batch.column(0))
            for some in together(texts):
                codes, counts = symbol_runs(np.frombuffer(b"".join(some), np.uint8), depth)
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts.astype(np.int64))], ["code", "n"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


# ------------------------------------------------------------------ the tree


@dataclass(frozen=True)
class SuffixModel:
    """``symbol`` maps bytes to columns; for state s and column x,
    ``log_p[s, x]`` is the log10 probability of x and ``following[s, x]`` the
    next state.  ``depth`` symbols determine a state."""

    symbol: np.ndarray
    log_p: np.ndarray
    following: np.ndarray
    depth: int

    def score(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """log10 probability of each text in ``text``; ``ends`` are the places
        behind their last symbols."""
        n = len(text)
        if not n:
            return np.zeros(len(ends))
        # The text is cut into lanes that take their steps together.  A lane first
        # reads the symbols before it, which give its state.
        lanes = max(1, min(8192, n // 256))
        steps = -(-n // lanes)
        padded = np.full(self.depth + lanes * steps, END, np.uint8)
        padded[self.depth : self.depth + n] = text
        columns = self.symbol[padded]
        at = np.arange(lanes) * steps
        width = self.log_p.shape[1]
        log_p, following = self.log_p.ravel(), self.following.ravel()
        state, found = np.zeros(lanes, np.int64), np.empty((steps, lanes), np.float32)
        for step in range(-self.depth, steps):
            place = state * width + columns[at + (self.depth + step)]
            if step >= 0:
                log_p.take(place, out=found[step])
            state = following.take(place)
        each = found.T.ravel()[:n]
        return np.add.reduceat(each, np.concatenate([[0], ends[:-1]]), dtype=np.float64)


def grow_tree(codes: np.ndarray, counts: np.ndarray, depth: int) -> SuffixModel:
    """The model of the runs counted; ``codes`` holds with every run all shorter
    ones inside it."""
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order].astype(np.float64)
    edges = [0, *np.searchsorted(codes, [1 << 8 * k for k in range(1, depth + 2)])]
    levels = [(codes[a:b], counts[a:b]) for a, b in zip(edges, edges[1:])]
    known = levels[0][0]
    symbol = np.full(256, len(known), np.uint8)  # one column for all rare symbols
    symbol[known] = np.arange(len(known))
    width, n_rare = len(known) + 1, 256 - len(known)

    # Distributions: each row keeps the counts at hand and deals the rest, and a
    # half for each symbol seen, to the other symbols as its parent has them.
    total = levels[0][1].sum()
    contexts, parents = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    even = np.append(np.ones(len(known)), n_rare) / 256
    rows = [((np.append(levels[0][1], 0) + even) / (total + 1))[None, :].astype(np.float32)]
    useful = [np.ones(1, bool)]
    for k in range(1, depth + 1):
        runs, n = levels[k]
        own, row_of = np.unique(runs & ((1 << 8 * k) - 1), return_inverse=True)
        parent = np.searchsorted(contexts[k - 1], own >> 8)
        table = np.zeros((len(own), width), np.float32)
        table[row_of, symbol[runs >> 8 * k]] = n
        seen = levels[k - 1][1][np.searchsorted(levels[k - 1][0], own)]
        kinds = np.maximum((table > 0).sum(1), 1)
        rest = np.maximum(seen - table.sum(1), 0) + kinds / 2
        shorter = rows[k - 1][parent]
        others = np.where(table > 0, np.float32(0), shorter)
        others *= (rest / others.sum(1)).astype(np.float32)[:, None]
        table += others
        table /= table.sum(1, keepdims=True)
        # Twice the gain in likelihood against what as many free numbers gain by chance.
        np.divide(table, shorter, out=shorter)
        gain = seen * np.einsum("ij,ij->i", table, np.log(shorter, out=shorter))
        useful.append(gain > kinds / 2 * np.log(seen + 1))
        contexts.append(own)
        parents.append(parent)
        rows.append(table)

    # A state's shorter endings and its beginnings are states too.
    for k in range(depth, 0, -1):
        stay = np.flatnonzero(useful[k])
        useful[k - 1][parents[k][stay]] = True
        useful[k - 1][np.searchsorted(contexts[k - 1], contexts[k][stay] & ((1 << 8 * (k - 1)) - 1))] = True

    number, first = [], 0
    for stay in useful:
        number.append(np.where(stay, first + np.cumsum(stay) - 1, -1))
        first += int(stay.sum())
    log_p, following = np.empty((first, width), np.float32), np.zeros((first, width), np.int32)
    share = np.append(np.ones(len(known)), n_rare)
    for k, stay in enumerate(useful):
        own = number[k][stay]
        log_p[own] = np.log10(rows[k][stay] / share)
        if k:
            following[own] = following[number[k - 1][parents[k][stay]]]
        if k < depth:
            longer = contexts[k + 1][useful[k + 1]]
            before = np.searchsorted(contexts[k], longer & ((1 << 8 * k) - 1))
            following[number[k][before], symbol[longer >> 8 * k]] = number[k + 1][useful[k + 1]]
    return SuffixModel(symbol, log_p, following, depth)


def learn(docs: DataFrame, depth: int = 5, least_share: float = 1e-6) -> SuffixModel:
    """The model of all texts of ``docs``, with contexts of up to ``depth`` (at
    most 6) symbols.  Only runs that make up ``least_share`` of all places reach
    the driver: at most 1 / least_share of each length."""
    runs = stored(count_runs(docs, depth), "runs")
    places = runs.filter("code < 256").agg(F.sum("n")).first()[0] or 0
    frequent = runs.filter(F.col("n") >= least_share * places).toPandas()
    codes, counts = frequent["code"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)
    if END not in codes:  # nothing to learn from, or only texts far too long
        codes, counts = np.append(codes, END), np.append(counts, 1)
    return grow_tree(codes, counts, depth)


# ------------------------------------------------------------------ scoring


def byte_planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all first bytes in front, then all second ones and so
    on: mostly small numbers then take little more than half the room."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def scored_blocks(docs: DataFrame, may_learn: Column, model: SuffixModel, block_words: int) -> DataFrame:
    """Documents in blocks of about ``block_words`` tokens (a longer document is
    a block of its own).

    Per block: its distinct tokens as 64-bit hashes and how often each occurs in
    documents to learn from; and per document its doc_id, whether it is held
    out, its score and its tokens as places in that list (32-bit numbers).
    """
    fields = "block bigint, tokens array<bigint>, n array<bigint>, doc_id array<bigint>, held_out array<boolean>, score array<double>, n_tokens array<bigint>, places binary"

    def block(rows: list, score: np.ndarray, numbers: dict, name: int) -> pa.RecordBatch:
        places = np.concatenate([r[2] for r in rows])
        n_tokens = np.array([len(r[2]) for r in rows])
        learned = np.bincount(places[np.repeat([not r[1] for r in rows], n_tokens)], minlength=len(numbers))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers)).view(np.int64)
        columns = [name, hashes, learned, [r[0] for r in rows], [r[1] for r in rows], score, n_tokens, byte_planes(places)]
        return pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], [f.split()[0] for f in fields.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, scores, size = [], [], 0
        numbers: dict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__

        def tokenized(batch: pa.RecordBatch) -> Iterator[bytes]:
            """The symbols of each text; its tokens go to ``rows``."""
            for row, doc_id, learns, text in zip(*batch.columns):
                words = (text.as_py() or b"").lower().split()
                tokens = [*words, b"\n"]
                rows.append((doc_id.as_py(), not learns.as_py(), np.fromiter(map(numbers.__getitem__, tokens), np.uint32, len(tokens)), row.as_py()))
                yield symbols(words)

        for batch in batches:
            for some in together(tokenized(batch)):
                scores.append(model.score(np.frombuffer(b"".join(some), np.uint8), np.cumsum([len(t) for t in some])))
                size += sum(len(r[2]) for r in rows[-len(some) :])
                if size >= block_words:
                    yield block(rows, np.concatenate(scores), numbers, rows[0][3])
                    rows.clear()
                    scores, size = [], 0
                    numbers.clear()
        if rows:
            yield block(rows, np.concatenate(scores), numbers, rows[0][3])

    named = docs.select(F.monotonically_increasing_id(), "doc_id", F.coalesce(may_learn, F.lit(False)), F.col("text").cast("binary"))
    return named.mapInArrow(run, fields)


def score_texts(docs: DataFrame, may_learn: Column, depth: int = 5, least_share: float = 1e-6, block_words: int = 1_000_000) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by a model learned from the rows
    where ``may_learn`` holds.

    Returns one row per input row: doc_id, held_out (not learned from),
    n_tokens (words without ASCII white space, A-Z lower-cased, and one end),
    n_known (those that occur in the texts learned from), train_tokens (all
    tokens there), base_score (log10 probability by word frequencies, a half
    added to each) and score (log10 probability by the suffix tree).  A null text
    is empty: its end alone is scored.  Repeated rows are scored each for
    itself; with nothing to learn from, all symbols are alike.
    """
    model = learn(docs.filter(may_learn), depth, least_share)
    blocks = stored(scored_blocks(docs, may_learn, model, block_words), "blocks")
    asked = blocks.select("block", F.posexplode(F.arrays_zip("tokens", "n"))).select("block", "pos", "col.tokens", "col.n")
    # A group holds one row for each block with that token, however often it occurs.
    same = Window.partitionBy("tokens")
    first = F.min("block").over(same) == F.col("block")
    counted = asked.select("block", "pos", "n", F.sum("n").over(same).alias("total"), first.alias("first"))
    answers = stored(counted.filter("total > 0"), "answers")
    n_all, n_distinct = answers.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if("first")).first()
    answers = answers.select("block", "pos", "total").toDF("asking", "pos", "total")

    def base(block: pa.Table, found: pa.Table) -> pa.Table:
        row = {name: block.column(name)[0] for name in block.column_names}
        n_tokens = row["n_tokens"].values.to_numpy()
        places = from_planes(row["places"].as_buffer())
        count = np.zeros(int(places.max()) + 1)
        count[found.column("pos").to_numpy()] = found.column("total").to_numpy()
        starts = np.cumsum(n_tokens) - n_tokens
        each = np.log10((count + 0.5) / (n_all + 0.5 * (n_distinct + 1)))
        columns = {
            "doc_id": row["doc_id"].values,
            "held_out": row["held_out"].values,
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat((count > 0)[places], starts, dtype=np.int64),
            "train_tokens": np.full(len(n_tokens), n_all),
            "base_score": np.add.reduceat(each[places], starts),
            "score": row["score"].values,
        }
        return pa.table(columns)

    texts = blocks.drop("tokens", "n").groupBy("block")
    return texts.cogroup(answers.groupBy("asking")).applyInArrow(base, LOG_SCHEMA)
