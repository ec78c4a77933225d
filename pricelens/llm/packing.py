"""Best-fit packing of tokenized documents into fixed-length sequences.

Each task tokenizes its documents and packs them on the way, without a
shuffle: a fixed number of sequences is open at a time, a bitset tells which
amounts of free space occur among them, and a piece goes where the least
space is left over.  When all are taken and none has room, the fullest one
closes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, tokens binary, sequence_id bigint, offset bigint"
#: A space that follows white space does not begin a token of its own.
_RUN_BEFORE_SPACE = re.compile(r"\s ")
_TOKEN_GROUP = re.compile(r"(?<=\S)(?= )")
#: Characters of the texts that are cut into words together.
_TOGETHER = 1_000_000


class OpenSequences:
    """The open sequences of one task, by free space."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self.free_spaces = 0  # bit n: some open sequence has n places left
        self.by_space: dict[int, list[int]] = {}
        self.n_open = self.n_made = 0

    def _take(self, space: int) -> int:
        numbers = self.by_space[space]
        number = numbers.pop()
        if not numbers:
            self.free_spaces ^= 1 << space
        self.n_open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The number of the sequence that takes a piece, and its offset there."""
        fitting = self.free_spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.n_open == self.limit:
                self._take((self.free_spaces & -self.free_spaces).bit_length() - 1)
            space, number = self.size, self.n_made
            self.n_made += 1
        if space > length:
            self.by_space.setdefault(space - length, []).append(number)
            self.free_spaces |= 1 << (space - length)
            self.n_open += 1
        return number, self.size - space


class WordTokenizer:
    """Ids of whole texts from a byte-level BPE file, as little-endian unsigned
    32-bit numbers.

    This kind of tokenizer never joins a word to the space after it, so a text
    can be cut before each such space and the ids of words seen before reused.
    The new words of many texts are encoded as one text, whose ids are cut again
    where a token begins with a space.

    A text that names a special token gets its id there, as from the plain
    tokenizer, or with ``special_as_text`` the ids of ordinary text.
    """

    def __init__(self, path: str, special_as_text: bool = False, remembered: int = 600_000):
        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = special_as_text
        special = [] if special_as_text else [re.escape(t.content) for t in self.model.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or "(?!)")
        vocabulary = self.model.get_vocab()
        self.begins_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins_word[[number for token, number in vocabulary.items() if token[0] == "\u0120"]] = True  # stands for a space
        self.remembered = remembered
        self.known: dict[str, bytes] = {"": b""}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``, which are new."""
        plain = [w for w in words if w[0] == " " and (w[1:].isalpha() or len(w.split()) == 1 and not w[-1].isspace() and w[1:2].strip())]
        if plain:
            [ids] = self._whole(["".join(plain)])
            starts = (4 * np.flatnonzero(self.begins_word[np.frombuffer(ids, "<u4")])).tolist()
            self.known.update((w, ids[a:b]) for w, a, b in zip(plain, starts, [*starts[1:], len(ids)], strict=True))
        others = [w for w in words if w not in self.known]
        self.known.update(zip(others, self._whole(others)))

    def _words(self, text: str) -> list[str]:
        if _RUN_BEFORE_SPACE.search(text) or "\0" in text:
            return _TOKEN_GROUP.split(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        at = 0
        while at < len(texts):
            start, size = at, 0
            while at < len(texts) and (at == start or size + len(texts[at]) <= _TOGETHER):
                size += len(texts[at])
                at += 1
            cut = [None if self.special.search(t) else self._words(t) for t in texts[start:at]]
            if len(self.known) > self.remembered:
                self.known = {"": b""}
            self._learn([w for w in set().union(*filter(None, cut)) if w and w not in self.known])
            for text, words in zip(texts[start:at], cut):
                yield self._whole([text])[0] if words is None else b"".join(map(self.known.__getitem__, words))


@cache
def word_tokenizer(path: str, special_as_text: bool = False) -> WordTokenizer:
    """One for each Python worker, which keeps its words from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordTokenizer(path, special_as_text)


def cuts(n_tokens: int, size: int) -> list[int]:
    """Where the pieces of a document start and end; all but the first have
    ``size`` tokens."""
    return [0, *range(n_tokens % size or size, n_tokens + 1, size)]


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2, open_sequences: int = 4096,
         special_as_text: bool = False) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) placed in sequences of at most
    ``size`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can
    read.  A document is its ids followed by ``end_id``; only documents longer
    than a sequence are cut.  Returns per piece: doc_id, piece (from 0), start
    (tokens of the document before it), length, tokens (little-endian unsigned
    32-bit ids), sequence_id and offset (its place in the sequence, without
    gaps).  ``special_as_text`` is for texts that must not hold special tokens even
    if they spell one.  A null or empty text is a piece with ``end_id`` alone; rows with
    the same doc_id are packed as separate documents.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
         ("tokens", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer, special_as_text)
        sequences = OpenSequences(size, open_sequences)
        for batch in batches:
            base = batch.column(2)[0].as_py() if batch.num_rows else 0
            base = base >> 33 << 33  # the task's own range of numbers
            pieces = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.encode([t or "" for t in batch.column(1).to_pylist()])):
                ids += end
                edges = cuts(len(ids) // 4, size)
                pieces += [(doc_id, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            # Of the pieces at hand, long ones first: short ones then fill the gaps.
            pieces.sort(key=lambda p: -p[3])
            for at in range(0, len(pieces), 1024):
                rows = [(*p, base + number, offset) for p in pieces[at : at + 1024] for number, offset in [sequences.place(p[3])]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.selectExpr("doc_id", "text", "monotonically_increasing_id() AS row").mapInArrow(run, PIECES_SCHEMA)
