"""Quality rules: how well a text compresses, and plain counts.

Natural prose shrinks to a fairly fixed share of its size, which falls as the
text gets longer.  Text below that band repeats itself; text above it is noise,
such as encoded data.  The whole document is held against the band for its
length, and so is each fixed chunk, which finds documents that are good only in
part.  For this, letters of every alphabet count as one byte, as the two or three
that UTF-8 gives to some would shrink to next to nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """Compressed size over size, for texts of at least ``n_bytes``."""

    n_bytes: int
    lowest: float
    highest: float


#: Below the first entry nothing can be told from compression.
BANDS = (Band(200, 0.42, 0.95), Band(512, 0.38, 0.80), Band(1024, 0.34, 0.72), Band(2048, 0.32, 0.68), Band(8192, 0.28, 0.66))
CHUNK = 4096
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
#: Characters of alphabets beyond ASCII.  Those after them (Chinese, Japanese,
#: Korean) say more each, and their UTF-8 bytes shrink about as Latin letters do.
ALPHABETIC = re.compile("[\x80-\u2e7f]")

SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " ratio double, bad_chunks double, base_failed boolean, kept boolean"
)


def in_band(n_bytes: int, ratio: float) -> bool:
    band = next((b for b in reversed(BANDS) if n_bytes >= b.n_bytes), None)
    return band is None or band.lowest <= ratio <= band.highest


def letter_bytes(text: str) -> bytes:
    """UTF-8, but with one byte for each of the 128 most frequent characters of
    alphabets beyond ASCII."""
    # The codes from DC80 on are written as the bytes from 80 on.
    for i, (c, _) in enumerate(Counter(ALPHABETIC.findall(text)).most_common(128)):
        text = text.replace(c, chr(0xDC80 + i))
    return text.encode("utf-8", "surrogateescape")


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that stand in a run of ``width`` words found twice or more."""
    n = len(words)
    if n <= width:
        return 0
    numbers: dict[bytes, int] = {}
    each = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    if len(numbers) == n:
        return 0
    runs = each[: n - width + 1]
    for i in range(1, width):
        # Numbered anew after each word, so that no product can overflow.
        runs = runs * len(numbers) + each[i : n - width + 1 + i]
        if i < width - 1 and len(numbers) >= 2**20:
            runs = np.unique(runs, return_inverse=True)[1]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    covered = np.zeros(n, bool)
    for found in (order[1:][same], order[:-1][same]):
        for i in range(width):
            covered[found + i] = True
    return int(covered.sum())


def measure(text: str, compressor: zstandard.ZstdCompressor, most_bad_chunks: float) -> tuple:
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeats = repeated_words(words)
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    ratio = lambda part: len(compressor.compress(part)) / len(part)
    whole = ratio(data) if data else None
    letters = data if text.isascii() else letter_bytes(text)
    # A short rest belongs to the chunk before it.
    edges = [*range(0, max(len(letters) - CHUNK // 2, 1), CHUNK), len(letters)]
    chunks = [letters[a:b] for a, b in zip(edges, edges[1:])] if len(letters) > CHUNK * 3 // 2 else []
    bad = sum(not in_band(len(c), ratio(c)) for c in chunks) / len(chunks) if chunks else 0.0
    good = whole is None or in_band(len(letters), whole if letters is data else ratio(letters)) and bad <= most_bad_chunks
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeats,
        whole,
        bad,
        failed,
        good and not failed,
    )


def quality(docs: DataFrame, most_bad_chunks: float = 0.5) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text).

    n_words; word_chars; n_symbols (of ``SYMBOLS``); n_dup_lines (lines with a
    word that equal an earlier one); n_repeat_words (in three-word runs found
    twice or more); ratio (compressed size over size, null when empty); bad_chunks
    (share of chunks outside their band); base_failed (under 50 words, or more
    than half of them repeated); kept (none of the rules rejects the text).  A null
    text is empty, and an empty one fails for its length.
    """

    @F.pandas_udf(SCHEMA)
    def rules(text: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=3)
        rows = [measure(t or "", compressor, most_bad_chunks) for t in text]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(",")])

    return docs.select("doc_id", rules("text").alias("r")).select("doc_id", "r.*")
