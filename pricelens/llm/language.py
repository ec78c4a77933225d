"""Language identification by a convolutional network over bytes.

A text is cut into windows of equal length.  Filters two, three and four bytes
wide slide over a window, each filter keeps its strongest response, and a
softmax layer turns these into the languages' probabilities; a text's
prediction is the mean over all its windows.  The network is trained in numpy.

All 256 byte values are told apart, but for the case of ASCII letters, digits and
punctuation, so alphabets whose letters differ in a character's first byte alone
stay different.  The response to a pair of bytes is looked up in a table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 512
WIDTHS = (2, 3, 4)
FILTERS = 12
UNKNOWN = "und"


def _folded() -> np.ndarray:
    """What the network sees of each byte: small letters for capital ones, one digit
    for all, a space for other ASCII characters, and every byte of other alphabets as
    it is.  0 is left to fill up the last window."""
    table = np.arange(256, dtype=np.uint8)
    for b in range(128):
        c = chr(b)
        table[b] = ord(c.lower()) if c.isalpha() else ord("0") if c.isdigit() else ord(" ")
    return table


FOLDED = _folded()


def windows(text: str) -> np.ndarray:
    """Folded bytes of the whole text, ``WINDOW`` to a row; at least one row."""
    data = FOLDED[np.frombuffer(text.encode(), np.uint8)]
    rows = np.zeros((max(1, -(-len(data) // WINDOW)), WINDOW), np.uint8)
    rows.ravel()[: len(data)] = data
    return rows


@dataclass
class ByteNetwork:
    languages: list[str]
    filters: list[np.ndarray]  # per width: (width, 256, FILTERS)
    dense: np.ndarray  # (widths * FILTERS, languages)
    bias: np.ndarray

    @cached_property
    def pairs(self) -> list[tuple[np.ndarray, ...]]:
        """Per width, the response to every two bytes at its start and, for four bytes, at its end."""
        both = lambda a, b: (a[:, None] + b[None]).reshape(-1, FILTERS)
        return [tuple(both(f[i], f[i + 1]) for i in range(0, len(f) - 1, 2)) for f in self.filters]

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each window."""
        pair = rows[:, :-1].astype(np.int32) * 256 + rows[:, 1:]
        found = []
        for width, f, tables in zip(WIDTHS, self.filters, self.pairs):
            response = tables[0][pair[:, : WINDOW - width + 1]]
            if width == 3:
                response += f[2][rows[:, 2:]]
            elif width == 4:
                response += tables[1][pair[:, 2:]]
            found.append(response.max(1))
        return np.maximum(np.concatenate(found, 1), 0)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        if not len(rows):
            return np.zeros((0, len(self.languages)))
        pooled = np.concatenate([self.pooled(rows[i : i + 64]) for i in range(0, len(rows), 64)])
        return softmax(pooled @ self.dense + self.bias)

    def predict(self, text: Column) -> Column:
        """Struct of lang_pred and score; 'und' with score 0 where the text is
        null or has no letter."""
        network = self

        @F.pandas_udf("lang_pred string, score double")
        def language(text: pd.Series) -> pd.DataFrame:
            out = []
            for t in text:
                if not t or not network.languages or not any(map(str.isalpha, t)):
                    out.append((UNKNOWN, 0.0))
                    continue
                mean = network.probabilities(windows(t)).mean(0)
                out.append((network.languages[int(mean.argmax())], float(mean.max())))
            return pd.DataFrame(out, columns=["lang_pred", "score"])

        return language(text)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(texts: list[str], languages: list[str], steps: int = 500, batch: int = 64, seed: int = 7) -> ByteNetwork:
    """Train on texts and their languages, every language drawn equally often."""
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    filters = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    dense = random.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(names))).astype(np.float32)
    network = ByteNetwork(names, filters, dense, np.zeros(len(names), np.float32))
    if len(names) < 2:
        return network
    by_language = [np.concatenate([windows(t) for t, lang in zip(texts, languages) if lang == name]) for name in names]
    weights = [*filters, dense, network.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        label = random.integers(0, len(names), batch)
        rows = np.stack([by_language[y][random.integers(len(by_language[y]))] for y in label])
        # A random stretch of each window, so that short texts are learned too.
        length = random.integers(24, WINDOW + 1, batch)
        rows = np.where(np.arange(WINDOW) < length[:, None], rows, 0)
        slopes, pooled, at = [np.zeros_like(w) for w in weights], [], []
        for width, f in zip(WIDTHS, filters):
            response = sum(f[j][rows[:, j : WINDOW - width + 1 + j]] for j in range(width))
            at.append(response.argmax(1))
            pooled.append(response.max(1))
        strongest = np.concatenate(pooled, 1)
        active = np.maximum(strongest, 0)
        error = softmax(active @ dense + network.bias)
        error[np.arange(batch), label] -= 1
        error /= batch
        slopes[-2], slopes[-1] = active.T @ error, error.sum(0)
        back = (error @ dense.T) * (strongest > 0)
        for i, width in enumerate(WIDTHS):
            for j in range(width):  # only the strongest place of each filter learns
                byte = np.take_along_axis(rows, at[i] + j, 1)
                np.add.at(slopes[i][j], (byte, np.arange(FILTERS)), back[:, i * FILTERS : (i + 1) * FILTERS])
        for w, s, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (s - m)
            v += 0.01 * (s**2 - v)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network


def learn(docs: DataFrame, may_learn: Column, per_language: int = 400, most_texts: int = 20_000) -> ByteNetwork:
    """Fit on texts of every value of ``lang``, out of the rows of ``docs`` (doc_id,
    text, lang) where ``may_learn`` holds and the text has a letter: at most
    ``per_language`` of each, and fewer where there are so many languages that this
    would be more than ``most_texts``, but at least one."""
    known = docs.filter(may_learn & F.col("lang").isNotNull() & F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return fit([], [])
    per_language = min(per_language, max(1, most_texts // len(sizes)))
    # One pass draws about three times as many texts as needed of every language,
    # by hashed id, and some more so that none is left without; those with the
    # smallest hashes are used.
    shares = [(row.lang, min(1.0, (3 * per_language + 30) / row["count"])) for row in sizes]
    shares = F.broadcast(docs.sparkSession.createDataFrame(shares, "lang string, share double"))
    place = F.xxhash64("doc_id")
    drawn = known.join(shares, "lang").filter(F.pmod(place, F.lit(2**31)) < F.col("share") * 2**31).select("lang", "text", place.alias("place"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", F.xxhash64("text")))
    # At most most_texts, or one for each language.
    texts = drawn.withColumn("rank", rank).filter(F.col("rank") <= per_language).orderBy("lang", "rank").select("lang", "text").toPandas()
    return fit(texts.text.tolist(), texts.lang.tolist())
