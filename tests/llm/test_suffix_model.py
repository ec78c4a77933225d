"""The suffix-tree model against a walk over its own contexts, and its gain on
text it has not seen."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import suffix_model as lm
from pricelens.llm.sampling import id_remainder

DOCS = "doc_id bigint, text string, block string, score int"  # the last two clash with names used inside


def made_up_rows(n: int = 300) -> list[tuple]:
    """Texts of made-up words from a few syllables."""
    random = Random(3)
    word = lambda: "".join(random.choice(["ka", "to", "Mi", "ré", "ns"]) for _ in range(random.randint(1, 4)))
    rows = [(i, " ".join(word() for _ in range(random.randint(0, 40))), "b", 0) for i in range(n)]
    return rows + rows[:5] + [(None, None, "b", 0), (n, "", "b", 0), (n + 1, " \t\x00 \n日本", "b", 0), (n + 2, "kato mi " * 20_000, "b", 0)]


def runs_of(texts: list[bytes], depth: int) -> Counter:
    """Every run of up to depth + 1 symbols; only its oldest may be an end."""
    runs = Counter()
    for text in texts:
        text = b"\n" + text
        runs.update(text[i - k : i + 1] for i in range(1, len(text)) for k in range(min(depth, i) + 1))
    return runs


def test_runs_are_counted_within_texts():
    texts = [lm.symbols(t.encode().split()) for t in ("abc ab", "", "abcabcabc", "é")]
    codes, counts = lm.symbol_runs(np.frombuffer(b"".join(texts), np.uint8), 3)
    found = {int(c).to_bytes(4, "little").rstrip(b"\0"): int(n) for c, n in zip(codes, counts)}
    assert found == runs_of(texts, 3)


def test_model_is_a_distribution_and_uses_the_longest_context():
    texts = [lm.symbols((t or "").lower().encode().split()) for _, t, *_ in made_up_rows(80)[:80]]
    depth = 3
    codes, counts = lm.symbol_runs(np.frombuffer(b"".join(texts), np.uint8), depth)
    often = counts >= 3
    model = lm.grow_tree(codes[often], counts[often], depth)
    rare = 256 - (model.log_p.shape[1] - 1)
    p = 10.0 ** model.log_p
    assert np.allclose(p[:, :-1].sum(1) + rare * p[:, -1], 1, atol=1e-4)
    assert len(p) > 20
    # All texts in lanes give what each gives alone, also when one has rare symbols.
    texts = [*texts, b"\n", "x日y\n".encode(), texts[0] * 300]
    whole = model.score(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]))
    for text, score in zip(texts, whole):
        state, total = model.following[0, model.symbol[lm.END]], 0.0
        for symbol in text:
            total += float(model.log_p[state, model.symbol[symbol]])
            state = model.following[state, model.symbol[symbol]]
        assert score == pytest.approx(total, rel=1e-4)


def test_scores(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    found = lm.score_texts(docs, id_remainder(5) != 1, block_words=500).collect()
    learns = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 5 != 1
    tokens = lambda t: [*(t or "").encode().lower().split(), b"\n"]
    seen = Counter(w for i, t, *_ in rows if learns(i) for w in tokens(t))
    n, v = seen.total(), len(seen)

    def expected(doc_id, text):
        words = tokens(text)
        score = sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        return str(doc_id), not learns(doc_id), len(words), sum(w in seen for w in words), n, round(score, 3)

    got = sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in found)
    assert got == sorted(expected(i, t) for i, t, *_ in rows)
    assert all(r.score < 0 for r in found)
    unseen = [r for r in found if r.held_out]
    # Syllables tell more about new words than whole words do.
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame(made_up_rows(5), DOCS)
    assert lm.score_texts(docs.limit(0), id_remainder(5) != 1).count() == 0
    found = lm.score_texts(docs, F.lit(False)).collect()
    assert len(found) == docs.count() and all(r.held_out and r.n_known == 0 and math.isfinite(r.score) for r in found)
