"""Documents cut into chunks at random places give the rows of a single pass."""

from __future__ import annotations

import gzip
import json
import random

import pytest
from pyspark.sql import functions as F

from pricelens.operators import landing
from pricelens.plans.staging import stage_documents
from pricelens.sources.large_documents import split_large_documents, unpack_documents
from pricelens.sources.splitter import amounts_are_numbers, split_documents

ARRAYS = ["in_network", "provider_references"]
REQUIRED = {"in_network": ["name", "billing_code"]}


def made_up_value(rng: random.Random, depth: int = 0):
    """A random JSON value, made up for the test, with much that looks like structure."""
    texts = ['a,b', '"', '\\', '\\\\"', '[{"', ']}', 'é日', '\n', '', 'x' * 40]
    kind = rng.randrange(6 if depth < 4 else 3)
    if kind == 0:
        return "".join(rng.choice(texts) for _ in range(rng.randrange(4)))
    if kind < 3:
        return rng.choice([None, True, 1, -2.5e3, 12345678901234567890])
    if kind < 5:
        return {rng.choice(texts): made_up_value(rng, depth + 1) for _ in range(rng.randrange(4))}
    return [made_up_value(rng, depth + 1) for _ in range(rng.randrange(4))]


def made_up_document(rng: random.Random) -> str:
    members = [(key, [made_up_value(rng) for _ in range(rng.choice([0, 1, 30]))]) for key in ARRAYS]
    members += [(rng.choice(["version", 'od"d', "notes", "in_network"]), made_up_value(rng)) for _ in range(3)]
    rng.shuffle(members)
    pad = lambda: rng.choice(["", "", " ", "\n\t"])
    text = ",".join(pad() + json.dumps(k, ensure_ascii=rng.random() < 0.5) + pad() + ":" + pad() + json.dumps(v, indent=rng.choice([None, 1])) for k, v in members)
    return "{" + text + "}" + pad()


def broken(rng: random.Random, text: str) -> bytes:
    """The document, whole or with a fault put in for the test."""
    at = rng.randrange(len(text))
    data = gzip.compress(rng.choice([text] * 4 + [text[:at] + rng.choice('",]}[{x') + text[at:], text[:at], text + "{}"]).encode())
    return rng.choice([data] * 8 + [data[:-5], b"", b"<html>", gzip.compress(b""), gzip.compress(b"\xff" + text.encode())])


def as_rows(df, only_ok: bool = True) -> list[tuple]:
    rows = [tuple(r) for r in df.collect()]
    ok = {r[0] for r in rows if r[4] == "ok"}
    # Of rejected files only the verdict counts; how far they were read may differ.
    return sorted(((p, s, n, json.dumps(json.loads(e)), t, w) for p, s, n, e, t, w in rows if p in ok or s == "_status"), key=str)


@pytest.mark.parametrize("chunk_bytes", [7, 64, 1500])
def test_random_documents(spark, chunk_bytes):
    rng = random.Random(chunk_bytes)
    files = [(f"f{i}", broken(rng, made_up_document(rng))) for i in range(60)]
    df = spark.createDataFrame(files, "path string, content binary")
    check = lambda section, value: value != 'é日' or section != "in_network"
    cut = split_large_documents(df, ARRAYS, check, REQUIRED, chunk_bytes=chunk_bytes)
    whole = split_documents(df, ARRAYS, check, required=REQUIRED)
    found = as_rows(cut)
    assert found == as_rows(whole)
    assert sum(r[4] == "ok" for r in found) > 15 and sum(r[4] == "quarantined" for r in found) > 5


def test_one_file_is_read_by_many_tasks(spark):
    rng = random.Random(5)
    document = json.dumps({"in_network": [{"name": str(i), "billing_code": rng.randbytes(900).hex()} for i in range(30_000)]}).encode()
    df = spark.createDataFrame([("big", gzip.compress(document, 1))], "path string, content binary")
    rows = split_large_documents(df, ARRAYS, chunk_bytes=1 << 20).filter("section = 'in_network'")
    per_task = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 30_000
    assert len(per_task) > 2 and max(per_task) < 20_000


def test_landed_files(spark, small):
    landed = spark.read.parquet(f"{small}/landed_files.parquet")
    for kind, arrays, check in (
        (landing.KIND_IN_NETWORK, ARRAYS, None),
        (landing.KIND_ALLOWED, ["out_of_network"], amounts_are_numbers),
    ):
        files = landing.files_of_kind(landed, kind)
        one, many = (stage_documents(spark, files, arrays, check=check, large_bytes=size)._rows() for size in (1 << 40, 0))
        assert as_rows(one.select("path", "section", "ordinal", "element", "status", "reason")) == as_rows(
            many.select("path", "section", "ordinal", "element", "status", "reason")
        )


def test_chunks_hold_the_text(spark):
    text = b'{"a": "\\\\\\\\\\\\\\\\"}' * 50
    df = spark.createDataFrame([("f", gzip.compress(text))], "path string, content binary")
    chunks = sorted(unpack_documents(df, 9).collect(), key=lambda r: r.chunk)
    assert b"".join(bytes(c.text) for c in chunks) == text and len(chunks) > 40
    assert not any(bytes(c.text).endswith(b"\\") for c in chunks)
