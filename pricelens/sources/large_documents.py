"""Split one huge document in many tasks.

gzip can only be unpacked from its start, but that is the cheap part; parsing
is what takes long.  So one task a file unpacks it into chunks of text, and the
rest is shared:

1. Every chunk works out how it changes the state of the document: whether it
   ends inside a string, which brackets it closes and which it leaves open.  It
   can't know whether it begins inside a string, so it answers for both cases.
2. These answers, a few bytes a chunk, are combined along each file: now every
   chunk's first state is known.
3. Every chunk is cut at its first and last comma between two elements of a
   top-level array.  What lies between is a stretch of whole elements, parsed
   where it is; the ends of neighbouring chunks are joined to stretches of their
   own, however many chunks an element covers.
4. What the stretches found (arrays that open, counts, header values, faults) is
   combined along the file too, and gives every element its section and place.

The rows are those of ``splitter.split_documents``.  A document is well-formed
exactly when all its stretches are, so the checks are the same as well.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.joins import broadcast_if_small
from pricelens.session import new_work_folder
from pricelens.sources import splitter
from pricelens.sources.splitter import (
    SECTION_HEADER,
    SECTION_STATUS,
    SPLIT_SCHEMA,
    GzipText,
    Rejected,
    header_text,
    misses_key,
    parse_stretch,
)

CHUNK_BYTES = 8 << 20
CHUNKS_SCHEMA = "path string, chunk bigint, text binary, reason string"
_STRUCTURE = np.isin(np.arange(256), np.frombuffer(b'"{}[],', np.uint8))
_ESCAPE = re.compile(rb"\\.", re.DOTALL)


# ------------------------------------------------------------------ unpacking


def _unpack(chunks: Iterator[bytes], size: int) -> Iterator[tuple[bytes, str | None]]:
    """Pieces of about ``size`` bytes, then an empty one with the fault found, if
    any.  No piece ends with a backslash, so escapes stay whole."""
    head = next(chunks, b"")
    if head[:2] != b"\x1f\x8b":
        yield b"", "not_gzip" if head else "empty"
        return
    source, held, reason = GzipText(splitter._chain_first(head, chunks)), bytearray(), None
    try:
        while piece := source._raw():
            held += piece
            while len(held) >= size:
                end = size
                while held[end - 1] == 92 and end < len(held):
                    end += 1
                if held[end - 1] == 92:
                    break
                yield bytes(held[:end]), None
                del held[:end]
    except Rejected as bad:
        reason = bad.reason
    if not source.total_out and reason is None:
        reason = "empty"
    yield bytes(held), reason


def unpack_documents(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(path, chunk, text, reason): the unpacked bytes of each file (path and,
    optionally, content), in order.  The last chunk holds the fault, if any."""
    has_content = "content" in files.columns
    schema = pa.schema([("path", pa.string()), ("chunk", pa.int64()), ("text", pa.binary()), ("reason", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, path in enumerate(batch.column(0).to_pylist()):
                source = splitter._byte_chunks(batch.column(1)[i].as_py() or b"") if has_content else splitter._open_path(path)
                for n, (text, reason) in enumerate(_unpack(source, chunk_bytes)):
                    yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((path, n, text, reason), schema)], schema=schema)

    return files.select("path", *(["content"] if has_content else [])).mapInArrow(run, CHUNKS_SCHEMA)


# ------------------------------------------------------------------ state of a chunk


def _structure(text: bytes, in_string: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and bytes of brackets and commas outside strings, and the change of
    depth at each."""
    data = np.frombuffer(_ESCAPE.sub(b"..", text) if b"\\" in text else text, np.uint8)
    places = np.flatnonzero(_STRUCTURE[data])
    kinds = data[places]
    quotes = kinds == 34
    outside = ~quotes & ((np.cumsum(quotes) + in_string) % 2 == 0)
    places, kinds = places[outside], kinds[outside]
    return places, kinds, np.isin(kinds, (91, 123)).astype(np.int64) - np.isin(kinds, (93, 125))


def chunk_effect(text: bytes) -> dict:
    """What a chunk does to the state, for a start outside and inside a string:
    brackets of before that it closes, and those it opens and leaves open."""
    plain = _ESCAPE.sub(b"..", text) if b"\\" in text else text
    effect = {"odd_quotes": plain.count(b'"') % 2 == 1}
    for name, in_string in (("outside", False), ("inside", True)):
        _, kinds, change = _structure(plain, in_string)
        depth = np.cumsum(change)
        lowest_after = np.minimum.accumulate(depth[::-1])[::-1]
        effect[f"{name}_closes"] = max(0, -int(depth.min(initial=0)))
        effect[f"{name}_opens"] = kinds[(change == 1) & (lowest_after >= depth)].tobytes().decode()
    return effect


def first_states(effects: pd.DataFrame) -> pd.DataFrame:
    """Per chunk of one file, in order: whether it begins inside a string, and the
    brackets open there."""
    in_string, brackets, states = False, "", []
    for row in effects.sort_values("chunk").itertuples():
        states.append((row.path, row.chunk, in_string, brackets[:8]))
        closes, opens = (row.inside_closes, row.inside_opens) if in_string else (row.outside_closes, row.outside_opens)
        brackets = brackets[: max(len(brackets) - closes, 0)] + opens
        in_string ^= row.odd_quotes
    return pd.DataFrame(states, columns=["path", "chunk", "in_string", "brackets"])


def element_borders(text: bytes, in_string: bool, brackets: str) -> tuple[int, int] | None:
    """Places of the first and last comma between elements of a top-level array."""
    places, kinds, change = _structure(text, in_string)
    depth = len(brackets) + np.cumsum(change)
    # The bracket that opened depth 2: the last one up to each place.
    opened = np.where((change == 1) & (depth == 2), np.arange(len(kinds)), -1)
    last = np.maximum.accumulate(opened) if len(opened) else opened
    in_array = np.where(last >= 0, kinds[last] == 91, brackets[1:2] == "[") if len(kinds) else np.zeros(0, bool)
    commas = places[(kinds == 44) & (depth == 2) & in_array]
    return (int(commas[0]), int(commas[-1])) if len(commas) else None


# ------------------------------------------------------------------ stretches


class _Text:
    """A text that ``parse_stretch`` can read like an unpacked file."""

    def __init__(self, data: bytes):
        self.data = data

    def read(self) -> str:
        data, self.data = self.data, b""
        try:
            return data.decode("utf-8")
        except UnicodeDecodeError:
            raise Rejected("bad_json") from None


def read_stretch(text: bytes, begins: bool, ends: bool, arrays: Sequence[str], check, required) -> tuple[list[tuple], dict]:
    """Elements (number of their array in the stretch, text) and a summary of a
    stretch.  Array 0 is the one it begins in, whose key isn't known here: it is
    checked as each of ``arrays``."""
    elements: list[tuple] = []
    found = [{"key": None, "n": 0, "missing": dict.fromkeys(arrays, 0), "wrong": []}]
    header: dict[str, str] = {}

    def opened(key: str) -> bool:
        if key in arrays:
            found.append({"key": key, "n": 0, "missing": {key: 0}, "wrong": []})
        return key in arrays

    try:
        for key, is_element, value, element in parse_stretch(_Text(text), opened, begins, ends):
            if not is_element:
                if key not in arrays:
                    header[key] = element
                continue
            array = found[-1]
            elements.append((len(found) - 1, array["n"], element))
            array["n"] += 1
            for section in array["missing"]:
                array["missing"][section] += misses_key(value, required.get(section))
                if check is not None and section not in array["wrong"] and not check(section, value):
                    array["wrong"].append(section)
    except Rejected:
        return [], {"malformed": True}
    return elements, {"arrays": found, "header": header}


def file_summary(summaries: list[dict], arrays: Sequence[str], required: Mapping[str, Sequence[str]]) -> tuple[list[tuple], dict, dict, bool]:
    """Combine the summaries of a file's stretches, in order: (stretch, array,
    section, place of its first element) for every array found, the counts, the
    header, and whether an element has a wrong type."""
    counts = {a: 0 for a in arrays} | {f"{r}_missing_keys": 0 for r in required}
    places, header, section, wrong = [], {}, None, False
    for stretch, summary in enumerate(summaries):
        header |= summary["header"]
        for number, array in enumerate(summary["arrays"]):
            section = array["key"] or section
            if not array["n"]:
                continue
            places.append((stretch, number, section, counts[section]))
            counts[section] += array["n"]
            wrong |= section in array["wrong"]
            if section in required:
                counts[f"{section}_missing_keys"] += array["missing"][section]
    return places, counts, header, wrong


# ------------------------------------------------------------------ the job


def _in_work_folder(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back.  Its rows are large, so row groups are
    kept small: every task that reads them gets its own."""
    path = new_work_folder(df.sparkSession, name)
    df.write.option("parquet.block.size", 16 << 20).option("parquet.page.size.row.check.min", 1).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_large_documents(
    files: DataFrame,
    arrays: Sequence[str],
    check: Callable[[str, object], bool] | None = None,
    required: Mapping[str, Sequence[str]] | None = None,
    emit: Sequence[str] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Rows of ``splitter.split_documents``, with the work on each file shared by
    many tasks.

    Files that are broken, or whose header holds an array longer than a chunk,
    are read again by one task each, which names the fault.
    """
    for module in (splitter, sys.modules[__name__]):
        splitter.ship_by_value(module)
    arrays, required = tuple(arrays), {k: tuple(v) for k, v in (required or {}).items()}
    wanted = set(arrays if emit is None else emit)
    chunks = _in_work_folder(unpack_documents(files, chunk_bytes), "chunks")

    def effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([{"path": p, "chunk": c, **chunk_effect(t)} for p, c, t in zip(batch.path, batch.chunk, batch.text)], columns=names)

    effect_schema = ("path string, chunk bigint, odd_quotes boolean, outside_closes bigint, outside_opens string, "
                     "inside_closes bigint, inside_opens string")
    names = [f.split()[0] for f in effect_schema.split(", ")]
    answers = chunks.select("path", "chunk", "text").mapInPandas(effects, effect_schema)
    states = answers.groupBy("path").applyInPandas(first_states, "path string, chunk bigint, in_string boolean, brackets string")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, chunk, text, in_string, brackets in zip(*(c.to_pylist() for c in batch.columns)):
                borders = element_borders(text, in_string, brackets)
                first, last = borders or (len(text), len(text))
                parts = [("head", text[:first])]
                if borders:
                    parts += [("tail", text[last + 1 :])] + [("middle", text[first + 1 : last])] * (last > first)
                columns = [[path] * len(parts), [chunk] * len(parts), [borders is not None] * len(parts), *map(list, zip(*parts))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["path", "chunk", "cut", "part", "text"])

    known = chunks.select("path", "chunk", "text").join(broadcast_if_small(states), ["path", "chunk"])
    parts = _in_work_folder(
        known.select("path", "chunk", "text", "in_string", "brackets").mapInArrow(cut, "path string, chunk bigint, cut boolean, part string, text binary"),
        "parts",
    )

    # A stretch is named by the chunk it begins in: -1 for the start of the file.
    heads = parts.filter("part = 'head'").select("path", "chunk", "cut")
    named = heads.selectExpr(
        "path", "chunk",
        "coalesce(last(if(cut, chunk, null), true) OVER (PARTITION BY path ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS before",
        "coalesce(max(if(cut, chunk, null)) OVER (PARTITION BY path), -1) AS final",
    )
    ends = parts.filter("part != 'middle'").join(broadcast_if_small(named), ["path", "chunk"])
    ends = ends.withColumn("begin", F.when(F.col("part") == "head", F.col("before")).otherwise(F.col("chunk")))
    joined = ends.groupBy("path", "begin", "final").agg(F.array_sort(F.collect_list(F.struct("chunk", "part", "text"))).alias("parts"))
    stretches = joined.select(
        "path", (2 * F.col("begin") + 1).alias("stretch"), (F.col("begin") == F.col("final")).alias("ends"), F.col("parts.text").alias("texts")
    ).unionByName(parts.filter("part = 'middle'").select("path", (2 * F.col("chunk")).alias("stretch"), F.lit(False).alias("ends"), F.array("text").alias("texts")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, stretch, last, texts in zip(*(c.to_pylist() for c in batch.columns)):
                elements, summary = read_stretch(b"".join(texts), stretch < 0, last, arrays, check, required)
                rows = [*elements, (-1, 0, json.dumps(summary))]
                for at in range(0, len(rows), 2048):
                    columns = list(zip(*((path, stretch, *row) for row in rows[at : at + 2048])))
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["path", "stretch", "array", "place", "element"])

    found = _in_work_folder(stretches.mapInArrow(read, "path string, stretch bigint, array bigint, place bigint, element string"), "elements")

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("stretch")
        path, summaries = rows.path.iloc[0], [json.loads(e) for e in rows.element]
        columns = ["path", "stretch", "array", "section", "first", "element", "status", "reason"]
        if rows.reason.notna().any() or any("malformed" in s for s in summaries):
            return pd.DataFrame([(path, None, None, None, None, None, "again", None)], columns=columns)
        places, counts, header, wrong = file_summary(summaries, arrays, required)
        out = [(path, int(rows.stretch.iloc[s]), array, section, first, None, None, None) for s, array, section, first in places]
        if wrong:
            counts = dict.fromkeys(counts, 0)
        else:
            out.append((path, None, None, SECTION_HEADER, 0, header_text(header), None, None))
        out.append((path, None, None, SECTION_STATUS, 0, json.dumps(counts), *(("quarantined", "bad_type") if wrong else ("ok", None))))
        return pd.DataFrame(out, columns=columns).astype({"stretch": "Int64", "array": "Int64", "first": "Int64"})

    faults = chunks.filter("reason IS NOT NULL").select("path", "reason")
    summaries = found.filter("array = -1").join(faults, "path", "left").select("path", "stretch", "element", "reason")
    combined = summaries.groupBy("path").applyInPandas(
        combine, "path string, stretch bigint, array bigint, section string, first bigint, element string, status string, reason string"
    ).checkpoint()
    again = files.join(broadcast_if_small(combined.filter("status = 'again'").select("path")), "path", "left_semi")
    sections = combined.filter(F.col("stretch").isNotNull() & F.col("section").isin(*wanted)).select("path", "stretch", "array", "section", "first")
    elements = found.join(broadcast_if_small(sections), ["path", "stretch", "array"]).select(
        "path", "section", (F.col("first") + F.col("place")).alias("ordinal"), "element",
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("reason"),
    )
    per_file = combined.filter("element IS NOT NULL").select("path", "section", F.lit(0).cast("bigint").alias("ordinal"), "element", "status", "reason")
    plain = splitter.split_documents(again, arrays, check, required=required, emit=emit)
    return elements.unionByName(per_file).unionByName(plain).select(*[f.split()[0] for f in SPLIT_SCHEMA.split(", ")])
