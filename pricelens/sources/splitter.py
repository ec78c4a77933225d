"""Split gzip-compressed JSON documents into rows of top-level elements.

A machine-readable file is one JSON object whose bulk sits in one or two
top-level arrays (``in_network`` and ``provider_references`` for rate
files, ``out_of_network`` for allowed-amount files).  Spark's multi-line
JSON reader would make a whole document one row in one task, and gzip
cannot be split, so a large file would be parsed by a single task holding
the whole document in memory.

``split_documents`` instead runs a streaming splitter in each task
(``mapInArrow``): it decompresses the file incrementally, decodes UTF-8
incrementally and uses the standard library's ``JSONDecoder.raw_decode``
to cut out one array element at a time.  Memory is bounded by the largest
single element, not by the file.  Each element is emitted as its original
JSON text, so later stages parse it with ``from_json`` in the JVM, in
parallel across the cluster.

Per input file the output holds

* one row per element of each requested array (``section`` = the key,
  ``ordinal`` = 0-based position),
* one ``header`` row whose element is a JSON object of all other top-level
  keys, emitted once the document is complete (the header may stand after
  the arrays),
* one ``_status`` row: ``status`` is ``ok`` or ``quarantined`` with a
  ``reason`` (``empty``, ``not_gzip``, ``bad_gzip``, ``bad_json`` or
  ``bad_type``); its element holds the element count per array.

Element rows of a file that fails part-way have already been emitted; the
consumer keeps only elements whose file has an ``ok`` status row (see
``pricelens.plans.staging``).
"""

from __future__ import annotations

import codecs
import json
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

SECTION_HEADER = "header"
SECTION_STATUS = "_status"

SPLIT_SCHEMA = "path string, section string, ordinal bigint, element string, status string, reason string"

_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("section", pa.string()),
        ("ordinal", pa.int64()),
        ("element", pa.string()),
        ("status", pa.string()),
        ("reason", pa.string()),
    ]
)

_READ_CHUNK = 1 << 20  # compressed bytes fed to zlib at a time
_TEXT_CHUNK = 4 << 20  # decompressed bytes produced per step
_FLUSH_ROWS = 2048
_FLUSH_CHARS = 16 << 20
_WS = " \t\n\r"
_NUMBER = "0123456789+-.eE"


class Rejected(Exception):
    """The file fails a check; ``reason`` is the quarantine reason."""

    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def _reject_constant(name: str):
    raise ValueError(f"{name} is not valid JSON")


# A decode error this far before the end of the window cannot be caused
# by the window cutting a value short (only an open string can span it).
_CUT_MARGIN = 64


def _definitely_malformed(err: json.JSONDecodeError, window: int) -> bool:
    """True when more input cannot fix the error, so a malformed file is
    rejected without buffering the rest of it."""
    return err.pos < window - _CUT_MARGIN and not err.msg.startswith("Unterminated string")


def _integer(digits: str) -> int | float:
    """An integer of any length; Python reads only some thousand digits."""
    return int(digits) if len(digits) < 4000 else float(digits)


def _decoder() -> json.JSONDecoder:
    """Strict JSON: NaN and Infinity are rejected."""
    return json.JSONDecoder(parse_constant=_reject_constant, parse_int=_integer)


class GzipText:
    """Incrementally gunzip and UTF-8-decode a byte source.

    ``read()`` returns the next piece of text or '' at the end.  Gzip
    problems raise ``Rejected('bad_gzip')``; invalid UTF-8 raises
    ``Rejected('bad_json')``.  ``drain()`` decompresses the rest without
    keeping it, to tell a broken gzip stream from broken JSON.
    """

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = chunks
        self._z = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._pending = b""
        self._utf8 = codecs.getincrementaldecoder("utf-8")("strict")
        self.total_out = 0
        self._done = False

    def _next_input(self) -> bytes | None:
        if self._pending:
            data, self._pending = self._pending, b""
            return data
        return next(self._chunks, None)

    def _raw(self) -> bytes:
        """Next decompressed bytes; b'' at a clean end of stream."""
        while not self._done:
            if self._z.unconsumed_tail:
                data = self._z.unconsumed_tail
            else:
                data = self._next_input()
            if data is None:
                if self._z.eof:
                    self._done = True
                    return b""
                raise Rejected("bad_gzip")  # cut short
            if self._z.eof:
                # Another gzip member may follow; anything else is junk.
                rest = data.lstrip(b"\x00")
                if not rest:
                    continue
                if rest[:2] != b"\x1f\x8b":
                    raise Rejected("bad_gzip")
                self._z = zlib.decompressobj(16 + zlib.MAX_WBITS)
                data = rest
            try:
                out = self._z.decompress(data, _TEXT_CHUNK)
            except zlib.error:
                raise Rejected("bad_gzip") from None
            if self._z.eof and self._z.unused_data:
                self._pending = self._z.unused_data + self._pending
            if out:
                self.total_out += len(out)
                return out
        return b""

    def read(self) -> str:
        while True:
            raw = self._raw()
            try:
                if not raw:
                    return self._utf8.decode(b"", final=True)
                text = self._utf8.decode(raw)
            except UnicodeDecodeError:
                raise Rejected("bad_json") from None
            if text:
                return text

    def drain(self) -> None:
        while self._raw():
            pass


class _Buffer:
    """A sliding text window over ``GzipText`` for the element parser."""

    def __init__(self, source: GzipText):
        self.src = source
        self.text = ""
        self.pos = 0
        self.eof = False
        self.decoder = _decoder()

    def fill(self, at_least: int = 1) -> bool:
        """Append at least ``at_least`` more characters unless at the end."""
        if self.pos > len(self.text) // 2:
            self.text = self.text[self.pos :]
            self.pos = 0
        added = 0
        pieces = [self.text]
        while added < at_least and not self.eof:
            piece = self.src.read()
            if not piece:
                self.eof = True
                break
            pieces.append(piece)
            added += len(piece)
        self.text = "".join(pieces)
        return added > 0

    def peek(self) -> str:
        """Next non-white-space character ('' at the end), not consumed."""
        while True:
            text, pos, n = self.text, self.pos, len(self.text)
            while pos < n and text[pos] in _WS:
                pos += 1
            self.pos = pos
            if pos < n:
                return text[pos]
            if self.eof or not self.fill():
                return ""

    def expect(self, chars: str) -> str:
        c = self.peek()
        if not c or c not in chars:
            raise Rejected("bad_json")
        self.pos += 1
        return c

    def value(self) -> tuple[object, str]:
        """Decode one complete JSON value at the cursor; return it and its text."""
        self.peek()
        while True:
            try:
                obj, end = self.decoder.raw_decode(self.text, self.pos)
                seen = end
                if isinstance(obj, (int, float)):
                    # More digits or an exponent may follow what is in the window.
                    while seen < len(self.text) and self.text[seen] in _NUMBER:
                        seen += 1
                if seen < len(self.text) or self.eof:
                    text = self.text[self.pos : end]
                    self.pos = end
                    return obj, text
            except json.JSONDecodeError as err:
                if self.eof or _definitely_malformed(err, len(self.text)):
                    raise Rejected("bad_json") from None
            except (ValueError, RecursionError):
                raise Rejected("bad_json") from None  # NaN, Infinity or nested too deeply
            # The value may run past the window: grow it geometrically.
            if not self.fill(max(len(self.text) - self.pos, _TEXT_CHUNK)) and self.eof:
                # Nothing more arrived; one last attempt happens above.
                continue


def _parse_document(
    source: GzipText,
    arrays: Sequence[str],
    check: Callable[[str, object], bool] | None,
    required: Mapping[str, Sequence[str]] | None = None,
) -> Iterator[tuple[str, int, str]]:
    """Yield (section, ordinal, element text) rows, then the header row.

    Raises ``Rejected`` on malformed input.  Returns the element counts via
    ``StopIteration.value``.
    """
    counts = {a: 0 for a in arrays}
    required = required or {}
    for section in required:
        counts[f"{section}_missing_keys"] = 0
    header: dict[str, str] = {}  # values as written in the document
    bad_type = False
    for key, is_element, obj, text in parse_stretch(source, lambda name: name in counts):
        if not is_element:
            if key not in arrays:
                header[key] = text
            continue
        if check is not None and not bad_type and not check(key, obj):
            bad_type = True
        if misses_key(obj, required.get(key)):
            counts[f"{key}_missing_keys"] += 1
        yield key, counts[key], text
        counts[key] += 1
    if bad_type:
        raise Rejected("bad_type")
    yield SECTION_HEADER, 0, header_text(header)
    return counts


def misses_key(item: object, keys: Sequence[str] | None) -> bool:
    """Whether an element lacks one of the keys its array requires."""
    return keys is not None and (not isinstance(item, dict) or any(k not in item for k in keys))


def header_text(values: Mapping[str, str]) -> str:
    """A JSON object of top-level keys and their values as written."""
    return "{" + ", ".join(f"{json.dumps(key)}: {text}" for key, text in values.items()) + "}"


def parse_stretch(
    source: GzipText, by_element: Callable[[str], bool], begins: bool = True, ends: bool = True
) -> Iterator[tuple[str | None, bool, object, str]]:
    """Parse a document, or a stretch of one, into (key, is_element, value, text).

    Arrays whose key satisfies ``by_element`` come element by element; every
    other top-level value comes whole.  A stretch that does not begin the
    document begins with an element of a top-level array (key None until that
    array closes), and one that does not end it ends behind such an element.
    Raises ``Rejected`` on malformed input.
    """
    buf = _Buffer(source)

    def elements(key: str | None) -> Iterator[tuple[str | None, bool, object, str]]:
        """Elements up to the closing bracket; returns False if the stretch ends before."""
        while True:
            yield key, True, *buf.value()
            if not ends and buf.peek() == "":
                return False
            if buf.expect(",]") == "]":
                return True

    if not begins:
        if not (yield from elements(None)):
            return
        more = buf.expect(",}") == ","
    else:
        buf.expect("{")
        more = buf.peek() != "}"
        buf.pos += not more
    while more:
        if buf.peek() != '"':
            raise Rejected("bad_json")
        key, _ = buf.value()
        buf.expect(":")
        if buf.peek() == "[" and by_element(key):
            buf.pos += 1
            if buf.peek() == "]":
                buf.pos += 1
            elif not (yield from elements(key)):
                return
        else:
            yield key, False, *buf.value()
        more = buf.expect(",}") == ","
    if not ends or buf.peek() != "":
        raise Rejected("bad_json")  # something after the object


def _byte_chunks(content: bytes) -> Iterator[bytes]:
    view = memoryview(content)
    for start in range(0, len(view), _READ_CHUNK):
        yield bytes(view[start : start + _READ_CHUNK])


def _open_path(path: str) -> Iterator[bytes]:
    """Stream a file's bytes through pyarrow's file systems (local, HDFS,
    object stores), for listings that carry no ``content`` column."""
    from pyarrow import fs

    from urllib.parse import unquote

    if path.startswith("file:"):
        filesystem, inner = fs.LocalFileSystem(), "/" + unquote(path[len("file:"):].lstrip("/"))
    else:
        filesystem, inner = fs.FileSystem.from_uri(path)
    with filesystem.open_input_stream(inner, compression=None) as stream:
        while True:
            data = stream.read(_READ_CHUNK)
            if not data:
                return
            yield data


def split_one(
    path: str,
    chunks: Iterator[bytes] | None,
    first: bytes,
    arrays: Sequence[str],
    check: Callable[[str, object], bool] | None = None,
    required: Mapping[str, Sequence[str]] | None = None,
) -> Iterator[tuple]:
    """Rows of one file.  ``first`` holds its leading bytes (empty for a
    zero-byte file); ``chunks`` yields all of its bytes from the start."""
    empty_counts = {a: 0 for a in arrays} | {f"{r}_missing_keys": 0 for r in (required or {})}
    counts = dict(empty_counts)
    status, reason = "ok", None
    if not first:
        status, reason = "quarantined", "empty"
    elif first[:2] != b"\x1f\x8b":
        status, reason = "quarantined", "not_gzip"
    else:
        source = GzipText(chunks)
        try:
            parser = _parse_document(source, arrays, check, required)
            while True:
                try:
                    section, ordinal, text = next(parser)
                except StopIteration as stop:
                    counts = stop.value or counts
                    break
                yield (path, section, ordinal, text, None, None)
        except Rejected as bad:
            reason = bad.reason
            if reason != "bad_gzip":
                try:
                    source.drain()
                except Rejected as worse:
                    reason = worse.reason
            if source.total_out == 0 and reason != "bad_gzip":
                reason = "empty"
            status = "quarantined"
            counts = dict(empty_counts)
    yield (path, SECTION_STATUS, 0, json.dumps(counts), status, reason)


def _to_batch(rows: list[tuple], schema: pa.Schema = _ARROW_SCHEMA) -> pa.RecordBatch:
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema)


def _split_batches(
    batches: Iterable[pa.RecordBatch],
    arrays: Sequence[str],
    check: Callable[[str, object], bool] | None,
    has_content: bool,
    required: Mapping[str, Sequence[str]] | None = None,
    unwanted: frozenset[str] = frozenset(),
    has_batch: bool = False,
) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    chars = 0
    schema = _ARROW_SCHEMA.append(pa.field("batch", pa.int32())) if has_batch else _ARROW_SCHEMA
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content") if has_content else None
        for i, path in enumerate(paths):
            if has_content:
                content = contents[i].as_py() or b""
                first = content[:2]
                chunks = _byte_chunks(content)
            else:
                chunks = _open_path(path)
                head = next(chunks, b"")
                first = head[:2]
                chunks = _chain_first(head, chunks)
            number = (batch.column("batch")[i].as_py(),) if has_batch else ()
            for row in split_one(path, chunks, first, arrays, check, required):
                if row[1] in unwanted:
                    continue
                rows.append(row + number)
                chars += len(row[3])
                if len(rows) >= _FLUSH_ROWS or chars >= _FLUSH_CHARS:
                    yield _to_batch(rows, schema)
                    rows, chars = [], 0
    if rows:
        yield _to_batch(rows, schema)


def _chain_first(head: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    if head:
        yield head
    yield from rest


def split_documents(
    files: DataFrame,
    arrays: Sequence[str],
    check: Callable[[str, object], bool] | None = None,
    partitions: int | None = None,
    required: Mapping[str, Sequence[str]] | None = None,
    emit: Sequence[str] | None = None,
) -> DataFrame:
    """Split each file of ``files`` (columns ``path`` and, optionally,
    ``content``) into element, header and status rows.

    ``arrays`` names the top-level arrays whose elements become rows;
    every other top-level key goes to the header.  ``check(section,
    element)`` may reject an element's types, which quarantines the file
    with reason ``bad_type``.  ``emit`` names the arrays whose elements are
    wanted as rows (all by default); the others are checked and counted alike.
    Without a ``content`` column each task opens
    ``path`` itself.  A file's ``batch`` number, if it has one, is added to its rows.
    """
    ship_by_value(sys.modules[__name__])
    has_content, has_batch = "content" in files.columns, "batch" in files.columns
    arrays = tuple(arrays)
    required = {k: tuple(v) for k, v in (required or {}).items()}
    unwanted = frozenset() if emit is None else frozenset(arrays) - frozenset(emit)
    cols = [c for c in ("path", "content", "batch") if c in files.columns]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _split_batches(batches, arrays, check, has_content, required, unwanted, has_batch)

    n = partitions or 4 * files.sparkSession.sparkContext.defaultParallelism
    schema = f"{SPLIT_SCHEMA}, batch int" if has_batch else SPLIT_SCHEMA
    return files.select(*cols).repartition(n, "path").mapInArrow(run, schema)


def ship_by_value(module) -> None:
    """Pickle ``module``'s functions by value into tasks, so executors run
    them without having this package installed (it needs only the
    standard library and pyarrow there)."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def amounts_are_numbers(section: str, item: object) -> bool:
    """Type check for allowed-amount items: every present ``allowed_amount``
    and ``billed_charge`` must be a JSON number or null."""

    def ok(v: object) -> bool:
        return v is None or (isinstance(v, (int, float)) and not isinstance(v, bool))

    if not isinstance(item, dict):
        return True
    for entry in _dicts(item.get("allowed_amounts")):
        for payment in _dicts(entry.get("payments")):
            if not ok(payment.get("allowed_amount")):
                return False
            for provider in _dicts(payment.get("providers")):
                if not ok(provider.get("billed_charge")):
                    return False
    return True


def _dicts(value: object) -> Iterator[dict]:
    if isinstance(value, list):
        for v in value:
            if isinstance(v, dict):
                yield v
