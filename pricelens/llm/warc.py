"""Derive metadata and plain-text records from archived web responses.

A WARC response record holds an HTTP response as it was received.  Two records
are derived from each: a metadata record (JSON: the source's headers, the HTTP
status and headers, the page's title and links) and a conversion record (the
page as plain text).  Both name their source in WARC-Refers-To and repeat its
address, date and payload digest, so that each text can be traced back.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import json
import re
import uuid
import zlib
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DERIVED_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, date string,"
    " payload_digest string, block_digest string, record binary, problem string"
)
#: Elements that begin a new line of text.
_BLOCKS = frozenset(
    "br hr p div h1 h2 h3 h4 h5 h6 li ul ol tr table section article nav header footer blockquote pre body".split()
)
#: Elements whose content is not markup, and those that hide markup.
_RAW, _HIDING = frozenset(("script", "style", "title")), frozenset(("noscript", "template"))
_LINKING = frozenset(("a", "link", "img", "script", "iframe", "source"))
_MARK = re.compile(r"<(?:!--|!doctype|(/?)([a-z][a-z0-9]*)|/)", re.I)
_TARGET = re.compile(r"""\b(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CLOSING = {name: re.compile(rf"</{name}\s{{0,99}}>", re.I) for name in _RAW | _HIDING}
_CHARSET = re.compile(r"(?i)charset=[\"']?([\w.:-]+)")


def read_headers(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, headers by name as written, and what follows the blank line."""
    head, _, rest = block.partition(b"\r\n\r\n")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    pairs = (line.partition(":") for line in lines if ":" in line)
    return first, {name.strip(): value.strip() for name, _, value in pairs}, rest


def named(headers: dict[str, str], name: str) -> str:
    """A header whatever its case; '' when absent."""
    return next((v for k, v in headers.items() if k.lower() == name.lower()), "")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def entity(headers: dict[str, str], body: bytes) -> bytes:
    """The body without its transfer and content encodings; an encoding other than
    gzip and deflate is an error."""
    if "chunked" in named(headers, "Transfer-Encoding").lower():
        parts, at = [], 0
        while at < len(body):
            end = body.find(b"\r\n", at)
            end = end if end >= 0 else len(body)
            n = int(body[at:end].split(b";")[0] or b"0", 16)
            if n < 0:
                raise ValueError("negative chunk size")
            if not n:
                break
            parts.append(body[end + 2 : end + 2 + n])
            at = end + n + 4
        body = b"".join(parts)
    for encoding in reversed(named(headers, "Content-Encoding").lower().split(",")):
        match encoding.strip():
            case "gzip" | "x-gzip":
                body = gzip.decompress(body)
            case "deflate":  # with or without a zlib header
                try:
                    body = zlib.decompress(body)
                except zlib.error:
                    body = zlib.decompress(body, -zlib.MAX_WBITS)
            case "" | "identity":
                pass
            case other:
                raise ValueError(f"content encoding {other} is not known")
    return body


class Page(NamedTuple):
    title: str | None
    links: list[dict[str, str]]
    text: str


def read_page(page: str) -> Page:
    """Title, links and visible text (a line for each block) of an HTML page.

    One pass forward: a tag ends at its first '>', and what is never closed is
    looked for once only, so time grows in line with length for any input.  An
    element or comment that is never closed hides nothing.
    """
    title, links, pieces = None, [], []
    flat = page.replace("\n", " ")
    at = hidden_to = 0
    unclosed = set()

    def end_of(what: str, start: int) -> int:
        """Where the comment or element ends; 0 when nothing closes it."""
        if what in unclosed:
            return 0
        if what == "!--":
            end = page.find("-->", start) + 3
            end = end if end > 2 else 0
        else:
            found = _CLOSING[what].search(page, start)
            end = found.end() if found else 0
        if not end:
            unclosed.add(what)
        return end

    while mark := _MARK.search(page, at):
        start, name = mark.start(), (mark[2] or "").lower()
        if start > at and at >= hidden_to:
            pieces.append(flat[at:start])
        if mark[0] == "<!--":
            end = end_of("!--", mark.end())
            pieces.append(" " if end else "<")
            at = end or start + 1
            continue
        close = page.find(">", mark.end())
        if close < 0:
            at = start
            break
        at = close + 1
        if name in _BLOCKS:
            if at > hidden_to:
                pieces.append("\n")
            continue
        if not name:
            pieces.append(" " if mark[0] != "</" else "")
        if mark[1] or not name:
            continue
        if name in _LINKING and (target := _TARGET.search(page, mark.end(), close)):
            links.append({"tag": name, "url": html.unescape(target[1] or target[2] or target[3] or "")})
        if name in _CLOSING and (end := end_of(name, at)):
            pieces.append(" ")
            if name in _HIDING:
                hidden_to = max(hidden_to, end)
                continue
            if name == "title" and title is None:
                title = " ".join(html.unescape(page[at : page.rindex("<", at, end)]).split())
            at = end
    if at >= hidden_to:
        pieces.append(flat[at:])
    lines = (" ".join(line.split()) for line in html.unescape("".join(pieces)).split("\n"))
    return Page(title, links, "\n".join(filter(None, lines)))


def write_record(kind: str, source: dict[str, str], content_type: str, block: bytes) -> tuple:
    """A derived record as a row of ``DERIVED_SCHEMA``."""
    refers_to = named(source, "WARC-Record-ID")
    # The same source always gives the same number.
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to} {named(source, 'WARC-Target-URI')}')}>"
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": refers_to,
        "WARC-Target-URI": named(source, "WARC-Target-URI"),
        "WARC-Date": named(source, "WARC-Date"),
        "WARC-Payload-Digest": named(source, "WARC-Payload-Digest"),
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v) + "\r\n"
    values = [headers[k] or None for k in list(headers)[1:7]]
    return (kind, *values, head.encode() + block + b"\r\n\r\n", None)


def derive_records(record: bytes | None) -> list[tuple]:
    """The records derived from one response; for anything else none, or a row
    that states the problem."""
    try:
        if record is None:
            raise ValueError("no record")
        if record[:2] == b"\x1f\x8b":
            record = gzip.decompress(record)
        version, source, rest = read_headers(record)
        if not version.startswith("WARC/"):
            raise ValueError("not a WARC record")
        if named(source, "WARC-Type") != "response":
            return []
        block = rest[: int(named(source, "Content-Length"))]
        status, headers, body = read_headers(block)
        if not status.startswith("HTTP/"):
            raise ValueError("no HTTP response")
        stated = named(source, "WARC-Payload-Digest")
        if not stated:
            source["WARC-Payload-Digest"] = digest(body)
        kind = named(headers, "Content-Type").lower()
        found = _CHARSET.search(kind)
        data = entity(headers, body)
        try:
            text = data.decode(found[1] if found else "utf-8", "replace")
        except LookupError:
            text = data.decode("utf-8", "replace")
    except (ValueError, EOFError, OSError, zlib.error) as error:
        return [(None,) * 8 + (str(error)[:200],)]

    page = read_page(text) if "html" in kind else None
    facts = {
        "source_headers": source,
        "http_status": status,
        "http_headers": headers,
        "payload_digest_matches": stated == digest(body) if stated else None,
        "title": page.title if page else None,
        "links": page.links if page else [],
    }
    derived = [write_record("metadata", source, "application/json", json.dumps(facts, ensure_ascii=False).encode())]
    if page or kind.startswith("text/"):
        derived.append(write_record("conversion", source, "text/plain", (page.text if page else text).encode()))
    return derived


def derivatives(responses: DataFrame, *keep: str) -> DataFrame:
    """Metadata and conversion records of all ``responses``.

    ``record`` holds one WARC record each, as bytes, gzip-compressed or not; the
    columns ``keep`` are passed on.  Returns one row per derived record: its type,
    id, refers_to, target_uri, date, payload_digest (the source's), block_digest
    and the whole record.  Other record types give no row, responses that aren't
    text give metadata only, and a null or unreadable record gives a row with
    nothing but ``problem``.  Repeated rows give repeated records.
    """

    @F.pandas_udf(f"array<struct<{DERIVED_SCHEMA.replace(' string', ':string').replace(' binary', ':binary')}>>")
    def derive(record: pd.Series) -> pd.Series:
        names = [c.split()[0] for c in DERIVED_SCHEMA.split(",")]
        return pd.Series([[dict(zip(names, r)) for r in derive_records(x)] for x in record], dtype="object")

    return responses.select(*keep, F.explode(derive("record")).alias("d")).select(*keep, "d.*")
