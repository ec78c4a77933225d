"""Archiving and cleaning up, with absent, equal and different copies."""

from __future__ import annotations

import os

import pytest

from pricelens import jobs

FILES = {"a%20b.gz": b"new", "b.gz": b"x" * 3_000_000, "c.gz": b"abc", "d.gz": b"", "e.gz": b"longer"}
ARCHIVED = {"b.gz": b"x" * 3_000_000, "c.gz": b"abd", "e.gz": b"long"}


def local(folder: str) -> str:
    return "/" + folder.removeprefix("file:").lstrip("/")


def put(folder: str, files: dict[str, bytes]) -> None:
    os.makedirs(local(folder))
    for name, content in files.items():
        with open(f"{local(folder)}/{name}", "wb") as f:
            f.write(content)


def held(folder: str) -> dict[str, bytes]:
    return {entry.name: open(entry.path, "rb").read() for entry in os.scandir(local(folder))}


def landed(spark, **more: bytes):
    rows = [(f"file:/in/{name}", len(content), content) for name, content in FILES.items()]
    return spark.createDataFrame(rows + [(f"file:/{d}/b.gz", len(c), c) for d, c in more.items()], "path string, length bigint, content binary")


def test_archive_job_lists_accepted_files(spark, small):
    found = jobs.oon_archive(spark, small, "file:/archive").collect()
    assert {r.path for r in found} == {r.path for r in jobs.oon_quarantine(spark, small).filter("status = 'ok'").collect()}
    assert all(r.archive_path == "file:/archive/" + r.path.rpartition("/")[2] for r in found)
    assert found
