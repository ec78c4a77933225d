"""Folder listing, loading straight from files, downloads and archiving,
all on files the test creates in its own temporary folder."""

from __future__ import annotations

import gzip
import os
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from pricelens.operators import in_network as inn
from pricelens.operators import landing
from pricelens.plans.staging import stage_documents
from pricelens.sources.listing import list_folder
from tests.documents import IN_NETWORK_DOC


def make_folder() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_listing_keeps_zero_byte_and_loads_from_paths(spark):
    folder = make_folder()
    (folder / "x y_in-network-rates.json.gz").write_bytes(gzip.compress(IN_NETWORK_DOC.encode()))
    (folder / "empty_in-network-rates.json.gz").write_bytes(b"")
    (folder / "_hidden_in-network-rates.json.gz").write_bytes(gzip.compress(b"{}"))
    listing = list_folder(spark, str(folder))
    names = sorted(r.name for r in landing.landing_inventory(listing).collect())
    assert names == ["_hidden_in-network-rates.json.gz", "empty_in-network-rates.json.gz", "x y_in-network-rates.json.gz"]
    files = landing.files_of_kind(listing, landing.KIND_IN_NETWORK)
    staged = stage_documents(spark, files, [inn.SECTION_REFERENCES, inn.SECTION_ITEMS])
    status = {Path(r.path).name: (r.status, r.reason) for r in staged.status().collect()}
    assert status["x%20y_in-network-rates.json.gz"] == ("ok", None)
    assert status["empty_in-network-rates.json.gz"] == ("quarantined", "empty")
    assert staged.ok_section(inn.SECTION_ITEMS).count() == 1


def test_read_index_folder_keeps_lines_as_written(spark):
    from pricelens.operators import toc
    from pricelens.sources.index_files import read_index_folder

    folder = make_folder()
    (folder / "toc_index_2024-01-01.txt").write_bytes(b"https://h/a_index.json\r\n  https://h/b_index.json \r\n\r\n")
    (folder / "toc_index_2024-02-01.txt").write_bytes(b"https://h/c_index.json\nhttps://h/c_index.json\n\n")
    index = read_index_folder(spark, str(folder))
    assert index.count() == 6
    assert [r.index_file for r in toc.latest_index(index).collect()] == ["toc_index_2024-02-01.txt"]
    assert sorted(r.url for r in toc.index_urls(index).collect()) == ["https://h/c_index.json"] * 2
    assert sorted(r.url for r in toc.all_index_urls(index).collect()) == [
        "https://h/a_index.json", "https://h/b_index.json", "https://h/c_index.json"
    ]
