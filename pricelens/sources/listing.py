"""List a landing or archive folder as a DataFrame.

Spark's ``binaryFile`` source skips zero-byte files and names starting
with '_' or '.', so a folder's real contents come from a file-system
listing (pyarrow's file systems: local, HDFS, object stores), done once on
the driver like Spark's own file index.  The result has the binary-file
columns ``path`` (a URI whose name is percent-encoded except letters,
digits and ``_.-~+``), ``modificationTime`` and ``length``, without
content: loaders open each file in its own task.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint"


def _uri(path: str) -> str:
    parent, _, name = path.rpartition("/")
    return f"file:{parent}/{quote(name, safe='_.-~+')}"


def list_folder(spark: SparkSession, folder: str, suffixes: tuple[str, ...] = ()) -> DataFrame:
    """Files directly in ``folder`` (not recursive), optionally only those
    whose name ends with one of ``suffixes``; zero-byte files included."""
    from pyarrow import fs

    if "://" in folder:
        uri = folder
        filesystem, inner = fs.FileSystem.from_uri(folder)
    else:
        uri = "file://"
        filesystem, inner = fs.LocalFileSystem(), folder.removeprefix("file:")
    infos = filesystem.get_file_info(fs.FileSelector(inner, recursive=False))
    local = isinstance(filesystem, fs.LocalFileSystem)
    rows = []
    for info in infos:
        if info.type != fs.FileType.File:
            continue
        if suffixes and not info.base_name.endswith(suffixes):
            continue
        path = _uri(info.path) if local else f"{uri.split('://')[0]}://{info.path}"
        mtime = info.mtime if info.mtime is not None else dt.datetime.fromtimestamp(0, dt.timezone.utc)
        rows.append((path, mtime, info.size))
    return spark.createDataFrame(rows, LISTING_SCHEMA)
