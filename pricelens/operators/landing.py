"""The download (landing) folder: inventory and file-level reports.

Input is a binary-file listing with columns ``path``, ``modificationTime``,
``length`` and (optionally) ``content``.  Names in ``path`` are
percent-encoded; ``+`` in a name is a literal plus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import decode_file_name, file_stem, last_segment

KIND_ALLOWED = "allowed_amounts"
KIND_IN_NETWORK = "in_network"
KIND_OTHER = "other"


def decoded_name(path_col: str = "path"):
    """Last '/' segment of a path, percent-decoded ('+' stays '+')."""
    return decode_file_name(last_segment(path_col))


def file_kind(name: Column) -> Column:
    """The kind of file that a decoded name tells."""
    return (
        F.when(name.endswith("allowed-amounts.json.gz"), F.lit(KIND_ALLOWED))
        .when(name.endswith("in-network-rates.json.gz"), F.lit(KIND_IN_NETWORK))
        .otherwise(F.lit(KIND_OTHER))
    )


def landing_inventory(files: DataFrame) -> DataFrame:
    """One row per listed file: path, name, stem, kind, length, modificationTime.

    kind is ``allowed_amounts`` for names ending ``allowed-amounts.json.gz``,
    ``in_network`` for ``in-network-rates.json.gz``, else ``other``
    (case-sensitive), so ``.part`` leftovers and plain ``.json`` copies are
    ``other``.  The content column is not read.
    """
    name = decoded_name()
    return files.select(
        "path",
        name.alias("name"),
        file_stem(name).alias("stem"),
        file_kind(name).alias("kind"),
        "length",
        "modificationTime",
    )


def files_of_kind(files: DataFrame, kind: str) -> DataFrame:
    """Inventory rows of one kind joined back to their content.

    The filter is on the listing's own columns, so no file bytes are read
    for other kinds; ``content`` is carried only if the listing has it.
    """
    inv = landing_inventory(files).filter(F.col("kind") == kind)
    if "content" not in files.columns:
        return inv
    name = decoded_name()
    keep = (
        name.endswith("allowed-amounts.json.gz")
        if kind == KIND_ALLOWED
        else name.endswith("in-network-rates.json.gz")
    )
    return (
        files.filter(keep)
        .select(
            "path",
            name.alias("name"),
            file_stem(name).alias("stem"),
            F.lit(kind).alias("kind"),
            "length",
            "modificationTime",
            "content",
        )
    )


def identical_landed_files(files: DataFrame) -> DataFrame:
    """Files with byte-identical non-empty content, such as one download
    saved under two names: path, group_path (smallest path of the group),
    n_files (group size, at least 2).

    Files are grouped by a 256-bit digest plus length, so the shuffle moves
    fixed-size keys instead of file bytes; a window over each (small)
    digest group gives the group's size and smallest path.
    """
    keyed = files.filter(F.col("length") > 0).select(
        "path", F.sha2(F.col("content"), 256).alias("digest"), "length"
    )
    groups = keyed.groupBy("digest", "length").agg(
        F.count("*").alias("n_files"), F.min("path").alias("group_path")
    ).filter(F.col("n_files") >= 2)
    return keyed.join(groups, ["digest", "length"]).select("path", "group_path", "n_files")


def redownloaded_files(landed: DataFrame, archived: DataFrame) -> DataFrame:
    """Names present both in the landing folder and in the archive:
    name, landed_path, archived_path, landed_at."""
    lf = landed.select(
        decoded_name().alias("name"), F.col("path").alias("landed_path"),
        F.col("modificationTime").alias("landed_at"),
    )
    af = archived.select(decoded_name().alias("name"), F.col("path").alias("archived_path"))
    return lf.join(af, "name").select("name", "landed_path", "archived_path", "landed_at")


def late_landed_files(files: DataFrame, days: int = 14) -> DataFrame:
    """Files that landed more than ``days`` days after the snapshot date
    (first '_' token of the name, read as yyyy-MM-dd): path, snapshot,
    delay_days (whole days, rounded down)."""
    from pricelens.functions import iso_date

    inv = landing_inventory(files)
    token = F.substring_index(F.col("name"), "_", 1)
    has_token = F.col("name").contains("_")
    snap = F.when(has_token, iso_date(token))
    # UTC midnight of the snapshot date, in microseconds; independent of the
    # session time zone.
    start = F.unix_date(snap).cast("bigint") * F.lit(86_400_000_000)
    seconds = F.unix_micros(F.col("modificationTime")) - start
    delay = F.floor(seconds / F.lit(86_400_000_000)).cast("int")
    return (
        inv.select("path", snap.alias("snapshot"), "modificationTime", seconds.alias("us"), delay.alias("delay_days"))
        .filter(F.col("snapshot").isNotNull())
        .filter(F.col("us") > F.lit(days * 86_400_000_000))
        .select("path", "snapshot", "delay_days")
    )


# ---------------------------------------------------------------- reference SQL
# Plain SQL (DuckDB dialect) over the raw tables registered as views; tests
# compare the jobs above with it.  DuckDB's url_decode keeps '+' as '+'.

LANDING_INVENTORY_SQL = r"""
WITH n AS (SELECT path, url_decode(split_part(path, '/', -1)) AS name, length, modificationTime FROM landed_files)
SELECT path, name, regexp_replace(name, '^(.+)\.[^.]*$', '\1') AS stem,
       CASE WHEN suffix(name, 'allowed-amounts.json.gz') THEN 'allowed_amounts'
            WHEN suffix(name, 'in-network-rates.json.gz') THEN 'in_network' ELSE 'other' END AS kind,
       length, modificationTime
FROM n
"""

IDENTICAL_LANDED_FILES_SQL = r"""
WITH f AS (SELECT path, content FROM landed_files WHERE length > 0),
g AS (SELECT content, count(*) AS n_files, min(path) AS group_path FROM f GROUP BY content HAVING count(*) >= 2)
SELECT f.path, g.group_path, g.n_files FROM f JOIN g USING (content)
"""

REDOWNLOADED_FILES_SQL = r"""
SELECT l.name, l.path AS landed_path, a.path AS archived_path, l.modificationTime AS landed_at
FROM (SELECT url_decode(split_part(path, '/', -1)) AS name, path, modificationTime FROM landed_files) l
JOIN (SELECT url_decode(split_part(path, '/', -1)) AS name, path FROM archived_files) a USING (name)
"""

LATE_LANDED_FILES_SQL = r"""
WITH n AS (
  SELECT path, modificationTime, url_decode(split_part(path, '/', -1)) AS name FROM landed_files
), d AS (
  SELECT path, modificationTime,
         CASE WHEN strpos(name, '_') > 0 AND regexp_matches(split_part(name, '_', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(split_part(name, '_', 1), '%Y-%m-%d') AS DATE) END AS snapshot
  FROM n
)
SELECT path, snapshot,
       CAST(floor((epoch_us(modificationTime) - epoch_us(CAST(snapshot AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS delay_days
FROM d
WHERE snapshot IS NOT NULL
  AND epoch_us(modificationTime) - epoch_us(CAST(snapshot AS TIMESTAMP)) > 14 * 86400000000
"""
