"""Download planning: which files the TOC points at that are not here yet.

Every step is a relational operation over the TOC rows and the folder
listings: filters on the location, name derivation per distinct location,
an anti join against the files already landed (or archived) and a
per-name choice of one location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.landing import KIND_ALLOWED, KIND_IN_NETWORK, decoded_name, landing_inventory
from pricelens.operators.toc import TOC_WITH_FILE_KEYS_SQL, location_file_keys

ALLOWED_MARK = "_allowed-amounts.json.gz"
IN_NETWORK_MARK = "_in-network-rates.json.gz"


def _keyed_locations(toc: DataFrame, marks: list[str]) -> DataFrame:
    loc = F.col("location")
    cond = None
    for m in marks:
        c = loc.contains(m)
        cond = c if cond is None else (cond | c)
    locations = toc.select("location").filter(loc.isNotNull() & cond).distinct()
    return location_file_keys(locations).filter(F.col("ascii_name").isNotNull())


def _listed_names(*listings: DataFrame) -> DataFrame:
    names = None
    for listing in listings:
        n = listing.select(decoded_name().alias("ascii_name"))
        names = n if names is None else names.unionByName(n)
    return names.distinct()


def _one_per_name(keys: DataFrame) -> DataFrame:
    """Keep the greatest location per name (ties cannot occur: locations
    are distinct)."""
    best = keys.groupBy("ascii_name").agg(F.max("location").alias("location"))
    return keys.join(best, ["ascii_name", "location"])


def oon_download_plan(toc: DataFrame, landed: DataFrame, archived: DataFrame) -> DataFrame:
    """Allowed-amount files still to fetch: name, location, direct,
    request_path.  A non-ASCII name is requested through its storage
    folder path (fd + '/' + percent-encoded name)."""
    keys = _keyed_locations(toc, [ALLOWED_MARK])
    pending = keys.join(_listed_names(landed, archived), "ascii_name", "left_anti")
    chosen = _one_per_name(pending)
    direct = F.col("fn").isNotNull() & (F.col("fn") != F.col("ascii_name"))
    return chosen.select(
        F.col("ascii_name").alias("name"),
        "location",
        direct.alias("direct"),
        F.when(direct, F.concat(F.col("fd"), F.lit("/"), F.col("encoded_name"))).alias("request_path"),
    )


def inn_download_plan(toc: DataFrame, landed: DataFrame) -> DataFrame:
    """In-network files still to fetch: name, location, request_path
    (always through the folder path when the location names a folder)."""
    keys = _keyed_locations(toc, [IN_NETWORK_MARK])
    pending = keys.join(_listed_names(landed), "ascii_name", "left_anti")
    chosen = _one_per_name(pending)
    return chosen.select(
        F.col("ascii_name").alias("name"),
        "location",
        F.when(F.col("fd").isNotNull(), F.concat(F.col("fd"), F.lit("/"), F.col("encoded_name"))).alias("request_path"),
    )


def download_requests(oon_plan: DataFrame, inn_plan: DataFrame, base: str) -> DataFrame:
    """The URL to call for every planned file: kind, name, url, needs_token.

    A file with a request path is read from the storage at ``base``, which asks
    for an access token; any other comes from its location.  The token is added
    when the request is made (``plans.transfer.download_files``), so no table
    ever holds it."""
    plans = oon_plan.select(F.lit(KIND_ALLOWED).alias("kind"), "name", "location", "request_path").unionByName(
        inn_plan.select(F.lit(KIND_IN_NETWORK).alias("kind"), "name", "location", "request_path")
    )
    stored = F.concat(F.lit(base.rstrip("/") + "/"), F.col("request_path"))
    return plans.select(
        "kind", "name", F.coalesce(stored, F.col("location")).alias("url"),
        F.col("request_path").isNotNull().alias("needs_token"),
    )


def pending_count(plan: DataFrame) -> DataFrame:
    """One row: n, the number of files still to download."""
    return plan.agg(F.count("*").alias("n"))


def download_name_conflicts(toc: DataFrame) -> DataFrame:
    """Names that two or more distinct locations would download to, with the
    location kept (the greatest)."""
    keys = _keyed_locations(toc, [ALLOWED_MARK, IN_NETWORK_MARK])
    return (
        keys.groupBy(F.col("ascii_name").alias("name"))
        .agg(F.countDistinct("location").alias("n_locations"), F.max("location").alias("kept_location"))
        .filter(F.col("n_locations") >= 2)
    )


def employer_in_network_files(toc: DataFrame, landed: DataFrame, employer_text: str) -> DataFrame:
    """One employer's in-network file keys (employer containing
    ``employer_text`` literally) with the landed path of each, null when
    not landed."""
    locs = toc.filter(F.col("employer").contains(employer_text)).select("location").filter(
        F.col("location").isNotNull()
    ).distinct()
    keys = (
        location_file_keys(locs)
        .select("file_key")
        .filter(F.col("file_key").contains("_in-network-rates.json"))
        .distinct()
    )
    landed_by_stem = landing_inventory(landed).groupBy(F.col("stem").alias("file_key")).agg(
        F.min("path").alias("landed_path")
    )
    return keys.join(landed_by_stem, "file_key", "left")


def archive_plan(accepted: DataFrame, archive_folder: str) -> DataFrame:
    """Accepted files with their archive destination: the archive folder
    followed by the file's last path segment, unchanged."""
    folder = archive_folder if archive_folder.endswith("/") else archive_folder + "/"
    return accepted.select(
        "path", F.concat(F.lit(folder), F.substring_index(F.col("path"), "/", -1)).alias("archive_path")
    )


# ---------------------------------------------------------------- reference SQL
# Plain SQL (DuckDB dialect) over the raw tables registered as views; tests
# compare the jobs above with it.

_LISTED_NAMES_SQL = r"""
listed AS (
  SELECT url_decode(split_part(path, '/', -1)) AS ascii_name FROM landed_files
  {archived}
)
"""


def _plan_sql(mark: str, with_archive: bool, select: str) -> str:
    archived = "UNION SELECT url_decode(split_part(path, '/', -1)) FROM archived_files" if with_archive else ""
    return (
        TOC_WITH_FILE_KEYS_SQL + ",\n" + _LISTED_NAMES_SQL.format(archived=archived) + r""",
pending AS (
  SELECT * FROM file_keys
  WHERE strpos(location, '""" + mark + r"""') > 0 AND ascii_name IS NOT NULL
    AND ascii_name NOT IN (SELECT ascii_name FROM listed WHERE ascii_name IS NOT NULL)
),
chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ascii_name ORDER BY location DESC) AS rn FROM pending)
  WHERE rn = 1
)
""" + select
    )


OON_DOWNLOAD_PLAN_SQL = _plan_sql(
    ALLOWED_MARK, True,
    r"""SELECT ascii_name AS name, location,
       coalesce(fn IS NOT NULL AND fn <> ascii_name, false) AS direct,
       CASE WHEN fn IS NOT NULL AND fn <> ascii_name THEN fd || '/' || encoded_name END AS request_path
FROM chosen""",
)

INN_DOWNLOAD_PLAN_SQL = _plan_sql(
    IN_NETWORK_MARK, False,
    r"""SELECT ascii_name AS name, location,
       CASE WHEN fd IS NOT NULL THEN fd || '/' || encoded_name END AS request_path
FROM chosen""",
)

DOWNLOAD_REQUESTS_SQL = f"""
SELECT kind, name, coalesce('https://storage.example.test/public/' || request_path, location) AS url,
       request_path IS NOT NULL AS needs_token
FROM (SELECT 'allowed_amounts' AS kind, name, location, request_path FROM ({OON_DOWNLOAD_PLAN_SQL})
      UNION ALL SELECT 'in_network', name, location, request_path FROM ({INN_DOWNLOAD_PLAN_SQL}))
"""

PENDING_INN_COUNT_SQL = "SELECT count(*) AS n FROM (" + INN_DOWNLOAD_PLAN_SQL + ")"

DOWNLOAD_NAME_CONFLICTS_SQL = TOC_WITH_FILE_KEYS_SQL + r"""
SELECT ascii_name AS name, count(DISTINCT location) AS n_locations, max(location) AS kept_location
FROM file_keys
WHERE (strpos(location, '_allowed-amounts.json.gz') > 0 OR strpos(location, '_in-network-rates.json.gz') > 0)
  AND ascii_name IS NOT NULL
GROUP BY ascii_name
HAVING count(DISTINCT location) >= 2
"""
