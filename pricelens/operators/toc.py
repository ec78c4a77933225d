"""Table-of-contents (TOC) jobs: URL index, fetch selection, flattening,
file keys and the plan lookup.

A TOC document pairs plans with files::

    {reporting_entity_name, reporting_entity_type,
     reporting_structure: [{reporting_plans: [...],
                            in_network_files: [{description, location}],
                            allowed_amount_file: {description, location}}]}

The flat ``toc`` table has one row per structure x plan x file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import (
    ascii_name,
    decode_query_value,
    file_stem,
    last_segment,
    percent_encode,
    query_param,
    strip_query,
    ymd_date,
)
from pricelens.schemas import TOC_COLUMNS, TOC_DOCUMENT_SCHEMA

ALLOWED_AMOUNT_DESCRIPTION = "allowed amount file"


# ---------------------------------------------------------------- URL index


def index_stem_date(index_file: Column) -> Column:
    """Last 10 characters of the index file's stem (its date text)."""
    stem = F.regexp_replace(index_file, r"\.[^.]*$", "")
    return F.right(stem, F.lit(10))


def latest_index(toc_index: DataFrame) -> DataFrame:
    """The index file to load: greatest last-10-characters of the stem,
    compared as binary text; ties go to the greatest full name.  One row.

    Distinct file names are few, so the sort and limit run on a tiny
    aggregate (a single global top-1, no full sort of the lines).
    """
    files = toc_index.select("index_file").distinct()
    best = files.agg(
        F.max(F.struct(index_stem_date(F.col("index_file")).alias("k"), F.col("index_file"))).alias("m")
    )
    return best.select(F.col("m.index_file").alias("index_file")).filter(F.col("index_file").isNotNull())


def clean_line(line: Column) -> Column:
    """An index line without its trailing carriage return and surrounding
    white space (spaces, tabs, carriage returns)."""
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def index_urls(toc_index: DataFrame) -> DataFrame:
    """URLs of the latest index (bag semantics, blank lines dropped)."""
    latest = latest_index(toc_index)
    lines = toc_index.join(F.broadcast(latest), "index_file", "left_semi")
    return lines.select(clean_line(F.col("line")).alias("url")).filter(F.col("url") != "")


def all_index_urls(toc_index: DataFrame) -> DataFrame:
    """Distinct cleaned non-blank lines of every index file."""
    return (
        toc_index.select(clean_line(F.col("line")).alias("url"))
        .filter(F.col("url") != "")
        .distinct()
    )


# ---------------------------------------------------------------- fetches


def is_one_json_object(body: Column) -> Column:
    """True when ``body`` is exactly one JSON object, white space around it
    allowed.

    The JSON readers stop after the first complete value.  So the body is read
    as the only entry of an array and again with another entry behind it: text
    after the object is a parse error or changes one of the two lengths.  They
    also take single quotes, which ``from_json`` can be told to refuse."""
    length = lambda end: F.json_array_length(F.concat(F.lit("["), body, F.lit(end)))
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "bad"}
    parsed = F.from_json(body, "reporting_entity_name string, bad string", strict)
    whole = (length("]") == 1) & (length(",0]") == 2) & parsed["bad"].isNull()
    return F.coalesce(whole & body.rlike(r"^\s*\{"), F.lit(False))


def latest_success(toc_fetches: DataFrame) -> DataFrame:
    """Per URL, its latest status-200 fetch (ties: greatest body):
    url, fetched_at, body, ok (body is one JSON object).

    Aggregates ``max(struct(fetched_at, body))`` per URL; partial
    aggregation keeps one candidate per URL per task before the shuffle.
    """
    best = (
        toc_fetches.filter(F.col("http_status") == 200)
        .groupBy("url")
        .agg(F.max(F.struct("fetched_at", "body")).alias("f"))
    )
    return best.select(
        "url", F.col("f.fetched_at").alias("fetched_at"), F.col("f.body").alias("body")
    ).withColumn("ok", is_one_json_object(F.col("body")))


def received_documents(fetched: DataFrame) -> DataFrame:
    """What each fetch (url, http_status, body) brought: url, status, body.
    status is 'ok' for one JSON object, 'bad_json' for anything else received,
    'failed' (with a null body) when the request did not succeed."""
    got = F.coalesce(F.col("http_status") == 200, F.lit(False))
    status = F.when(~got, "failed").when(is_one_json_object(F.col("body")), "ok").otherwise("bad_json")
    return fetched.select("url", status.alias("status"), F.when(got, F.col("body")).alias("body"))


# ---------------------------------------------------------------- flattening


def toc_filename(url: Column) -> Column:
    """The URL with its query removed, last '/' segment, not decoded."""
    return last_segment(strip_query(url))


def flatten_toc(docs: DataFrame, url_col: str = "url", body_col: str = "body", carry: Sequence[str] = ()) -> DataFrame:
    """Flatten TOC documents (one row per URL occurrence with its body) into
    toc rows: per reporting_structure element, every plan paired with every
    file (in_network_files, then allowed_amount_file when present).

    The explodes are lateral (generate) operators: no shuffle, no cartesian
    product.  Absent or null arrays count as empty.  ``carry`` names
    input columns passed through after the TOC columns.
    """
    carry = list(carry)
    parsed = docs.select(
        F.col(url_col).alias("url"), F.from_json(F.col(body_col), TOC_DOCUMENT_SCHEMA).alias("d"), *carry
    )
    filename = toc_filename(F.col("url"))
    header = parsed.select(
        *carry,
        filename.alias("filename"),
        F.coalesce(F.col("d.reporting_entity_name"), F.lit("")).alias("entity_name"),
        F.coalesce(F.col("d.reporting_entity_type"), F.lit("")).alias("entity_type"),
        F.explode(F.col("d.reporting_structure")).alias("rs"),
    ).filter(F.col("rs").isNotNull())
    files = F.concat(
        F.coalesce(F.col("rs.in_network_files"), F.array()),
        F.array_compact(F.array(F.col("rs.allowed_amount_file"))),
    )
    plans = header.select(
        *carry, "filename", "entity_name", "entity_type",
        F.explode(F.col("rs.reporting_plans")).alias("p"),
        files.alias("files"),
    )
    pairs = plans.select(
        *carry, "filename", "entity_name", "entity_type", "p", F.explode("files").alias("f")
    )
    first = F.substring_index(F.col("filename"), "_", 1)
    return pairs.select(
        "filename",
        F.when(F.col("filename").contains("_"), ymd_date(first)).alias("date"),
        F.get(F.split(F.col("filename"), "_"), 1).alias("employer"),
        "entity_name",
        "entity_type",
        F.col("p.plan_name").alias("plan_name"),
        F.col("p.plan_id").alias("plan_id"),
        F.col("p.plan_id_type").alias("plan_id_type"),
        F.col("p.plan_market_type").alias("plan_market_type"),
        F.col("f.description").alias("description"),
        F.col("f.location").alias("location"),
        *carry,
    ).select(*TOC_COLUMNS, *carry)


def toc_rows(urls: DataFrame, toc_fetches: DataFrame) -> DataFrame:
    """TOC rows for a bag of URLs: each URL (repeats count again) takes its
    latest successful fetch; a URL without one, or whose body is not one
    JSON object, gives no rows."""
    fetched = latest_success(toc_fetches).filter("ok").select("url", "body")
    return flatten_toc(urls.join(fetched, "url"))


# ---------------------------------------------------------------- file keys


def location_file_keys(locations: DataFrame, col: str = "location") -> DataFrame:
    """Folder, decoded name, ASCII name, percent-encoded name and file key
    of each location: location, fd, fn, name, ascii_name, encoded_name,
    file_key."""
    loc = F.col(col)
    fd = query_param(loc, "fd")
    fn = query_param(loc, "fn")
    fallback = decode_query_value(last_segment(strip_query(loc)))
    name = F.coalesce(fn, fallback)
    return (
        locations.select(loc.alias("location"), fd.alias("fd"), fn.alias("fn"), name.alias("name"))
        .withColumn("ascii_name", ascii_name(F.col("name")))
        .withColumn("encoded_name", percent_encode(F.col("name")))
        .withColumn("file_key", file_stem(F.col("ascii_name")))
    )


def file_key(location: Column) -> Column:
    """The file key of one location, as ``location_file_keys`` gives it."""
    name = F.coalesce(query_param(location, "fn"), decode_query_value(last_segment(strip_query(location))))
    return file_stem(ascii_name(name))


def distinct_locations(toc: DataFrame) -> DataFrame:
    """Distinct non-null locations with the number of TOC rows naming them."""
    return (
        toc.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count("*").alias("n_rows"))
    )


def with_file_keys(toc: DataFrame) -> DataFrame:
    """TOC rows with the file key of their location.

    Keys are computed once per distinct location (many plans share a file)
    and joined back, instead of re-parsing the URL on every row.
    """
    keys = location_file_keys(toc.select("location").filter(F.col("location").isNotNull()).distinct())
    return toc.join(keys.select("location", "file_key"), "location", "left")


# ---------------------------------------------------------------- plan lookup


#: Of several plans that list a file, the greatest in this order counts.
PLAN_ORDER = ["date", "filename", "plan_id", "plan_id_type", "plan_market_type", "employer", "entity_name", "entity_type"]


def plan_metadata(toc: DataFrame) -> DataFrame:
    """One plan record per allowed-amount file key: fn, plan_id,
    plan_id_type, plan_market_type, employer, entity_name, entity_type.

    Of a key's rows the greatest by (date, filename, plan_id, plan_id_type,
    plan_market_type, employer, entity_name, entity_type) wins; nulls sort
    lowest, as in ``max(struct(...))``.
    """
    rows = with_file_keys(toc.filter(F.col("description") == ALLOWED_AMOUNT_DESCRIPTION))
    best = (
        rows.filter(F.col("file_key").isNotNull())
        .groupBy(F.col("file_key").alias("fn"))
        .agg(F.max(F.struct(*PLAN_ORDER)).alias("m"))
    )
    return best.select(
        "fn",
        *[F.col(f"m.{c}").alias(c) for c in ["plan_id", "plan_id_type", "plan_market_type", "employer", "entity_name", "entity_type"]],
    )


# ---------------------------------------------------------------- reports


def fetch_report(urls: DataFrame, toc_fetches: DataFrame) -> DataFrame:
    """For each distinct URL: status ('loaded', 'failed' or 'missing'),
    n_fetches (repeats counted) and last_status (status of the latest
    fetch, ties: greatest status)."""
    stats = toc_fetches.groupBy("url").agg(
        F.count("*").alias("n_fetches"),
        F.max(F.struct("fetched_at", "http_status")).alias("last"),
    )
    ok = latest_success(toc_fetches).select("url", "ok")
    joined = urls.select("url").distinct().join(stats, "url", "left").join(ok, "url", "left")
    n = F.coalesce(F.col("n_fetches"), F.lit(0)).cast("bigint")
    status = (
        F.when(n == 0, F.lit("missing"))
        .when(F.coalesce(F.col("ok"), F.lit(False)), F.lit("loaded"))
        .otherwise(F.lit("failed"))
    )
    return joined.select(
        "url", status.alias("status"), n.alias("n_fetches"), F.col("last.http_status").alias("last_status")
    )


# ---------------------------------------------------------------- TOC reports

IN_NETWORK_KEY_MARK = "_in-network-rates.json"


def shared_network_files(toc_keyed: DataFrame) -> DataFrame:
    """Per in-network file key: distinct employers, plans (plan_id,
    plan_name pairs with a non-null member), TOC documents and rows."""
    rows = toc_keyed.filter(F.col("file_key").isNotNull() & F.col("file_key").contains(IN_NETWORK_KEY_MARK))
    plan = F.when(
        F.col("plan_id").isNotNull() | F.col("plan_name").isNotNull(), F.struct("plan_id", "plan_name")
    )
    return rows.groupBy("file_key").agg(
        F.countDistinct("employer").alias("n_employers"),
        F.countDistinct(plan).alias("n_plans"),
        F.countDistinct("filename").alias("n_tocs"),
        F.count("*").alias("n_rows"),
    )


def employer_plan_file_counts(toc_keyed: DataFrame) -> DataFrame:
    """Per employer and date: TOC documents, plans, in-network and
    allowed-amount file keys listed."""
    loc = F.col("location")
    inn_key = F.when(loc.contains("_in-network-rates.json.gz"), F.col("file_key"))
    oon_key = F.when(loc.contains("_allowed-amounts.json.gz"), F.col("file_key"))
    return (
        toc_keyed.filter(F.col("employer").isNotNull())
        .groupBy("employer", "date")
        .agg(
            F.countDistinct("filename").alias("n_tocs"),
            F.countDistinct("plan_id").alias("n_plans"),
            F.countDistinct(inn_key).alias("n_in_network"),
            F.countDistinct(oon_key).alias("n_allowed"),
        )
    )


def plan_network_files(toc_keyed: DataFrame) -> DataFrame:
    """Plan x snapshot date x in-network file key, with distinct employers."""
    rows = toc_keyed.filter(
        F.col("plan_id").isNotNull()
        & F.col("location").contains("_in-network-rates.json.gz")
        & F.col("file_key").isNotNull()
    )
    return rows.groupBy("plan_id", "date", "file_key").agg(F.countDistinct("employer").alias("n_employers"))


def toc_snapshot_diff(toc_keyed: DataFrame) -> DataFrame:
    """File keys each employer's TOC added or removed between consecutive
    snapshot dates.

    Works on distinct (employer, date, key) sets: the previous date comes
    from a window over the employer's dates (a few rows per employer), and
    the set differences are anti joins.
    """
    dated = toc_keyed.filter(F.col("employer").isNotNull() & F.col("date").isNotNull())
    keys = dated.filter(F.col("file_key").isNotNull()).select("employer", "date", "file_key").distinct()
    dates = dated.select("employer", "date").distinct()
    w = Window.partitionBy("employer").orderBy("date")
    steps = dates.select("employer", "date", F.lag("date").over(w).alias("prev")).filter(F.col("prev").isNotNull())
    current = keys.join(steps, ["employer", "date"])
    added = current.join(
        keys.select("employer", F.col("date").alias("prev"), "file_key"), ["employer", "prev", "file_key"], "left_anti"
    ).select("employer", "date", "file_key", F.lit("added").alias("change"))
    before = keys.select("employer", F.col("date").alias("prev"), "file_key").join(steps, ["employer", "prev"])
    removed = before.join(keys, ["employer", "date", "file_key"], "left_anti").select(
        "employer", "date", "file_key", F.lit("removed").alias("change")
    )
    return added.unionByName(removed)


def employer_file_edges(toc_keyed: DataFrame) -> DataFrame:
    """Distinct (employer, file_key) links through in-network files."""
    return (
        toc_keyed.filter(
            F.col("employer").isNotNull()
            & F.col("file_key").isNotNull()
            & F.col("file_key").contains(IN_NETWORK_KEY_MARK)
        )
        .select("employer", "file_key")
        .distinct()
    )


# ---------------------------------------------------------------- reference SQL
# Plain SQL (DuckDB dialect) over the raw tables registered as views, stating
# what the jobs above return; tests compare the jobs with it.

LATEST_INDEX_SQL = r"""
SELECT index_file
FROM (SELECT DISTINCT index_file FROM toc_index)
ORDER BY right(regexp_replace(index_file, '\.[^.]*$', ''), 10) DESC, index_file DESC
LIMIT 1
"""

INDEX_URLS_SQL = r"""
WITH latest AS (""" + LATEST_INDEX_SQL + r"""),
cleaned AS (
  SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS url
  FROM toc_index WHERE index_file = (SELECT index_file FROM latest)
)
SELECT url FROM cleaned WHERE url <> ''
"""

# TOC rows of a bag of URLs given by the CTE ``urls``.
_TOC_ROWS_SQL = r"""
best AS (
  SELECT url, body FROM (
    SELECT url, body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS rn
    FROM toc_fetches WHERE http_status = 200)
  WHERE rn = 1 AND coalesce(json_type(CASE WHEN json_valid(body) THEN body ELSE 'null' END) = 'OBJECT', false)
),
docs AS (
  SELECT u.url,
         json_transform(CASE WHEN json_valid(b.body) THEN b.body ELSE '{}' END, '{"reporting_entity_name": "VARCHAR", "reporting_entity_type": "VARCHAR",
           "reporting_structure": [{"reporting_plans": [{"plan_name": "VARCHAR", "plan_id": "VARCHAR",
             "plan_id_type": "VARCHAR", "plan_market_type": "VARCHAR"}],
             "in_network_files": [{"description": "VARCHAR", "location": "VARCHAR"}],
             "allowed_amount_file": {"description": "VARCHAR", "location": "VARCHAR"}}]}') AS d
  FROM urls u JOIN best b USING (url)
),
structures AS (
  SELECT url, d.reporting_entity_name AS en, d.reporting_entity_type AS et, unnest(d.reporting_structure) AS rs FROM docs
),
plans AS (
  SELECT url, en, et, rs, unnest(rs.reporting_plans) AS p FROM structures WHERE rs IS NOT NULL
),
pairs AS (
  SELECT url, en, et, p,
         unnest(list_concat(coalesce(rs.in_network_files, []),
                CASE WHEN rs.allowed_amount_file IS NULL THEN [] ELSE [rs.allowed_amount_file] END)) AS f
  FROM plans
),
named AS (
  SELECT *, split_part(split_part(url, '?', 1), '/', -1) AS filename FROM pairs
)
SELECT filename,
       CASE WHEN strpos(filename, '_') > 0 AND regexp_matches(split_part(filename, '_', 1), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
            THEN CAST(try_strptime(split_part(filename, '_', 1), '%Y-%m-%d') AS DATE) END AS date,
       CASE WHEN strpos(filename, '_') > 0 THEN split_part(filename, '_', 2) END AS employer,
       coalesce(en, '') AS entity_name, coalesce(et, '') AS entity_type,
       p.plan_name, p.plan_id, p.plan_id_type, p.plan_market_type, f.description, f.location
FROM named
"""

TOC_INGEST_SQL = r"""
WITH urls AS (""" + INDEX_URLS_SQL + r"""),
""" + _TOC_ROWS_SQL

TOC_BACKFILL_SQL = r"""
WITH urls AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS url FROM toc_index
  WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
),
""" + _TOC_ROWS_SQL

DISTINCT_LOCATIONS_SQL = r"""
SELECT location, count(*) AS n_rows FROM (""" + TOC_BACKFILL_SQL + r""")
WHERE location IS NOT NULL GROUP BY location
"""

FETCH_REPORT_SQL = r"""
WITH urls AS (SELECT DISTINCT url FROM (""" + INDEX_URLS_SQL + r""")),
stats AS (
  SELECT url, count(*) AS n_fetches,
         max(CASE WHEN rn = 1 THEN http_status END) AS last_status
  FROM (SELECT url, http_status,
               row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, http_status DESC) AS rn
        FROM toc_fetches)
  GROUP BY url
),
best AS (
  SELECT url, coalesce(json_type(CASE WHEN json_valid(body) THEN body ELSE 'null' END) = 'OBJECT', false) AS ok FROM (
    SELECT url, body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS rn
    FROM toc_fetches WHERE http_status = 200)
  WHERE rn = 1
)
SELECT u.url,
       CASE WHEN coalesce(s.n_fetches, 0) = 0 THEN 'missing' WHEN coalesce(b.ok, false) THEN 'loaded' ELSE 'failed' END AS status,
       coalesce(s.n_fetches, 0) AS n_fetches, s.last_status
FROM urls u LEFT JOIN stats s USING (url) LEFT JOIN best b USING (url)
"""

# File keys of the distinct locations of the TOC rows given by CTE ``toc``.
_FILE_KEYS_SQL = r"""
locs AS (SELECT DISTINCT location FROM toc WHERE location IS NOT NULL),
raw_parts AS (
  SELECT location,
         list_filter(regexp_extract_all(location, '[?&]fd=([^&#]*)', 1), lambda x: trim(x) <> '')[1] AS fd_raw,
         list_filter(regexp_extract_all(location, '[?&]fn=([^&#]*)', 1), lambda x: trim(x) <> '')[1] AS fn_raw,
         split_part(split_part(location, '?', 1), '/', -1) AS seg_raw
  FROM locs
),
decoded AS (
  SELECT location,
         try(url_decode(replace(fd_raw, '+', ' '))) AS fd,
         try(url_decode(replace(fn_raw, '+', ' '))) AS fn,
         try(url_decode(replace(seg_raw, '+', ' '))) AS seg
  FROM raw_parts
),
named AS (SELECT location, fd, fn, coalesce(fn, seg) AS name FROM decoded),
keys AS (
  SELECT location, fd, fn, name,
         regexp_replace(name, '[^\x00-\x7F]', '', 'g') AS ascii_name,
         replace(replace(replace(replace(replace(replace(url_encode(name),
           '%3F', '?'), '%3D', '='), '%2F', '/'), '%3A', ':'), '%26', '&'), '%7E', '~') AS encoded_name
  FROM named
),
file_keys AS (
  SELECT *, regexp_replace(split_part(ascii_name, '/', -1), '^(.+)\.[^.]*$', '\1') AS file_key FROM keys
)
"""

TOC_WITH_FILE_KEYS_SQL = "WITH RECURSIVE toc AS (" + TOC_BACKFILL_SQL + "),\n" + _FILE_KEYS_SQL

LOCATION_FILE_KEYS_SQL = TOC_WITH_FILE_KEYS_SQL + r"""
SELECT location, fd, fn, name, ascii_name, encoded_name, file_key FROM file_keys
"""

PLAN_METADATA_SQL = TOC_WITH_FILE_KEYS_SQL + r"""
SELECT fn, plan_id, plan_id_type, plan_market_type, employer, entity_name, entity_type FROM (
  SELECT k.file_key AS fn, t.*,
         row_number() OVER (PARTITION BY k.file_key ORDER BY
           t.date DESC NULLS LAST, t.filename DESC NULLS LAST, t.plan_id DESC NULLS LAST,
           t.plan_id_type DESC NULLS LAST, t.plan_market_type DESC NULLS LAST, t.employer DESC NULLS LAST,
           t.entity_name DESC NULLS LAST, t.entity_type DESC NULLS LAST) AS rn
  FROM toc t JOIN file_keys k USING (location)
  WHERE t.description = 'allowed amount file' AND k.file_key IS NOT NULL)
WHERE rn = 1
"""

SHARED_NETWORK_FILES_SQL = TOC_WITH_FILE_KEYS_SQL + r"""
SELECT k.file_key,
       count(DISTINCT t.employer) AS n_employers,
       count(DISTINCT CASE WHEN t.plan_id IS NOT NULL OR t.plan_name IS NOT NULL THEN row(t.plan_id, t.plan_name) END) AS n_plans,
       count(DISTINCT t.filename) AS n_tocs,
       count(*) AS n_rows
FROM toc t JOIN file_keys k USING (location)
WHERE k.file_key IS NOT NULL AND strpos(k.file_key, '_in-network-rates.json') > 0
GROUP BY k.file_key
"""

EMPLOYER_PLAN_FILE_COUNTS_SQL = TOC_WITH_FILE_KEYS_SQL + r"""
SELECT t.employer, t.date,
       count(DISTINCT t.filename) AS n_tocs,
       count(DISTINCT t.plan_id) AS n_plans,
       count(DISTINCT CASE WHEN strpos(t.location, '_in-network-rates.json.gz') > 0 THEN k.file_key END) AS n_in_network,
       count(DISTINCT CASE WHEN strpos(t.location, '_allowed-amounts.json.gz') > 0 THEN k.file_key END) AS n_allowed
FROM toc t LEFT JOIN file_keys k USING (location)
WHERE t.employer IS NOT NULL
GROUP BY t.employer, t.date
"""

PLAN_NETWORK_FILES_SQL = TOC_WITH_FILE_KEYS_SQL + r"""
SELECT t.plan_id, t.date, k.file_key, count(DISTINCT t.employer) AS n_employers
FROM toc t JOIN file_keys k USING (location)
WHERE t.plan_id IS NOT NULL AND strpos(t.location, '_in-network-rates.json.gz') > 0 AND k.file_key IS NOT NULL
GROUP BY t.plan_id, t.date, k.file_key
"""

TOC_SNAPSHOT_DIFF_SQL = TOC_WITH_FILE_KEYS_SQL + r""",
dated AS (SELECT t.employer, t.date, k.file_key FROM toc t LEFT JOIN file_keys k USING (location)
          WHERE t.employer IS NOT NULL AND t.date IS NOT NULL),
sets AS (SELECT DISTINCT employer, date, file_key FROM dated WHERE file_key IS NOT NULL),
steps AS (
  SELECT employer, date, prev FROM (
    SELECT employer, date, lag(date) OVER (PARTITION BY employer ORDER BY date) AS prev
    FROM (SELECT DISTINCT employer, date FROM dated))
  WHERE prev IS NOT NULL
)
SELECT s.employer, s.date, c.file_key, 'added' AS change
FROM steps s JOIN sets c ON c.employer = s.employer AND c.date = s.date
WHERE NOT EXISTS (SELECT 1 FROM sets p WHERE p.employer = s.employer AND p.date = s.prev AND p.file_key = c.file_key)
UNION ALL
SELECT s.employer, s.date, p.file_key, 'removed' AS change
FROM steps s JOIN sets p ON p.employer = s.employer AND p.date = s.prev
WHERE NOT EXISTS (SELECT 1 FROM sets c WHERE c.employer = s.employer AND c.date = s.date AND c.file_key = p.file_key)
"""

EMPLOYER_NETWORK_CLUSTERS_SQL = TOC_WITH_FILE_KEYS_SQL + r""",
links AS (
  SELECT DISTINCT t.employer, k.file_key FROM toc t JOIN file_keys k USING (location)
  WHERE t.employer IS NOT NULL AND k.file_key IS NOT NULL AND strpos(k.file_key, '_in-network-rates.json') > 0
),
edges AS (SELECT DISTINCT a.employer AS a, b.employer AS b FROM links a JOIN links b USING (file_key)),
reach(a, b) AS (
  SELECT DISTINCT employer, employer FROM links
  UNION
  SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a
)
SELECT a AS employer, min(b) AS cluster, count(DISTINCT b) AS size FROM reach GROUP BY a
"""
