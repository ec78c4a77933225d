"""Reports over the flat tables (allowed_amounts, in_network_rates,
provider_references).

All are declarative aggregations: Spark computes partial aggregates in
each task before the shuffle, so hot keys (a billing code with a tenth of
the rows, a TIN with a tenth of the groups) cost one partial row per task,
not a skewed partition of raw rows.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import sys

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import iso_date
from pricelens.operators.joins import broadcast_if_small, dealt_out
from pricelens.sources.splitter import ship_by_value

# ------------------------------------------------------------------ helpers


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of k rows per partition, so nothing close to the whole table is sorted
    or moved; the rank window then runs over at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ------------------------------------------------------------------ allowed amounts


def oon_billed_allowed_by_employer_code(rows: DataFrame) -> DataFrame:
    """Per employer and billing code: rows, files, billed and allowed sums."""
    return rows.groupBy("employer", "billing_code").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("fn").alias("n_files"),
        F.sum("billed_charge").alias("billed"),
        F.sum("allowed_amount").alias("allowed"),
    )


def oon_allowed_ratio_by_class(rows: DataFrame) -> DataFrame:
    """Allowed / billed per billing class and first service code."""
    both = rows.filter(F.col("billed_charge").isNotNull() & F.col("allowed_amount").isNotNull())
    agg = both.groupBy("billing_class", "service_code").agg(
        F.count("*").alias("n_rows"),
        F.sum("billed_charge").alias("billed"),
        F.sum("allowed_amount").alias("allowed"),
    )
    return agg.withColumn("ratio", F.when(F.col("billed") != 0, F.col("allowed") / F.col("billed")))


def top_tins_by_oon_billed(rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` TINs with the largest billed charges (ties: TIN text)."""
    per_tin = rows.filter(F.col("tin_value").isNotNull()).groupBy("tin_value").agg(
        F.coalesce(F.sum("billed_charge"), F.lit(0.0)).alias("billed"), F.count("*").alias("n_rows")
    )
    ranked = top_k(per_tin, k, [F.col("billed").desc(), F.col("tin_value").asc()])
    return ranked.select("rank", "tin_value", "billed", "n_rows")


def oon_rows_per_plan(rows: DataFrame) -> DataFrame:
    """Rows, files, employers and amount sums per plan."""
    return rows.groupBy("plan_id", "plan_id_type").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("fn").alias("n_files"),
        F.countDistinct("employer").alias("n_employers"),
        F.sum("billed_charge").alias("billed"),
        F.sum("allowed_amount").alias("allowed"),
    )


def oon_npi_billed(rows: DataFrame) -> DataFrame:
    """Billing per NPI; a row counts once for each distinct NPI it lists."""
    per_npi = rows.select(
        F.explode(F.array_distinct("npi_lst")).alias("npi"), "billed_charge", "allowed_amount"
    )
    return per_npi.groupBy("npi").agg(
        F.count("*").alias("n_rows"), F.sum("billed_charge").alias("billed"), F.sum("allowed_amount").alias("allowed")
    )


def oon_service_code_mix(rows: DataFrame) -> DataFrame:
    """Rows and allowed sums per billing class and place-of-service code;
    a row counts once for each distinct code it lists."""
    per_code = rows.select(
        "billing_class", F.explode(F.array_distinct("service_code_lst")).alias("service_code"), "allowed_amount"
    )
    return per_code.groupBy("billing_class", "service_code").agg(
        F.count("*").alias("n_rows"), F.sum("allowed_amount").alias("allowed")
    )


# ------------------------------------------------------------------ in-network rates


def billing_code_rate_stats(rates: DataFrame) -> DataFrame:
    """Count, files, min, max and mean rate per code type, code and class."""
    return (
        rates.filter(F.col("negotiated_rate").isNotNull())
        .groupBy("billing_code_type", "billing_code", "billing_class")
        .agg(
            F.count("*").alias("n_rows"),
            F.countDistinct("source").alias("n_sources"),
            F.min("negotiated_rate").alias("min_rate"),
            F.max("negotiated_rate").alias("max_rate"),
            F.avg("negotiated_rate").alias("mean_rate"),
        )
    )


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def billing_code_rate_quantiles(rates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate rate deciles and quartiles per billing code.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    and per task (rank error about 1/accuracy of the group size) and returns
    values that occur in the group; the exact count rides along.
    """
    agg = (
        rates.filter(F.col("negotiated_rate").isNotNull())
        .groupBy("billing_code")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("negotiated_rate", QUANTILES, accuracy).alias("q"),
        )
    )
    names = ["p10", "p25", "p50", "p75", "p90"]
    return agg.select("billing_code", "n_rows", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def top_codes_by_rate_rows(rates: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` billing codes with the most rate rows (ties: code text)."""
    per_code = rates.filter(F.col("billing_code").isNotNull()).groupBy("billing_code").agg(
        F.count("*").alias("n_rows")
    )
    ranked = top_k(per_code, k, [F.col("n_rows").desc(), F.col("billing_code").asc()])
    return ranked.select("rank", "billing_code", "n_rows")


def rate_expiration_audit(rates: DataFrame, as_of: _dt.date = _dt.date(2025, 1, 1)) -> DataFrame:
    """Per file: rate rows, rows expired before ``as_of`` (readable
    yyyy-MM-dd dates only) and rows with a null or unreadable date."""
    d = iso_date(F.col("expiration_date"))
    return rates.groupBy("source").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(d < F.lit(as_of), 1)).alias("n_expired"),
        F.count(F.when(d.isNull(), 1)).alias("n_unreadable"),
    )


def in_network_rate_dedupe(rates: DataFrame) -> DataFrame:
    """Identical rate rows collapsed to one, with the number of copies."""
    cols = list(rates.columns)
    return rates.groupBy(*cols).agg(F.count("*").alias("n_copies"))


def provider_group_canonical(refs: DataFrame) -> DataFrame:
    """Provider groups by TIN and sorted distinct NPI set, wherever published."""
    canon = refs.select(
        "tin_type", "tin_value", F.array_sort(F.array_distinct("npi_lst")).alias("npis"), "source"
    )
    return canon.groupBy("tin_type", "tin_value", "npis").agg(
        F.countDistinct("source").alias("n_sources"),
        F.count("*").alias("n_rows"),
        F.min("source").alias("min_source"),
    )


def rates_with_groups(rates: DataFrame, refs: DataFrame) -> DataFrame:
    """Rate rows matched to provider groups of the same file
    (provider_reference = provider_group_id), one row per matching pair.

    A hot reference (one id used by most rates of a large file) is a skewed
    join key; adaptive execution splits such partitions of the rate side
    while each key's group rows stay small.  The groups, far fewer than the rates, are
    hashed: a task then holds its share of them and never sorts its rates.
    """
    groups = refs.select(
        "source", F.col("provider_group_id").alias("provider_reference"), "tin_value", "npi_lst"
    )
    return rates.join(groups.hint("shuffle_hash"), ["source", "provider_reference"])


def rates_with_providers(rates: DataFrame, refs: DataFrame) -> DataFrame:
    """One row per matching (rate, group) pair and NPI of the group; a group
    without NPIs gives one row with null npi."""
    pairs = rates_with_groups(rates, refs)
    return pairs.select(
        "source", "billing_code", "billing_class", "negotiated_type", "negotiated_rate", "tin_value",
        F.explode_outer("npi_lst").alias("npi"),
    )


def rates_per_reference(rates: DataFrame, by: list[str]) -> DataFrame:
    """Rates summed up per file, provider reference and ``by`` columns: n_rows,
    n_rates and sum_rate (rates that are not null), min_rate, max_rate.

    Reports per provider join these few rows to the provider groups, instead of
    every rate row.
    """
    rate = F.col("negotiated_rate")
    return rates.groupBy("source", "provider_reference", *by).agg(
        F.count("*").alias("n_rows"), F.count(rate).alias("n_rates"), F.sum(rate).alias("sum_rate"),
        F.min(rate).alias("min_rate"), F.max(rate).alias("max_rate"),
    )


def _per_npi(summed: DataFrame, refs: DataFrame) -> DataFrame:
    """Summed rates matched to every non-null NPI of their provider groups."""
    return rates_with_groups(summed, refs).withColumn("npi", F.explode("npi_lst")).filter(F.col("npi").isNotNull())


def distinct_npis_per_code(rates: DataFrame, refs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact (rate row, provider) pairs and approximate distinct NPIs per
    billing code (HyperLogLog++ with relative standard deviation ``rsd``)."""
    return _per_npi(rates_per_reference(rates, ["billing_code"]), refs).groupBy("billing_code").agg(
        F.sum("n_rows").alias("n_rate_rows"), F.approx_count_distinct("npi", rsd).alias("n_npis")
    )


def npi_code_rates(rates: DataFrame, refs: DataFrame) -> DataFrame:
    """Per NPI and billing code: rates, TINs billed under, rate range.

    The codes of a provider reference travel to its NPIs as one row, with an array
    for each column, and are spread out there: rows per NPI and code are never
    shuffled.
    """
    summed = rates_per_reference(rates, ["billing_code"]).filter(F.col("n_rates") > 0)
    columns = ["billing_code", "n_rates", "min_rate", "max_rate"]
    priced = summed.groupBy("source", "provider_reference").agg(F.collect_list(F.struct(*columns)).alias("codes"))
    priced = priced.select("source", "provider_reference", *[F.col(f"codes.{c}").alias(c) for c in columns])
    per_npi = dealt_out(_per_npi(priced, refs).select("npi", "tin_value", *columns), "npi")
    return per_npi.select("npi", "tin_value", F.inline(F.arrays_zip(*columns))).groupBy("npi", "billing_code").agg(
        F.sum("n_rates").alias("n_rows"),
        F.countDistinct("tin_value").alias("n_tins"),
        F.min("min_rate").alias("min_rate"),
        F.max("max_rate").alias("max_rate"),
    )


def tin_rate_summary(rates: DataFrame, refs: DataFrame) -> DataFrame:
    """Per TIN over matching (rate, group) pairs: codes, pairs, files and
    rate range."""
    pairs = rates_with_groups(rates_per_reference(rates, ["billing_code"]), refs)
    return pairs.groupBy("tin_value").agg(
        F.countDistinct("billing_code").alias("n_codes"),
        F.sum("n_rows").alias("n_rows"),
        F.countDistinct("source").alias("n_sources"),
        F.min("min_rate").alias("min_rate"),
        F.max("max_rate").alias("max_rate"),
    )


def rate_changes_by_snapshot(rates: DataFrame, refs: DataFrame) -> DataFrame:
    """Mean rate per (billing code, class, TIN) and snapshot date, with the
    previous date's mean and the relative change.

    The window runs over the aggregated (key, date) rows: a key has one row
    per snapshot date, so partitions stay small even for hot keys.  Both the means
    and the window use one shuffle by key.
    """
    token = F.substring_index(F.col("source"), "_", 1)
    summed = rates_per_reference(rates, ["billing_code", "billing_class"]).filter(F.col("n_rates") > 0)
    dated = summed.withColumn("date", F.when(F.col("source").contains("_"), iso_date(token))).filter(
        F.col("date").isNotNull()
    )
    key = ["billing_code", "billing_class", "tin_value"]
    pairs = rates_with_groups(dated, refs).select(*key, "date", "sum_rate", "n_rates")
    means = dealt_out(pairs, *key).groupBy(*key, "date").agg(
        (F.sum("sum_rate") / F.sum("n_rates")).alias("mean")
    )
    w = Window.partitionBy(*key).orderBy("date")
    with_prev = means.select(
        *key, "date", F.lag("date").over(w).alias("prev_date"), F.lag("mean").over(w).alias("prev_mean"), "mean"
    ).filter(F.col("prev_date").isNotNull())
    change = F.when(F.col("prev_mean") != 0, F.col("mean") / F.col("prev_mean") - 1)
    return with_prev.select(*key, "date", "prev_date", "prev_mean", "mean", change.alias("change"))


#: Largest size of the employers' file lists that every task may get whole.
FILE_LISTS_BYTES = 256 << 20

RATE_GROUP = ["billing_code_type", "billing_code", "billing_class", "negotiated_type"]


def rate_outliers(rates: DataFrame, factor: float = 10.0) -> DataFrame:
    """Negotiated rates more than ``factor`` times above or below the median of
    their billing code, code type, class and negotiated type.

    The median is the exact lower middle rate.  It comes from counts per
    distinct rate, summed from both ends, so a task streams over the distinct
    prices of a code and never over its rows.
    """
    rate = F.col("negotiated_rate")
    group = F.struct(*RATE_GROUP).alias("rate_group")
    per_file = rates.filter(rate.isNotNull()).groupBy("source", group, rate).agg(F.count("*").alias("n_rows")).checkpoint()
    counts = per_file.groupBy("rate_group", "negotiated_rate").agg(F.sum("n_rows").alias("n"))
    by_group = Window.partitionBy("rate_group")
    up = F.sum("n").over(by_group.orderBy(rate).rowsBetween(Window.unboundedPreceding, 0))
    down = F.sum("n").over(by_group.orderBy(rate.desc()).rowsBetween(Window.unboundedPreceding, 0))
    upper_half = counts.select("rate_group", "negotiated_rate", "n", up.alias("up"), down.alias("down")).filter(
        F.col("up") + F.col("n") >= F.col("down")
    )
    medians = upper_half.groupBy("rate_group").agg(F.min("negotiated_rate").alias("median_rate"))
    far = (rate > F.lit(factor) * F.col("median_rate")) | (F.lit(factor) * rate < F.col("median_rate"))
    return per_file.join(medians, "rate_group").filter(far).select(
        "source", *[F.col(f"rate_group.{c}").alias(c) for c in RATE_GROUP], "negotiated_rate", "n_rows", "median_rate"
    )


def employer_code_rates(employer_files: DataFrame, rates: DataFrame) -> DataFrame:
    """What each employer's networks pay per billing code.  ``employer_files``
    holds distinct (employer, file_key) pairs; rates are summed up per file
    before they are joined to the employers that use it.

    The sums are dealt out by code and every task gets the employers' file lists, so
    rows per employer, file and code are never shuffled."""
    rate = F.col("negotiated_rate")
    per_file = rates.filter(rate.isNotNull()).groupBy(F.col("source").alias("file_key"), *RATE_GROUP).agg(
        F.count("*").alias("n"), F.sum(rate).alias("total"), F.min(rate).alias("lo"), F.max(rate).alias("hi")
    )
    offered = dealt_out(per_file, *RATE_GROUP).join(broadcast_if_small(employer_files, FILE_LISTS_BYTES), "file_key")
    return offered.groupBy("employer", *RATE_GROUP).agg(
        F.count("*").alias("n_files"), F.sum("n").alias("n_rows"), F.min("lo").alias("min_rate"),
        F.max("hi").alias("max_rate"), (F.sum("total") / F.sum("n")).alias("mean_rate"),
    )


def cheapest_providers(employer_files: DataFrame, rates: DataFrame, refs: DataFrame, k: int = 10) -> DataFrame:
    """For each employer, billing code and class, the ``k`` TINs with the lowest rate
    in the employer's files (ties: smallest TIN).  Percentages are not amounts and
    stay out.

    Rates shrink to one minimum per file, code and TIN before employers are joined.
    A TIN with ``k`` others before it in a file has them before it for every employer
    that uses the file, so only a file's first ``k`` are handed to its employers.
    Rows are dealt out by code once; all that follows stays within a code.
    """
    code = ["billing_code_type", "billing_code", "billing_class"]
    amounts = rates.filter(F.col("negotiated_rate").isNotNull() & ~F.col("negotiated_type").eqNullSafe("percentage"))
    lowest = amounts.groupBy("source", "provider_reference", *code).agg(F.min("negotiated_rate").alias("rate"))
    tins = refs.filter(F.col("tin_value").isNotNull()).select(
        "source", F.col("provider_group_id").alias("provider_reference"), "tin_value"
    ).distinct()
    per_file = dealt_out(lowest.join(tins, ["source", "provider_reference"]), *code).groupBy(
        F.col("source").alias("file_key"), *code, "tin_value"
    ).agg(F.min("rate").alias("rate"))
    place = F.row_number().over(Window.partitionBy("file_key", *code).orderBy("rate", "tin_value"))
    first = per_file.withColumn("place", place).filter(F.col("place") <= k).drop("place")
    offered = first.join(broadcast_if_small(employer_files), "file_key").groupBy("employer", *code, "tin_value").agg(F.min("rate").alias("min_rate"))
    rank = F.row_number().over(Window.partitionBy("employer", *code).orderBy("min_rate", "tin_value"))
    return offered.withColumn("rank", rank).filter(F.col("rank") <= k).select("employer", *code, "rank", "tin_value", "min_rate")


def oon_claims_of_network_providers(rates: DataFrame, refs: DataFrame, oon_rows: DataFrame) -> DataFrame:
    """Out-of-network payments to providers who hold an in-network rate for the
    same billing code, against the range of those rates.  Percentages are not
    amounts and stay out.

    Rates are matched only to the NPIs and codes that were paid out of network.
    Merge joins are named because sizes guessed from stored files are far below
    those of the lists, which would then pass through the driver."""
    amounts = rates.filter(
        F.col("billing_code").isNotNull() & F.col("negotiated_rate").isNotNull()
        & ~F.col("negotiated_type").eqNullSafe("percentage")
    )
    npis = F.array_distinct(F.transform("npi_lst", lambda n: F.substring(n, 1, 10)))
    paid = (
        oon_rows.filter(F.col("billing_code").isNotNull() & F.col("allowed_amount").isNotNull())
        .select(F.explode(npis).alias("npi"), "billing_code", "allowed_amount")
        .groupBy("npi", "billing_code", "allowed_amount").agg(F.count("*").alias("n"))
    ).checkpoint()
    paid_codes = paid.groupBy("npi").agg(F.collect_set("billing_code").alias("paid_codes"))
    providers = refs.select(
        "source", F.col("provider_group_id").alias("provider_reference"), F.explode("npi_lst").alias("npi")
    ).distinct().join(paid_codes.hint("merge"), "npi")
    held = (
        rates_per_reference(amounts, ["billing_code"]).join(providers.hint("merge"), ["source", "provider_reference"])
        .filter(F.array_contains("paid_codes", F.col("billing_code")))
        .groupBy("npi", "billing_code").agg(F.min("min_rate").alias("min_rate"), F.max("max_rate").alias("max_rate"))
    )
    return paid.join(held.hint("merge"), ["npi", "billing_code"]).groupBy("npi", "billing_code").agg(
        F.sum("n").alias("oon_rows"),
        F.sum(F.col("n") * F.col("allowed_amount")).alias("allowed"),
        F.first("min_rate").alias("min_rate"),
        F.first("max_rate").alias("max_rate"),
        F.sum(F.when(F.col("allowed_amount") > F.col("max_rate"), F.col("n")).otherwise(0)).alias("n_above"),
    )


def reference_integrity(rates: DataFrame, defined: DataFrame) -> DataFrame:
    """(source, provider_reference) of rate rows naming no provider group
    defined in the same file, with their row counts.

    Rates are counted per key first, so the anti join moves one row per
    key instead of every rate row.
    """
    counts = rates.groupBy("source", "provider_reference").agg(F.count("*").alias("n_rows"))
    ids = defined.select("source", F.col("provider_group_id").alias("provider_reference")).distinct()
    return counts.join(ids, ["source", "provider_reference"], "left_anti")


def json_value_digest(text: str) -> str:
    """SHA-256 of a JSON text's value: key order, white space and the way a
    number is written (``100``, ``1e2``) make no difference."""
    def number(digits: str):
        value = float(digits)
        return int(value) if value.is_integer() else value

    def whole(digits: str):
        return int(digits) if len(digits) < 4000 else digits  # longer ones than int() reads stay text

    value = json.loads(text, parse_float=number, parse_int=whole)
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()


def duplicate_items(items: DataFrame) -> DataFrame:
    """Items published more than once within a file, compared as parsed
    JSON values: source, first_ordinal, billing_code, n_copies.

    Each item is reduced to a digest of its value, so the shuffle moves
    64-character keys, not item text.
    """
    ship_by_value(sys.modules[__name__])

    @F.pandas_udf("string")
    def digest(elements: pd.Series) -> pd.Series:
        return elements.map(json_value_digest)

    keyed = items.select(
        "source", "ordinal", digest("element").alias("digest"),
        F.get_json_object("element", "$.billing_code").alias("billing_code"),
    )
    groups = keyed.groupBy("source", "digest").agg(
        F.count("*").alias("n_copies"), F.min(F.struct("ordinal", "billing_code")).alias("first")
    ).filter(F.col("n_copies") >= 2)
    return groups.select(
        "source", F.col("first.ordinal").alias("first_ordinal"), F.col("first.billing_code").alias("billing_code"), "n_copies"
    )


# ------------------------------------------------------------------ both tables


def in_vs_out_of_network(rates: DataFrame, oon_rows: DataFrame) -> DataFrame:
    """Per billing code present in both: in-network rate count and mean,
    allowed-amount count and mean, and their ratio."""
    inn = (
        rates.filter(F.col("negotiated_rate").isNotNull() & F.col("billing_code").isNotNull())
        .groupBy("billing_code")
        .agg(F.count("*").alias("in_rows"), F.avg("negotiated_rate").alias("in_mean"))
    )
    oon = (
        oon_rows.filter(F.col("allowed_amount").isNotNull() & F.col("billing_code").isNotNull())
        .groupBy("billing_code")
        .agg(F.count("*").alias("oon_rows"), F.avg("allowed_amount").alias("oon_mean"))
    )
    both = inn.join(oon, "billing_code")
    ratio = F.when(F.col("in_mean") != 0, F.col("oon_mean") / F.col("in_mean"))
    return both.select("billing_code", "in_rows", "in_mean", "oon_rows", "oon_mean", ratio.alias("ratio"))


def billing_code_catalog(rates: DataFrame, oon_rows: DataFrame) -> DataFrame:
    """Billing codes of both tables with their most common name (ties:
    smallest text), the number of distinct names and rows per table."""
    cols = ["billing_code_type", "billing_code", "name"]
    both = rates.select(*cols, F.lit(1).alias("inn"), F.lit(0).alias("oon")).unionByName(
        oon_rows.select(*cols, F.lit(0).alias("inn"), F.lit(1).alias("oon"))
    ).filter(F.col("billing_code").isNotNull())
    per_name = both.groupBy(*cols).agg(
        F.count("*").alias("n"), F.sum("inn").alias("inn"), F.sum("oon").alias("oon")
    )
    named = F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("name").alias("name")))
    return per_name.groupBy("billing_code_type", "billing_code").agg(
        F.min(named).getField("name").alias("name"),
        F.count("name").alias("n_names"),
        F.sum("inn").cast("bigint").alias("in_network_rows"),
        F.sum("oon").cast("bigint").alias("oon_rows"),
    )


TEN_DIGITS = r"^[0-9]{10}\z"


def npi_format_report(refs: DataFrame, oon_rows: DataFrame) -> DataFrame:
    """NPIs, as loaded, that are not exactly ten ASCII digits, per origin."""
    inn = refs.select(F.lit("in_network").alias("origin"), F.explode("npi_lst").alias("npi"))
    oon = oon_rows.select(F.lit("allowed_amounts").alias("origin"), F.explode("npi_lst").alias("npi"))
    bad = inn.unionByName(oon).filter(F.col("npi").isNull() | ~F.col("npi").rlike(TEN_DIGITS))
    return bad.groupBy("origin", "npi").agg(F.count("*").alias("n"))
