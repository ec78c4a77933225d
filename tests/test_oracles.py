"""Jobs whose result plain SQL states, compared with DuckDB on each data set."""

from __future__ import annotations

import pytest

from pricelens import jobs
from pricelens.operators import downloads, landing, toc
from tests.oracle import assert_same_rows

CASES = {
    "toc_latest_index": toc.LATEST_INDEX_SQL,
    "toc_index_urls": toc.INDEX_URLS_SQL,
    "toc_ingest": toc.TOC_INGEST_SQL,
    "toc_backfill": toc.TOC_BACKFILL_SQL,
    "distinct_locations": toc.DISTINCT_LOCATIONS_SQL,
    "toc_fetch_report": toc.FETCH_REPORT_SQL,
    "location_file_keys": toc.LOCATION_FILE_KEYS_SQL,
    "plan_metadata": toc.PLAN_METADATA_SQL,
    "shared_network_files": toc.SHARED_NETWORK_FILES_SQL,
    "employer_plan_file_counts": toc.EMPLOYER_PLAN_FILE_COUNTS_SQL,
    "plan_network_files": toc.PLAN_NETWORK_FILES_SQL,
    "toc_snapshot_diff": toc.TOC_SNAPSHOT_DIFF_SQL,
    "employer_network_clusters": toc.EMPLOYER_NETWORK_CLUSTERS_SQL,
    "oon_download_plan": downloads.OON_DOWNLOAD_PLAN_SQL,
    "inn_download_plan": downloads.INN_DOWNLOAD_PLAN_SQL,
    "download_requests": downloads.DOWNLOAD_REQUESTS_SQL,
    "pending_inn_count": downloads.PENDING_INN_COUNT_SQL,
    "download_name_conflicts": downloads.DOWNLOAD_NAME_CONFLICTS_SQL,
    "landing_inventory": landing.LANDING_INVENTORY_SQL,
    "identical_landed_files": landing.IDENTICAL_LANDED_FILES_SQL,
    "redownloaded_files": landing.REDOWNLOADED_FILES_SQL,
    "late_landed_files": landing.LATE_LANDED_FILES_SQL,
}


@pytest.mark.parametrize("which", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name, which):
    folder = str(data_dir / which)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, CASES[name])
