"""Session settings and the shared work folder.

Intermediate results that must survive executor loss (staged document
sections, ledgers, merged tables) are written under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for the loader jobs.  AQE re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Staged sections (a handful per task) are written side by side, without
    # sorting their text by section first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Arrow batches for the splitter: a batch holds whole files' bytes.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply ``RECOMMENDED_CONF`` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the session names none: jobs that stage
    data need a folder every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


#: Work folders handed out by this process.
_made_here: set[str] = set()


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/pricelens/{name}-{uuid.uuid4().hex[:12]}"
    _made_here.add(folder)
    return folder


def require_own_folder(folder: str) -> None:
    """Raise ``ValueError`` unless ``folder`` is, or lies in, a work folder of this
    run: nowhere else may a job replace or remove files."""
    path = folder.rstrip("/")
    if ".." in path.split("/") or not any(path == own or path.startswith(own + "/") for own in _made_here):
        raise ValueError(f"not a folder that this run made: {folder}")
