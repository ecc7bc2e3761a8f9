"""Session settings the jobs rely on, and the shared checkpoint folder.

Jobs cut lineage with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting (a test or
a laptop run) gets a fresh folder of its own; on a cluster the setting is required,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings for the warehouse jobs: adaptive execution with skew-join splitting and
# partition coalescing towards 256 MB shuffle partitions (set spark.sql.shuffle.partitions
# high for large inputs and let coalescing reduce it) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of generated keys and upserts once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "salesmart", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Rows that a shuffle of a load brings to one task, about.
ROWS_PER_TASK = 1_000_000


@contextmanager
def shuffles_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Inside, shuffles are split finely enough for a table of ``rows`` rows.

    Sums and sorts hold a task's share of the rows in memory. With a fixed number of
    partitions that share grows with the table, until it spills to disk. Adaptive execution
    joins small partitions again, but not beyond a size that fits one task. Files are read in
    small parts for the same reason: sums begin in the tasks that read them. The session's own
    settings return afterwards.
    """
    partitions = "spark.sql.shuffle.partitions"
    settings = {
        partitions: str(max(int(spark.conf.get(partitions)), -(-rows // ROWS_PER_TASK))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
        "spark.sql.files.maxPartitionBytes": "16m",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-checkpoints-"))
    return sc.getCheckpointDir()
