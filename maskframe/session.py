"""Session helpers: a tuned local session for tests and scripts, and the shared work folder.

Jobs that cut lineage or keep state (checkpoints, written tables, stream progress) put them under
the folder the cluster names in ``spark.checkpoint.dir``.  Only when no folder is configured and
Spark runs in local mode do we make a private temporary one, as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "maskframe") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, Arrow, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        # Rasters are wide rows (about 80 KB each); keep reader and Arrow batches small.
        .config("spark.sql.parquet.columnarReaderBatchSize", "256")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
    )
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses the SparkContext checkpoint folder, else ``spark.checkpoint.dir``.  When neither is set
    and the master is local, a fresh temporary folder is created and registered; on a cluster
    without a configured folder this raises, because a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="maskframe-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path for one job's written output under the shared work folder."""
    base = work_dir(spark)
    return os.path.join(base, "tables", f"{name}-{uuid.uuid4().hex[:12]}")
