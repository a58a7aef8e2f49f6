"""Where jobs keep their tables and checkpoints.

All files a job writes live below one shared folder: the cluster's
``spark.checkpoint.dir``.  A session without that setting (a laptop, a test)
gets a fresh private folder, which is then also used as the checkpoint
directory.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "supportlake.lake.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lake tables of this session."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    own = tempfile.mkdtemp(prefix="supportlake-")
    sc.setCheckpointDir(own)
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory."""
    return work_dir(spark)


def lake_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Root of the lake tables built from the input folder ``source_dir``.

    ``supportlake.lake.dir`` overrides the location.  Otherwise each input
    folder gets its own lake below the work folder, so two data sets never
    mix partitions of the same table.
    """
    try:
        explicit = spark.conf.get(LAKE_DIR_CONF)
    except Exception:
        explicit = None
    base = explicit.rstrip("/") if explicit else work_dir(spark) + "/lake"
    if source_dir is None:
        return base
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    qualified = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    tag = hashlib.sha1(qualified.encode("utf-8")).hexdigest()[:12]
    return f"{base}/{tag}"
