"""Session settings and the shared working folder for stored tables.

Jobs never create their own session; callers pass one. :func:`local_session`
is a convenience for tests and command-line runs on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library relies on. Adaptive execution re-plans
# joins from runtime sizes (broadcasting a side only when it is measured to be
# small) and splits skewed shuffle partitions, e.g. the placement exam that
# carries a tenth of all answers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "examlens") -> SparkSession:
    """A local session with the recommended settings and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and the tables jobs write.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set
    on the context); on a cluster it must name storage every executor can
    reach. Only a local-mode session with neither gets a fresh folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="examlens-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
