"""Session helpers: building a session and finding shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tagweave", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the tagging jobs.

    Adaptive execution stays on so shuffle partition counts and skewed joins
    are re-planned at run time; the session time zone is pinned to UTC so that
    epoch conversions do not depend on the machine that runs the job.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged tables, checkpoints and job outputs.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (a
    shared file system every executor can reach); a cluster session without
    it is refused, as a machine-local folder would not be visible to other
    executors.  Only a local-mode session without a setting, as in tests,
    gets a fresh local folder, registered as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for staged tables and outputs")
    local = tempfile.mkdtemp(prefix="tagweave-work-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
