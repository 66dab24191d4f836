"""Session settings and the shared working folder.

Jobs that materialize intermediate tables (to cut lineage, publish outputs or
keep streaming progress) write below the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be on shared storage (HDFS, S3,
ABFS, ...), so every executor and a restarted driver can see it.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts from runtime sizes (so small aggregates are broadcast only
# after Spark has measured them) and splits skewed shuffle partitions; UTC
# keeps date arithmetic on load instants independent of the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cohortkit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for materialized tables and checkpoints.

    The value comes from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder, which is then also
    registered as the session's checkpoint folder; on a cluster the setting is
    required, because a machine-local folder is invisible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so "
            "materialized tables survive executor loss")
    root = tempfile.mkdtemp(prefix="cohortkit-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_id() -> str:
    """A unique id that sorts by time for one run of a job."""
    now = time.time_ns()
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(now // 10**9))}.{now % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def materialize_to(df, name: str = "stage"):
    """Write ``df`` once as Parquet below the shared working folder; return
    the table read back and its folder."""
    spark = df.sparkSession
    path = f"{work_root(spark)}/cohortkit/materialized/{name}-{new_run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet below the shared working folder and return
    it read back: lineage is cut (a lost executor re-reads the files instead
    of recomputing the plan) and later scans prune columns and push filters.
    Each call writes a new folder; callers own its retention."""
    return materialize_to(df, name)[0]
