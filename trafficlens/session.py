"""Session settings and the shared work folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution re-plans shuffles at
# run time (coalescing small partitions and splitting skewed join
# partitions), timestamps are UTC, and Arrow carries data to Python workers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "trafficlens", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their stored tables and stream progress below it, so it must
    be on storage every executor can reach. It is read from the session and
    never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        found = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = found.get() if found.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        # A single-machine session has no shared storage to name, so a
        # fresh private folder serves as the checkpoint root.
        root = tempfile.mkdtemp(prefix="trafficlens-")
        spark.sparkContext.setCheckpointDir(root)
        found = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = found.get() if found.isDefined() else root
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, job_name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{job_name}/{uuid.uuid4().hex}"
