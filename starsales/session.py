"""Spark session settings and the shared working folder.

The library never picks a machine-local folder on a cluster: jobs that must
cut lineage or keep streaming state write under the folder the cluster names
in ``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings this library relies on: adaptive execution (runtime join choice,
# skew splitting, partition coalescing), UTC dates and ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Also split a hot customer where the join is followed by a grouping by customer; costs a shuffle only then.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "starsales", **conf: str) -> SparkSession:
    """A session with the settings above; extra ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new folder of its own; any
    other session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="starsales-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/starsales/{purpose}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per session, for jobs that run Python there."""
    context = spark.sparkContext
    if not any(name.endswith("/starsales.zip") for name in context.listFiles):
        archive = f"{tempfile.mkdtemp(prefix='starsales-')}/starsales.zip"
        with zipfile.PyZipFile(archive, "w") as package:
            package.writepy(str(Path(__file__).parent))
        context.addPyFile(archive)
