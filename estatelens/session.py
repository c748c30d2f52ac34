"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time; skew-join splitting handles
# the few buyers that own a large share of all listing lines.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]", app_name: str = "estatelens", conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with the settings above; ``conf`` entries override them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write intermediate or state tables put them below this folder so
    that every executor can reach them. It must be set on a cluster. Only a
    local-mode session without the setting gets a fresh temporary folder, since
    there the driver's disk is the only disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        path = tempfile.mkdtemp(prefix="estatelens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def data_tag(data_dir: str) -> str:
    """A short name for a data folder's address, the same wherever the job starts."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def work_dir(spark: SparkSession, name: str) -> str:
    """A named folder for state or published tables under the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), name)
