"""Spark session settings and the shared folder for materialized stages.

Every job runs with the session time zone pinned to UTC, adaptive query
execution on (it coalesces small shuffle partitions and splits skewed ones at
run time) and the web UI off.  Lineage is cut only with reliable checkpoints or
written tables in the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "apronflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stage tables.

    It comes from ``spark.checkpoint.dir`` (or a directory already set on the
    context).  Only a session on one machine may go without: it gets a scratch
    folder.  On a cluster a folder of the driver's machine would be of no use.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def stage_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one materialized stage."""
    return os.path.join(checkpoint_root(spark), "stages", f"{name}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a stage that later steps read more than once.

    A reliable checkpoint writes the rows to the shared checkpoint folder, so
    a lost executor does not force the whole upstream plan to run again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
