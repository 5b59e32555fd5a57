"""Shared work folders.

Jobs that stage data, export files or hold table locations need a folder that
every executor can see.  The cluster names one in ``spark.checkpoint.dir``;
this module reads it from the session and hands out a fresh sub-folder per
call.  Only when the setting is absent and Spark runs in local mode (tests,
a laptop) does it create a private temporary folder and register it as the
checkpoint directory, so later calls reuse it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only where none is configured."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a folder on shared storage for this cluster"
        )
    root = tempfile.mkdtemp(prefix="tableload-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(_CHECKPOINT_KEY, root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a new, not yet existing folder path under the checkpoint root.

    Spark's writers create it on first write, so nothing is touched here.
    """
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog-safe unique table name."""
    return f"{label}_{uuid.uuid4().hex[:12]}"

