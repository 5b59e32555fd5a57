"""What Spark keeps about a stream in its checkpoint folder."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that a stream gets when its checkpoint folder is made and keeps through all restarts."""
    return json.loads(spark.read.text(f"{checkpoint_dir.rstrip('/')}/metadata").first()[0])["id"]
