"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession


@lru_cache(maxsize=1)
def _own_folder() -> str:
    return tempfile.mkdtemp(prefix="corpus-")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path for `name` under ``spark.checkpoint.dir``; a local folder where that is unset."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or _own_folder()
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df`, computed once, written as Parquet and read back: later steps survive lost executors."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
