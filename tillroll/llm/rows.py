"""Rows told apart by id and text, where ids may be repeated or null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(name: str = "doc_id") -> Column:
    """An id with the hash of its text, for rows that repeat an id. In a struct, null ids are equal too."""
    return F.struct(name, F.xxhash64("text").alias("version"))
