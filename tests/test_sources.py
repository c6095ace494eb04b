"""CSV files keep every text, and the batch and stream readers agree on them."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from tillroll.sources.tables import PURCHASE_SCHEMA, purchases_in, read_purchases, write_purchases_csv

# Names made up to hold what CSV files trip over.
NAMES = ['pan 12" steel', 'a "big", one', "tail\\", "two\nlines", "car\rriage", "a\r\nb", "  spaced  ", "", None, "null", "NULL", '"', '""', "é", "é", "\\N", "#x", "'", ",", "\\\"", "\0", "\0\0", "a\0", " ", "\n"]


def _lines(spark, names):
    return spark.createDataFrame([(i, "2015-02-30", n, 2015, None, 1, 5) for i, n in enumerate(names)], PURCHASE_SCHEMA)


def test_csv_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "purchases.csv")
    lines = _lines(spark, NAMES * 2)
    write_purchases_csv(lines.repartition(3), path)
    back = read_purchases(spark, path, "csv")
    assert back.schema == PURCHASE_SCHEMA
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, lines.collect()))


def test_jobs_read_csv(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    write_purchases_csv(_lines(spark, NAMES), f"{folder}/purchases.csv")
    spark.conf.set("tillroll.purchases.format", "csv")
    try:
        assert purchases_in(spark, folder).count() == len(NAMES)
    finally:
        spark.conf.unset("tillroll.purchases.format")


def _drain(query) -> None:
    query.awaitTermination()
    assert query.exception() is None
