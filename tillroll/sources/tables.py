"""Batch readers for the purchase tables, with declared schemas.

Declaring the schema skips type inference (a full extra pass over CSV input)
and pins the column types whatever the files say.  Parquet scans keep column
pruning and filter pushdown: callers select and filter, Catalyst pushes it
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Purchase lines as exported in bulk: the date is still text.
PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("member_number", T.LongType()),
        T.StructField("purchase_date", T.StringType()),
        T.StructField("item_description", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
    ]
)

PURCHASE_COLUMNS = tuple(f.name for f in PURCHASE_SCHEMA.fields)

TAXONOMY_SCHEMA = T.StructType(
    [
        T.StructField("category_rank", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("item_description", T.StringType()),
    ]
)

SHELF_SECTION_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)

# Purchase feed as a table: the seven till columns (date already typed),
# plus the delivering file and its arrival time.
FEED_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("member_number", T.LongType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("item_description", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("feed_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


# Doubled quotes stand for quotes, a backslash for itself, and spaces at the ends of a text belong to it.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Read in place of "", which would otherwise be taken for a null. Written texts of nothing but this character get one more.
EMPTY_MARK = "\0"
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "emptyValue": EMPTY_MARK}


def _texts(rows: DataFrame) -> list[str]:
    return [f.name for f in rows.schema if isinstance(f.dataType, T.StringType)]


def unmark_texts(rows: DataFrame) -> DataFrame:
    """Texts as they were before `csv_writer` wrote them, of rows read with ``READ_OPTIONS``."""
    return rows.withColumns({c: F.regexp_replace(c, r"\A\x00(\x00*)\z", "$1") for c in _texts(rows)})


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Writer of CSV files that the readers here take in exactly: a null is an empty cell, an empty text is ``""``."""
    rows = rows.withColumns({c: F.regexp_replace(c, r"\A(\x00+)\z", "$1\0") for c in _texts(rows)})
    return rows.write.format("csv").options(**CSV_OPTIONS, emptyValue='""')


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt != "csv":
        return spark.read.schema(schema).format(fmt).load(path)
    return unmark_texts(spark.read.schema(schema).options(**READ_OPTIONS).csv(path))


def write_purchases_csv(purchases: DataFrame, path: str) -> None:
    """Purchase lines as CSV files with a header, in the form that `read_purchases` reads exactly."""
    csv_writer(purchases.select(*PURCHASE_COLUMNS)).save(path)


def read_purchases(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Purchase lines with the declared seven-column schema.

    ``fmt="csv"`` reads a header CSV export; columns bind by position. Quoted texts may hold line breaks,
    so a file is read by one task: export large tables as many files. An empty cell is null, ``""`` an empty text.
    """
    return _read(spark, path, PURCHASE_SCHEMA, fmt)


def read_taxonomy(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Ordered item taxonomy: (category_rank, category, item_description)."""
    return _read(spark, path, TAXONOMY_SCHEMA, fmt)


def read_shelf_sections(spark: SparkSession, path: str) -> DataFrame:
    """Store section plan: (section, items array)."""
    return spark.read.schema(SHELF_SECTION_SCHEMA).parquet(path)


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """The purchase feed read as one batch table (all files at once)."""
    return spark.read.schema(FEED_TABLE_SCHEMA).parquet(path)


def purchases_in(spark: SparkSession, base: str) -> DataFrame:
    """``purchases`` from a folder of tables: ``purchases.parquet``, or CSV files in ``purchases.csv``.

    The session setting ``tillroll.purchases.format`` says which (``parquet`` unless set).
    """
    fmt = spark.conf.get("tillroll.purchases.format", "parquet")
    return read_purchases(spark, f"{base.rstrip('/')}/purchases.{fmt}", fmt)


def taxonomy_in(spark: SparkSession, base: str) -> DataFrame:
    """``item_taxonomy`` from a folder of tables."""
    return read_taxonomy(spark, table_path(base, "item_taxonomy"))


def shelf_sections_in(spark: SparkSession, base: str) -> DataFrame:
    """``shelf_sections`` from a folder of tables."""
    return read_shelf_sections(spark, table_path(base, "shelf_sections"))
