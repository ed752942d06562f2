"""Distributed sinks: CSV with a byte-order mark, and partitioned summary folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

BOM = "\ufeff"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
# Header line, values kept with their outer spaces, quotes doubled inside quoted
# cells (the usual spreadsheet convention); null is written as an empty cell.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text: timestamps as 'yyyy-MM-dd HH:mm:ss', decimals at their scale."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            c = F.date_format(c, TIMESTAMP_TEXT)
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files with a header line whose first cell starts with a BOM,
    so spreadsheet tools open the files as UTF-8."""
    text = as_text(df)
    first = text.columns[0]
    (
        text.withColumnRenamed(first, BOM + first)
        .write.options(**CSV_OPTIONS)
        .mode("errorifexists")
        .csv(path)
    )


def read_csv(spark, path: str) -> DataFrame:
    """Read a folder written by :func:`write_csv` back as text columns, BOM removed from the name."""
    df = spark.read.options(**CSV_OPTIONS).option("inferSchema", False).option("multiLine", True).csv(path)
    first = df.columns[0]
    return df.withColumnRenamed(first, first.lstrip(BOM)) if first.startswith(BOM) else df
