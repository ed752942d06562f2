"""Raw input tables of a reconciliation workload, read from one folder of Parquet files.

Every ledger or statement column is text exactly as the partner file had it,
plus ``file_name``, ``row_no`` and ``loaded_at`` describing the delivery.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paymatch.session import new_table_path

LEDGER_TABLE = "ledger_export"
STATEMENT_TABLES = (
    "mtn_statement",
    "dd_statement",
    "ppt_statement",
    "card_statement",
    "telecel_statement",
    "ahan_statement",
)
LANDING_LINES = "landing_lines"
WORKBOOK_ROWS = "workbook_rows"
PARTNERS = "partners"
# Tells delivered rows apart that differ in any column; only there if the inputs are asked for it.
ROW_HASH = "row_hash"
# Written tables are about a quarter smaller than with Spark's default.
STAGE_COMPRESSION = "zstd"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; timestamps arrive without a zone."""
    return read_parquet(spark, os.path.join(folder, f"{name}.parquet"))


def read_parquet(spark: SparkSession, *paths: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(*paths)
    casts = {
        f.name: F.col(f.name).cast("timestamp_ntz")
        for f in df.schema.fields
        if f.dataType.typeName() == "timestamp"
    }
    return df.withColumns(casts) if casts else df


@dataclass(frozen=True)
class Inputs:
    """Lazy handles on the raw tables of one folder.

    ``loaded_before`` keeps only ledger and statement rows loaded before that time
    (a cut-off run); ``row_paths`` reads a table's rows from the given Parquet
    folders instead of the folder's own file (rows committed by earlier batches).
    ``row_hash`` adds a hash of each ledger or statement row over all its columns.
    """

    spark: SparkSession
    folder: str
    loaded_before: str | None = None
    row_paths: tuple[tuple[str, tuple[str, ...]], ...] = ()
    row_hash: bool = False

    def table(self, name: str) -> DataFrame:
        paths = dict(self.row_paths).get(name)
        if paths is not None:
            df = read_table(self.spark, self.folder, name).limit(0)
            if paths:
                df = df.unionByName(read_parquet(self.spark, *paths))
        else:
            df = read_table(self.spark, self.folder, name)
        if self.loaded_before is not None and name in (LEDGER_TABLE, *STATEMENT_TABLES):
            df = df.where(F.col("loaded_at") < F.lit(self.loaded_before).cast("timestamp_ntz"))
        if self.row_hash and name in (LEDGER_TABLE, *STATEMENT_TABLES):
            # An array of texts keeps nulls in their places, which a hash of the columns would skip.
            df = df.withColumn(ROW_HASH, F.xxhash64(F.to_json(F.array(*[F.col(c).cast("string") for c in df.columns]))))
        return df

    def ledger(self) -> DataFrame:
        return self.table(LEDGER_TABLE)

    def statement(self, name: str) -> DataFrame:
        return self.table(name)

    def landing_lines(self) -> DataFrame:
        return self.table(LANDING_LINES)

    def workbook_rows(self) -> DataFrame:
        return self.table(WORKBOOK_ROWS)

    def partners(self) -> DataFrame:
        return self.table(PARTNERS)


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist. Any other failure is raised,
    as taking an unreadable table for an empty one would lose what it holds."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_and_reload(
    df: DataFrame, name: str, partition_by: list[str] | None = None, path: str | None = None
) -> DataFrame:
    """Persist ``df`` as Parquet in the shared folder, or as the new folder ``path``, and
    return it read back.

    Cuts lineage so later stages restart from the written table when an
    executor is lost, and lets several reports reuse one computed table. It is read
    with the schema of ``df``: an empty table has no file to infer one from, and the
    folder names of a partitioned one would turn text such as 05 into numbers.
    """
    spark = df.sparkSession
    path = path or new_table_path(spark, name)
    writer = df.write.mode("errorifexists").option("compression", STAGE_COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_parquet(spark, path, schema=df.schema)
