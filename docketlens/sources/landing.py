"""Landing source records as raw JSON files of bounded size, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

RECORDS_PER_FILE = 100_000


def land_json(df: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write every row as a JSON record, at most ``records_per_file`` per file, replacing the folder.

    The files are gzipped, as records repeat their field names and many values.
    """
    df.write.mode("overwrite").option("maxRecordsPerFile", records_per_file).json(folder, compression="gzip")


def read_landed(df_schema: T.StructType, folder: str, spark) -> DataFrame:
    """Read landed JSON records, one a line, with a declared schema."""
    return spark.read.schema(df_schema).json(folder)
