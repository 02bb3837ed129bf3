"""Outputs with a lasting name: tables and models that are replaced whole and that later sessions open.

Every version is written to a folder of its own; a row in the output's
manifest then makes it current.  Readers see the old version or the new one,
never a part, and frames that read an earlier version stay readable.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from docketlens.sources.tables import log

MANIFEST = "version bigint, folder string, details map<string,string>, published_ms bigint"


def versions(spark: SparkSession, place: str) -> DataFrame:
    """All published versions of an output, with the details recorded for each."""
    try:
        return spark.read.schema(MANIFEST).parquet(f"{place}/_manifest")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST)


def newest(spark: SparkSession, place: str) -> Row | None:
    """The manifest row of the current version; None if nothing was published."""
    return versions(spark, place).orderBy(F.desc("version"), F.desc("published_ms")).first()


def current(spark: SparkSession, place: str) -> Row:
    row = newest(spark, place)
    if row is None:
        raise FileNotFoundError(f"nothing has been published at {place}")
    return row


def publish(spark: SparkSession, place: str, folder: str, details: dict[str, str] | None = None) -> int:
    """Make a written folder of ``place`` its current version."""
    last = newest(spark, place)
    version = (last["version"] if last else 0) + 1
    (spark.createDataFrame([(version, folder, details or {}, int(time.time() * 1000))], MANIFEST)
     .coalesce(1).write.mode("append").parquet(f"{place}/_manifest"))
    return version


def save(spark: SparkSession, place: str, write: Callable[[str], None], details: dict[str, str] | None = None) -> str:
    """Let ``write`` fill a new folder, then publish it; returns the folder's path.

    If writing fails, the earlier version stays current.
    """
    folder = uuid.uuid4().hex
    write(f"{place}/{folder}")
    publish(spark, place, folder, details)
    return f"{place}/{folder}"


def save_table(df: DataFrame, place: str, label: str | None = None) -> DataFrame:
    """Replace a table by ``df`` and read back what was written; with a ``label`` its row count is logged."""
    path = save(df.sparkSession, place, df.write.mode("errorifexists").parquet)
    written = df.sparkSession.read.parquet(path)
    if label:
        log.info("%s: %d rows written to %s", label, written.count(), path)
    return written


def open_folder(spark: SparkSession, place: str) -> str:
    return f"{place}/{current(spark, place)['folder']}"


def open_table(spark: SparkSession, place: str) -> DataFrame:
    """The current version of a table."""
    return spark.read.parquet(open_folder(spark, place))
