"""Reading the court tables and locating the shared work folder."""

from __future__ import annotations

import hashlib
import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("docketlens")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def input_state(spark: SparkSession, data_dir: str, names: list[str]) -> tuple:
    """What tells whether tables have changed: number, bytes, names and last change of their files."""
    files = spark.read.format("binaryFile").load([f"{data_dir.rstrip('/')}/{name}.parquet" for name in names])
    state = files.agg(F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return tuple(state.first())


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables, models and stream checkpoints go below it so that
    they survive the loss of an executor.  The setting is read from the
    session.  Only a local-mode session without the setting gets a fresh
    scratch folder of its own (there every task shares the machine); on a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: configure a shared folder for "
                "intermediate tables, models and stream checkpoints")
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """The folder of an output that later runs and sessions over the same data find again."""
    return f"{work_root(spark)}/court-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}/{purpose}"


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None,
                label: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing it, and read it back.

    Writing to the shared folder cuts the lineage, so later stages neither
    recompute the input nor depend on executors that may be lost.  With a
    ``label`` the written row count is reported in the log; counting a
    just-written Parquet table reads only the file footers.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = df.sparkSession.read.parquet(path)
    if label:
        log.info("%s: %d rows written to %s", label, written.count(), path)
    return written
