"""Ingest jobs: fetched portal pages to landed tables, and raw JSON landing of the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketlens.schemas import SOURCE_DATASETS
from docketlens.sources import landing, portal, versions
from docketlens.sources.tables import lasting_dir, read_table


def ingest_portal_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each dataset's records from its good pages; the position and keys of every record."""
    return portal.ingested_keys(land_portal_pages(spark, data_dir))


def land_portal_pages(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Replace the landed pages and records of a data folder by those of its fetched pages."""
    landed: dict[str, DataFrame] = {}
    versions.save(spark, lasting_dir(spark, data_dir, "landed_pages"), lambda folder: landed.update(
        portal.ingest_pages(read_table(spark, data_dir, "portal_pages"), folder)))
    return landed


def page_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paging run: pages, failed and corrupt pages, records and whether it ended cleanly."""
    return portal.fetch_audit(read_table(spark, data_dir, "portal_pages"))


def page_record_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member names found in fetched records, how often, and whether each is declared."""
    return portal.field_audit(read_table(spark, data_dir, "portal_pages"))


def land_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the three sources as JSON record files and count what reads back."""
    rows = []
    for dataset in SOURCE_DATASETS:
        df = read_table(spark, data_dir, dataset)
        folder = versions.save(spark, lasting_dir(spark, data_dir, f"raw_{dataset}"), lambda path: landing.land_json(df, path))
        back = landing.read_landed(df.schema, folder, spark)
        rows.append((dataset, df.count(), back.count(), len(back.inputFiles())))
    return spark.createDataFrame(rows, "dataset string, rows_in bigint, rows_out bigint, files bigint")
