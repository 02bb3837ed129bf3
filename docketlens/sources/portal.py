"""Fetched portal pages: choosing one page per offset, parsing and landing records.

The portal serves each dataset in pages of JSON arrays, read by offset.  A
paging run may hit errors and retry an offset, may receive a truncated
body, and ends with an empty array.  Each page is one row; its records are
parsed on the executors with the dataset's declared schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.schemas import DATASET_FIELDS, SOURCE_DATASETS, dataset_schema

RUN = ["fetch_run", "dataset"]
PAGE = [*RUN, "page_offset"]
_END = "end of page"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_array_length(pages: DataFrame) -> DataFrame:
    """Add ``n_elements``: the body's array length, null when it is not a valid JSON array.

    The body is read as the first element of an array that ends in a marker.
    Only when nothing follows the body's own value is the marker the second.
    """
    wrapped = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(f',"{_END}"]')), "array<string>", _STRICT)
    whole = (F.size(wrapped) == 2) & (F.get(wrapped, F.lit(1)) == _END) & F.ltrim(F.get(wrapped, F.lit(0))).startswith("[")
    return pages.withColumn("n_elements", F.when(whole, F.json_array_length("body")))


def latest_good_pages(pages: DataFrame) -> DataFrame:
    """For each run, dataset and offset, the latest-fetched page with status 200.

    The choice is made on page metadata only (a ``max(struct)`` aggregate);
    the bodies of the chosen pages are then kept by a semi-join on page id.
    """
    chosen = (pages.filter(F.col("http_status") == 200)
              .groupBy(*PAGE).agg(F.max(F.struct("fetched_at", "page_id")).alias("_p"))
              .select(F.col("_p.page_id").alias("page_id")))
    return pages.join(chosen, "page_id", "left_semi")


def used_pages(pages: DataFrame) -> DataFrame:
    """The latest good pages with their array length.

    Bodies compress well, so a single scan task may hold very many of them;
    they are spread over all tasks before they are parsed.
    """
    return with_array_length(latest_good_pages(pages).repartition(*PAGE))


def pages_to_read(used: DataFrame) -> DataFrame:
    """Used pages with a valid array before the first empty array of their run."""
    stops = (used.filter(F.col("n_elements") == 0)
             .groupBy(*RUN).agg(F.min("page_offset").alias("_stop")))
    return (used.filter(F.col("n_elements").isNotNull())
            .join(stops, RUN, "left")
            .filter(F.col("_stop").isNull() | (F.col("page_offset") < F.col("_stop")))
            .drop("_stop"))


def parse_records(pages: DataFrame, dataset: str) -> DataFrame:
    """Records of one dataset's pages with their page and position, typed by the declared schema.

    Each element is parsed on its own, so one that is not an object is left
    out without its neighbours.
    """
    return (pages.filter(F.col("dataset") == dataset)
            .select(*PAGE, F.posexplode(F.from_json("body", "array<string>")).alias("position", "element"))
            .filter(F.ltrim("element").startswith("{"))
            .select(*PAGE, F.col("position").cast("int"), F.from_json("element", dataset_schema(dataset)).alias("record"))
            .select(*PAGE, "position", "record.*"))


def quarantined_pages(pages: DataFrame, used: DataFrame) -> DataFrame:
    """Error pages and used pages whose body is not a valid JSON array, with the reason."""
    errors = pages.filter(F.col("http_status") != 200).select(
        "page_id", *PAGE, "http_status", F.concat(F.lit("http_"), F.col("http_status").cast("string"))
        .alias("reason"))
    corrupt = used.filter(F.col("n_elements").isNull()).select(
        "page_id", *PAGE, "http_status", F.lit("not_a_json_array").alias("reason"))
    return errors.unionByName(corrupt)


def land_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write each page's body as a JSON array file of its own, in a folder named for the page, and read the files.

    An array may stand on one line or spread over several.
    """
    pages.select(*PAGE, "body").write.partitionBy("dataset", "fetch_run", "page_offset").option("maxRecordsPerFile", 1).text(folder)
    return read_array_files(pages.sparkSession, folder)


def read_array_files(spark: SparkSession, folder: str) -> DataFrame:
    """The pages that ``land_pages`` wrote."""
    schema = "value string, dataset string, fetch_run bigint, page_offset bigint"
    return spark.read.schema(schema).text(folder, wholetext=True).withColumnRenamed("value", "body")


def ingest_pages(pages: DataFrame, landing_dir: str) -> dict[str, DataFrame]:
    """Land the good pages as JSON array files in a new folder, and each dataset's records as a table beside them.

    Returns the landed table of each dataset (declared fields plus page
    position columns) read back from the landing folder.  Quarantined pages
    are written beside them.  The chosen pages are kept (memory, then disk)
    for the per-dataset writes, so the page bodies are shuffled once.
    """
    spark = pages.sparkSession
    used = used_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        readable = land_pages(pages_to_read(used).filter("n_elements > 0"), f"{landing_dir}/_pages")
        quarantined_pages(pages, used).write.mode("overwrite").parquet(f"{landing_dir}/_quarantine")
        landed = {}
        for dataset in SOURCE_DATASETS:
            parse_records(readable, dataset).write.mode("overwrite").parquet(f"{landing_dir}/{dataset}")
            landed[dataset] = spark.read.parquet(f"{landing_dir}/{dataset}")
    finally:
        used.unpersist()
    return landed


def fetch_audit(pages: DataFrame) -> DataFrame:
    """Per paging run: pages, errors, retried offsets, corrupt pages, records, clean end."""
    measured = with_array_length(pages).select(*PAGE, "page_id", "fetched_at", "http_status", "n_elements")
    ok = F.col("http_status") == 200
    per_offset = measured.groupBy(*PAGE).agg(
        F.count(F.lit(1)).alias("_pages"),
        F.count(F.when(~ok, 1)).alias("_errors"),
        F.count(F.when(ok & F.col("n_elements").isNull(), 1)).alias("_corrupt"),
        F.max(F.when(ok, 1).otherwise(0)).alias("_has_ok"),
        F.max(F.when(ok, F.struct("fetched_at", "page_id", "n_elements"))).alias("_used"))
    used_len = F.col("_used.n_elements")
    per_run = per_offset.groupBy(*RUN).agg(
        F.sum("_pages").alias("pages"),
        F.sum("_errors").alias("error_pages"),
        F.count(F.when((F.col("_errors") > 0) & (F.col("_has_ok") == 1), 1)).alias("retried_offsets"),
        F.sum("_corrupt").alias("corrupt_pages"),
        F.coalesce(F.sum(used_len), F.lit(0)).alias("records"),
        F.max(F.when(used_len.isNotNull(), F.struct("page_offset", (used_len == 0).alias("empty"))))
        .alias("_last"))
    return per_run.select(
        "fetch_run", "dataset", F.col("pages").cast("bigint"), F.col("error_pages").cast("bigint"),
        F.col("retried_offsets").cast("bigint"), F.col("corrupt_pages").cast("bigint"),
        F.col("records").cast("bigint"),
        F.coalesce(F.col("_last.empty"), F.lit(False)).alias("ends_with_empty"))


def field_audit(pages: DataFrame) -> DataFrame:
    """Per dataset, how many read records carry each member name, and whether it is declared."""
    spark = pages.sparkSession
    readable = pages_to_read(used_pages(pages))
    records = readable.select("dataset", F.explode(F.from_json("body", "array<string>")).alias("rec"))
    fields = (records.select("dataset", F.explode(F.array_distinct(F.json_object_keys("rec"))).alias("field"))
              .groupBy("dataset", "field").agg(F.count(F.lit(1)).alias("n_records")))
    declared = spark.createDataFrame(
        [(d, f) for d in SOURCE_DATASETS for f in DATASET_FIELDS[d]], "dataset string, field string"
    ).withColumn("declared", F.lit(True))
    return (fields.join(declared, ["dataset", "field"], "full_outer")
            .select("dataset", "field", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
                    F.coalesce("declared", F.lit(False)).alias("declared")))


def ingested_keys(landed: dict[str, DataFrame]) -> DataFrame:
    """Page position and key columns of every landed record, across datasets."""
    parts = [df.select(F.lit(d).alias("dataset"), "fetch_run", "page_offset", "position",
                       "case_id", "case_participant_id", "charge_version_id")
             for d, df in landed.items()]
    return reduce(DataFrame.unionByName, parts)
