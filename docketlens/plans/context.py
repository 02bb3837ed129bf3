"""Shared stages of the batch jobs over one folder of court tables.

A ``CourtRun`` reads the sources once and builds each stage on demand.
Stages that later steps reuse (the linked table, the clean table) are
saved under lasting names and read back, which cuts the lineage
and lets a lost executor's work be recovered from files rather than
recomputed from the raw sources.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.operators import clean as cleaning
from docketlens.operators.features import CategoryIndex, category_index_table, with_one_hot
from docketlens.operators.link import link_records
from docketlens.operators.models import RiskBundle, train_bundle
from docketlens.schemas import LINKED_COLUMNS, SOURCE_DATASETS
from docketlens.sources import versions
from docketlens.sources.tables import input_state, lasting_dir, log, materialize, new_work_dir, read_table

DEFAULT_CUTOFF = "2021-12-31"

# Lasting names of the batch layer's outputs.
LINKED, CLEAN, BATCH_VIEW, MODELS = "linked_charges", "clean_cases", "batch_view", "models"


def saved_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The current version of a table that some session saved for a data folder."""
    return versions.open_table(spark, lasting_dir(spark, data_dir, name))


def saved_models(spark: SparkSession, data_dir: str, name: str = MODELS) -> RiskBundle:
    """The current models that some session saved for a data folder."""
    return RiskBundle.load(spark, versions.open_folder(spark, lasting_dir(spark, data_dir, name)))


class CourtRun:
    """Lazily built stages of the batch layer for one data folder.

    ``CourtRun.shared`` hands every report of a Spark application the same
    run for a folder, so the linked and clean tables, the category index,
    the model bundle and the fitted risks are built once and read by all of
    them.  A run is used only while the files of its source tables are the
    same; after a change the next report starts a new one.  Jobs that must
    write their stages use a fresh run, which then becomes the shared one.
    """

    _shared: dict[tuple[str, str, bool], "CourtRun"] = {}

    @classmethod
    def shared(cls, spark: SparkSession, data_dir: str, exact: bool = True) -> "CourtRun":
        key = (spark.sparkContext.applicationId, data_dir, exact)
        state = input_state(spark, data_dir, SOURCE_DATASETS)
        if key not in cls._shared or cls._shared[key].state != state:
            cls._shared[key] = cls(spark, data_dir, exact=exact)
            cls._shared[key].state = state
        return cls._shared[key]

    @classmethod
    def fresh(cls, spark: SparkSession, data_dir: str, exact: bool = True, report: bool = True) -> "CourtRun":
        """A new run that recomputes every stage, shared from now on."""
        run = cls(spark, data_dir, exact=exact, report=report)
        run.state = input_state(spark, data_dir, SOURCE_DATASETS)
        cls._shared[(spark.sparkContext.applicationId, data_dir, exact)] = run
        return run

    def reuse_linked(self, other: "CourtRun") -> "CourtRun":
        """Start from the linked table ``other`` wrote instead of joining the sources again."""
        self.__dict__["linked"] = other.linked
        return self

    @classmethod
    def forget(cls, spark: SparkSession, data_dir: str) -> None:
        app = spark.sparkContext.applicationId
        for key in [k for k in cls._shared if k[0] == app and k[1] == data_dir]:
            del cls._shared[key]

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None,
                 exact: bool = True, report: bool = False, added: dict[str, DataFrame] | None = None):
        """``added`` holds further records by source table; they count as rows of it and are read where they lie.

        ``report`` logs row counts of the sources and written stages and stores the
        one-hot encoding and fill medians beside the clean table, as the full cleaning
        job does; reports that only read a stage leave it off."""
        self.spark = spark
        self.data_dir = data_dir
        self._work_dir = work_dir
        self.exact = exact
        self.added = added or {}
        self.report = report
        self.state: tuple = ()

    @cached_property
    def work_dir(self) -> str:
        return self._work_dir or new_work_dir(self.spark, "court-run")

    def output_dir(self, name: str) -> str:
        """A new folder for one call's output, so earlier results keep their files."""
        return new_work_dir(self.spark, f"{self.work_dir.rsplit('/', 1)[-1]}/{name}")

    def save(self, df: DataFrame, name: str, label: str | None = None) -> DataFrame:
        """Replace the lasting table ``name``, which ``saved_table`` opens in any session."""
        return versions.save_table(df, lasting_dir(self.spark, self.data_dir, name), label)

    def save_models(self, bundle: RiskBundle, name: str = MODELS) -> str:
        """Replace the lasting models ``name``, which ``saved_models`` opens in any session; returns their folder."""
        return versions.save(self.spark, lasting_dir(self.spark, self.data_dir, name), bundle.save)

    def table(self, name: str) -> DataFrame:
        known = read_table(self.spark, self.data_dir, name)
        return known.unionByName(self.added[name].select(known.columns)) if name in self.added else known

    @cached_property
    def initiation(self) -> DataFrame:
        return self.table("initiation")

    @cached_property
    def disposition(self) -> DataFrame:
        return self.table("disposition")

    @cached_property
    def sentencing(self) -> DataFrame:
        return self.table("sentencing")

    @property
    def sources(self) -> dict[str, DataFrame]:
        return {"initiation": self.initiation, "disposition": self.disposition,
                "sentencing": self.sentencing}

    @cached_property
    def linked_plan(self) -> DataFrame:
        """The linked charge rows as a plan over the sources (not written)."""
        return link_records(self.initiation, self.disposition, self.sentencing)

    @cached_property
    def linked(self) -> DataFrame:
        """The joined table, written to the work folder and read back; row counts are logged."""
        if self.report:
            tagged = [df.select(F.lit(name).alias("dataset")) for name, df in self.sources.items()]
            for row in reduce(DataFrame.unionByName, tagged).groupBy("dataset").count().collect():
                log.info("%s: %d rows", row["dataset"], row["count"])
        return self.save(self.linked_plan, LINKED, "linked charge rows" if self.report else None)

    @cached_property
    def cleaned(self) -> cleaning.CleanTables:
        return cleaning.clean_cases(self.linked, self.medians, self.exact, chosen=self.chosen)

    @cached_property
    def chosen(self) -> DataFrame:
        """The charge that represents each case, with its text as linked and the typed readings; written once."""
        return materialize(cleaning.chosen_charges(self.linked), f"{self.work_dir}/chosen_charges")

    @cached_property
    def clean(self) -> DataFrame:
        """The clean table, written to the work folder and read back.

        With ``report`` the written table also carries the one-hot vectors of
        the eight encoded columns, the fill medians are written beside it and
        the row count is logged; the returned frame never reads the vectors.
        """
        table = self.cleaned.clean
        if self.report:
            table = with_one_hot(table, self.category_index)
            medians = self.medians
            (self.spark.createDataFrame([tuple(medians[c] for c in cleaning.MEDIAN_COLUMNS)],
                                        ", ".join(f"{c} double" for c in cleaning.MEDIAN_COLUMNS))
             .write.mode("overwrite").parquet(f"{self.work_dir}/fill_medians"))
        written = self.save(table, CLEAN, "clean cases" if self.report else None)
        return written.select(*LINKED_COLUMNS, "nth_percentile")

    @cached_property
    def medians(self) -> dict[str, float]:
        return cleaning.kept_medians(self.linked, self.exact)

    @cached_property
    def category_table(self) -> DataFrame:
        """Category indexes over all linked charges, written beside the clean table."""
        filled = cleaning.fill_unknown(self.linked)
        return materialize(category_index_table(filled), f"{self.work_dir}/category_index")

    @cached_property
    def category_index(self) -> CategoryIndex:
        return CategoryIndex.from_table(self.category_table)

    @cached_property
    def _trained(self) -> tuple[RiskBundle, DataFrame, str]:
        bundle, trained = train_bundle(self.clean, self.category_index, self.medians)
        return bundle, trained, self.save_models(bundle)

    @property
    def bundle(self) -> RiskBundle:
        return self._trained[0]

    @property
    def bundle_path(self) -> str:
        """The folder of the models that this run saved."""
        return self._trained[2]

    @property
    def trained(self) -> DataFrame:
        """Clean cases with ``expected_value``, ``label`` and ``risk``."""
        return self._trained[1]

    @cached_property
    def risks(self) -> DataFrame:
        """Fitted risk and label of every clean case, written once."""
        return materialize(self.trained.select("case_id", "risk", "label"), f"{self.work_dir}/risks")

    def side(self, cutoff: str = DEFAULT_CUTOFF) -> F.Column:
        """'batch', 'speed' or 'undated' by text comparison of the incident date."""
        d = F.col("incident_begin_date")
        return (F.when(d.isNull(), F.lit("undated"))
                .when(d <= F.lit(cutoff), F.lit("batch"))
                .otherwise(F.lit("speed")))
