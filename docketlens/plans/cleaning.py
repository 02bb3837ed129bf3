"""Linking and cleaning jobs, and the audits around them.

Each public function takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.functions.parse import unit_kept, year_of
from docketlens.operators import clean as cleaning
from docketlens.operators import link
from docketlens.operators.features import one_hot_rows
from docketlens.plans.context import DEFAULT_CUTOFF, CourtRun
from docketlens.schemas import CHARGE_KEY, INITIATION_FIELDS, PEER_GROUP


def link_charge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined charge table: written to the work folder, then returned.

    Row counts of each source and of the join are logged; ``stage_counts``
    returns them as a table.
    """
    return CourtRun.fresh(spark, data_dir).linked


def clean_case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table: one typed, filled row per case with its peer threshold.

    Writing it also writes the category indexes, the one-hot vectors and the
    fill medians beside it.  The linked table written earlier in the same
    application is reused rather than joined again.
    """
    linked_from = CourtRun.shared(spark, data_dir)
    run = CourtRun.fresh(spark, data_dir).reuse_linked(linked_from)
    run.category_table
    return run.clean


def case_sentence_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each case, its sentence in years and the 75th percentile among comparable cases."""
    return CourtRun.shared(spark, data_dir).clean.select("case_id", "commitment_term", "nth_percentile")


def peer_group_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 75th percentile of sentence years per peer group, with its size."""
    return cleaning.peer_thresholds(CourtRun.shared(spark, data_dir).clean)


def approx_peer_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peer-group 75th percentiles from bounded-size quantile sketches."""
    return cleaning.peer_thresholds(CourtRun.shared(spark, data_dir).clean, exact=False)


def mean_sentence_by_peer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentence beside the 75th percentile, per peer group, in one aggregation."""
    clean = CourtRun.shared(spark, data_dir).clean
    return (clean.groupBy(*PEER_GROUP)
            .agg(F.count(F.lit(1)).alias("n_cases"),
                 F.avg("commitment_term").alias("mean_commitment_term"),
                 cleaning.lower_quantile("commitment_term", 0.75).alias("nth_percentile")))


def _excess_rate(clean: DataFrame, keys: list[str]) -> DataFrame:
    excess = (F.col("commitment_term") > F.col("nth_percentile")).cast("long")
    return (clean.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_cases"), F.sum(excess).alias("n_excess"))
            .withColumn("excess_rate", F.col("n_excess") / F.col("n_cases")))


def excess_sentence_rate_by_judge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sentencing judge's cases sentenced above their peer 75th percentile."""
    return _excess_rate(CourtRun.shared(spark, data_dir).clean, ["sentence_judge"])


def excess_sentence_rate_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cases sentenced above their peer 75th percentile, per race and gender."""
    return _excess_rate(CourtRun.shared(spark, data_dir).clean, ["race", "gender"])


def excess_sentence_rate_by_judge_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sentencing judge and incident year, the share of cases sentenced above their peer
    75th percentile, to see whether a judge's excess sentencing changes over time.

    The year is read from the incident date text in either served format; cases
    without a readable date form their own group (null year).
    """
    clean = CourtRun.shared(spark, data_dir).clean.withColumn("incident_year", year_of("incident_begin_date"))
    return _excess_rate(clean, ["sentence_judge", "incident_year"])


def peer_group_coverage(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per peer group: cases on each side of the cutoff, and whether any case can be flagged.

    The 75th percentile is the ceil(0.75*n)-th smallest sentence, which is the
    largest one while the group has three cases or fewer; such a group can
    never hold a case sentenced above its threshold (``can_exceed`` false).
    """
    run = CourtRun.shared(spark, data_dir)
    side = run.side(cutoff)
    return (run.clean.groupBy(*PEER_GROUP)
            .agg(F.count(F.lit(1)).alias("n_cases"),
                 F.count(F.when(side == "batch", 1)).alias("batch_cases"),
                 F.count(F.when(side == "speed", 1)).alias("speed_cases"),
                 F.count(F.when(side == "undated", 1)).alias("undated_cases"))
            .withColumn("can_exceed", F.col("n_cases") >= 4))


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered index and one-hot slot of every category of the encoded columns."""
    return CourtRun.shared(spark, data_dir).category_table


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero entries of every clean case's feature vector as (case, slot) rows."""
    run = CourtRun.shared(spark, data_dir)
    return one_hot_rows(run.clean, run.category_table, run.category_index)


def batch_speed_split(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Side of each clean case: incident date text up to the cutoff, after it, or none."""
    run = CourtRun.shared(spark, data_dir)
    return run.clean.select("case_id", "incident_begin_date", run.side(cutoff).alias("side"))


SPEED_COLUMNS = [
    "case_id", "updated_offense_category", "disposition_charged_offense_title",
    "incident_begin_date", "judge", "charge_count", "age_at_incident", "bond_amount_current",
    "sentence_judge", "unit", "gender", "race", "court_name", "offense_category",
    "nth_percentile", "commitment_term",
]


def speed_slice_view(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Clean cases after the cutoff with the columns the speed layer needs."""
    run = CourtRun.shared(spark, data_dir)
    return run.clean.filter(run.side(cutoff) == "speed").select(*SPEED_COLUMNS)


def preview_first_cases(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` clean cases with the smallest case ids: a repeatable preview (top-k)."""
    clean = CourtRun.shared(spark, data_dir).clean
    return (clean.orderBy("case_id").limit(n)
            .select("case_id", "offense_category", "disposition_charged_offense_title",
                    "commitment_term", "nth_percentile"))


def parse_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four numeric text fields of every linked row, read by the cleaning rules."""
    parsed = cleaning.with_parsed_numbers(CourtRun.shared(spark, data_dir).linked)
    return parsed.select(*CHARGE_KEY, F.col("_age").alias("age_at_incident"),
                         F.col("_count").alias("charge_count"),
                         F.col("_term").alias("commitment_term"),
                         F.col("_bond").alias("bond_amount_current"))


def sentence_term_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence years of every linked row and whether its unit passes the unit filter."""
    parsed = cleaning.with_parsed_numbers(CourtRun.shared(spark, data_dir).linked)
    return parsed.select(*CHARGE_KEY, "commitment_term", "commitment_unit",
                         F.col("_term").alias("term"), F.col("_years").alias("years"),
                         F.col("_kept").alias("kept"))


def unit_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every exact commitment unit text and whether the filter keeps it."""
    linked = CourtRun.shared(spark, data_dir).linked
    return (linked.groupBy("commitment_unit").agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("kept", unit_kept("commitment_unit")))


def unparsable_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null numeric texts that read as null, counted per column and text."""
    parsed = cleaning.with_parsed_numbers(CourtRun.shared(spark, data_dir).linked)
    pairs = [("age_at_incident", "_age"), ("charge_count", "_count"),
             ("commitment_term", "_term"), ("bond_amount_current", "_bond")]
    long = parsed.select(F.inline(F.array(*[
        F.struct(F.lit(raw).alias("column_name"), F.col(raw).alias("raw_text"),
                 F.col(val).isNull().alias("_null")) for raw, val in pairs])))
    return (long.filter(F.col("raw_text").isNotNull() & F.col("_null"))
            .groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).alias("n_rows")))


def _median_values(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    parsed = cleaning.with_parsed_numbers(CourtRun.shared(spark, data_dir).linked)
    medians = cleaning.collect_medians(
        cleaning.fill_medians(cleaning.median_inputs(parsed.filter("_kept")), exact))
    return spark.createDataFrame([tuple(medians[c] for c in cleaning.MEDIAN_COLUMNS)],
                                 ", ".join(f"{c} double" for c in cleaning.MEDIAN_COLUMNS))


def median_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower medians of age, bond, sentence years and charge count over kept rows."""
    return _median_values(spark, data_dir, exact=True)


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill medians from quantile sketches, with a rank error of at most n / 10000."""
    return _median_values(spark, data_dir, exact=False)


def one_charge_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """The charge row chosen to represent each case, and the case's kept row count."""
    parsed = cleaning.with_parsed_numbers(CourtRun.shared(spark, data_dir).linked)
    cases = cleaning.one_row_per_case(parsed.filter("_kept"))
    return cases.select("case_id", "case_participant_id", "charge_version_id", "n_rows")


def collapse_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many kept charge rows the one-row-per-case step discards."""
    parsed = cleaning.with_parsed_numbers(CourtRun.shared(spark, data_dir).linked)
    per_case = parsed.filter("_kept").groupBy("case_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_case.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("unit_rows"),
                         F.count(F.lit(1)).alias("cases"),
                         F.count(F.when(F.col("n") > 1, 1)).alias("multi_row_cases"))
            .select("unit_rows", "cases", (F.col("unit_rows") - F.col("cases")).alias("rows_dropped"),
                    "multi_row_cases",
                    F.when(F.col("unit_rows") > 0,
                           (F.col("unit_rows") - F.col("cases")) / F.col("unit_rows"))
                    .alias("share_dropped")))


def initiation_exploratory_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initiation records without the three bond fields."""
    drop = {"bond_type_current", "bond_amount_current", "bond_electronic_flag_current"}
    return CourtRun.shared(spark, data_dir).initiation.select(
        *[c for c in INITIATION_FIELDS if c not in drop])


def common_charge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct key triples found in all three sources (null parts equal)."""
    return link.common_keys(list(CourtRun.shared(spark, data_dir).sources.values()))


def unlinked_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key triples missing from at least one source, with the sources holding and lacking them."""
    return link.unlinked_keys(CourtRun.shared(spark, data_dir).sources)


def duplicate_charge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, keys on several rows, with how many of those rows differ."""
    parts = [link.duplicate_keys(df).select(F.lit(name).alias("dataset"), "*")
             for name, df in CourtRun.shared(spark, data_dir).sources.items()]
    return reduce(DataFrame.unionByName, parts)


def exact_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, how many rows repeat another row exactly."""
    parts = [link.exact_duplicate_counts(df).select(F.lit(name).alias("dataset"), "*")
             for name, df in CourtRun.shared(spark, data_dir).sources.items()]
    return reduce(DataFrame.unionByName, parts)


def stage_counts(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Row counts from the raw sources down to the batch and speed sides."""
    run = CourtRun.shared(spark, data_dir)
    return stage_count_table(run, cutoff)


def stage_count_table(run: CourtRun, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Counts of each stage of a run, in three scans: of the sources' keys, of the linked rows and of the clean cases."""
    spark = run.spark
    parsed = cleaning.with_parsed_numbers(run.linked)
    sides = run.clean.groupBy(run.side(cutoff).alias("side")).count()
    linked = parsed.agg(F.count("*").alias("linked_rows"), F.count_if("_kept").alias("unit_rows"),
                        F.count_distinct(F.when(F.col("_kept"), F.col("case_id"))).alias("cases"))
    side_counts = {r["side"]: r["count"] for r in sides.collect()}
    counts = link.key_counts(run.sources).first().asDict() | linked.first().asDict()
    counts["clean_rows"] = sum(side_counts.values())
    counts["capped_out"] = counts["cases"] - counts["clean_rows"]
    for s in ("batch", "speed", "undated"):
        counts[f"{s}_rows"] = side_counts.get(s, 0)
    order = ["initiation_rows", "disposition_rows", "sentencing_rows", "common_keys",
             "linked_rows", "unit_rows", "cases", "capped_out", "clean_rows", "batch_rows",
             "speed_rows", "undated_rows"]
    return spark.createDataFrame([(k, int(counts[k])) for k in order], "stage string, n bigint")
