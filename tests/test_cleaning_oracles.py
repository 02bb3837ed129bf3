"""The linking and cleaning jobs agree with their reference SQL on two data sets."""

import os

import pytest

from docketlens.plans import cleaning, cleaning_sql
from tests.compare import assert_same_rows

CASES = [
    ("link_charge_records", "LINKED_CHARGE_RECORDS_SQL"),
    ("clean_case_table", "CLEAN_CASE_TABLE_SQL"),
    ("case_sentence_thresholds", "CASE_SENTENCE_THRESHOLDS_SQL"),
    ("peer_group_thresholds", "PEER_GROUP_THRESHOLDS_SQL"),
    ("approx_peer_thresholds", "PEER_GROUP_THRESHOLDS_SQL"),
    ("mean_sentence_by_peer_group", "MEAN_SENTENCE_BY_PEER_GROUP_SQL"),
    ("excess_sentence_rate_by_judge", "EXCESS_SENTENCE_RATE_BY_JUDGE_SQL"),
    ("excess_sentence_rate_by_demographics", "EXCESS_SENTENCE_RATE_BY_DEMOGRAPHICS_SQL"),
    ("category_indexes", "CATEGORY_INDEXES_SQL"),
    ("one_hot_features", "ONE_HOT_FEATURES_SQL"),
    ("batch_speed_split", "BATCH_SPEED_SPLIT_SQL"),
    ("speed_slice_view", "SPEED_SLICE_VIEW_SQL"),
    ("preview_first_cases", "PREVIEW_FIRST_CASES_SQL"),
    ("parse_numeric_fields", "PARSE_NUMERIC_FIELDS_SQL"),
    ("sentence_term_years", "SENTENCE_TERM_YEARS_SQL"),
    ("unit_value_profile", "UNIT_VALUE_PROFILE_SQL"),
    ("unparsable_numeric_values", "UNPARSABLE_NUMERIC_VALUES_SQL"),
    ("median_fill_values", "MEDIAN_FILL_VALUES_SQL"),
    ("approx_median_fill", "MEDIAN_FILL_VALUES_SQL"),
    ("one_charge_per_case", "ONE_CHARGE_PER_CASE_SQL"),
    ("collapse_loss_report", "COLLAPSE_LOSS_REPORT_SQL"),
    ("initiation_exploratory_view", "INITIATION_EXPLORATORY_VIEW_SQL"),
    ("common_charge_keys", "COMMON_CHARGE_KEYS_SQL"),
    ("unlinked_charges", "UNLINKED_CHARGES_SQL"),
    ("duplicate_charge_keys", "DUPLICATE_CHARGE_KEYS_SQL"),
    ("exact_duplicate_records", "EXACT_DUPLICATE_RECORDS_SQL"),
    ("stage_counts", "STAGE_COUNTS_SQL"),
    ("excess_sentence_rate_by_judge_year", "EXCESS_SENTENCE_RATE_BY_JUDGE_YEAR_SQL"),
    ("peer_group_coverage", "PEER_GROUP_COVERAGE_SQL"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES)
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    df = getattr(cleaning, query)(spark, data_dir)
    assert_same_rows(df, data_dir, getattr(cleaning_sql, sql), rel=1e-6, abs_=1e-9)


def test_small_peer_groups_never_flag_a_case(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    coverage = {(r.charge_count, r.offense_category, r.disposition_charged_offense_title): r.can_exceed
                for r in cleaning.peer_group_coverage(spark, data_dir).collect()}
    clean = cleaning.clean_case_table(spark, data_dir).collect()
    for r in clean:
        if r.commitment_term > r.nth_percentile:
            assert coverage[(r.charge_count, r.offense_category, r.disposition_charged_offense_title)]
