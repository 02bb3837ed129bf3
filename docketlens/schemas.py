"""Declared schemas of the court datasets and of the derived tables.

The three source datasets are served by an open-data portal as charge-level
records.  Their fields are declared here in the portal's field order; every
field is text except the two boolean flags.  The same declarations are used
to parse fetched JSON pages and landed JSON records.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Link key shared by the three sources.
CHARGE_KEY = ["case_id", "case_participant_id", "charge_version_id"]

# Declared fields of the three source datasets, in declared order.
INITIATION_FIELDS = [
    "case_id", "case_participant_id", "received_date", "offense_category",
    "primary_charge", "charge_id", "charge_version_id", "charge_offense_title",
    "charge_count", "chapter", "act", "section", "class", "aoic", "event",
    "event_date", "age_at_incident", "gender", "race", "incident_begin_date",
    "law_enforcement_agency", "arrest_date", "felony_review_date",
    "felony_review_result", "arraignment_date", "updated_offense_category",
    "bond_type_current", "bond_amount_current", "bond_electronic_flag_current",
]

DISPOSITION_FIELDS = [
    "case_id", "case_participant_id", "offense_category", "primary_charge",
    "charge_id", "charge_version_id", "charge_offense_title", "judge", "chapter",
    "act", "section", "class", "aoic", "event", "event_date", "age_at_incident",
    "gender", "race", "incident_begin_date", "incident_end_date", "arrest_date",
    "law_enforcement_agency", "unit", "incident_city", "received_date",
    "arraignment_date", "updated_offense_category", "charge_count",
]

SENTENCING_FIELDS = [
    "case_id", "case_participant_id", "offense_category", "primary_charge",
    "charge_id", "charge_version_id", "disposition_charged_offense_title",
    "charge_count", "disposition_date", "disposition_charged_chapter",
    "disposition_charged_act", "disposition_charged_section",
    "disposition_charged_class", "disposition_charged_aoic", "charge_disposition",
    "sentence_judge", "court_name", "court_facility", "sentence_phase",
    "sentence_date", "sentence_type", "current_sentence", "commitment_type",
    "commitment_term", "commitment_unit", "length_of_case_in_days",
    "age_at_incident", "race", "gender", "incident_city", "incident_begin_date",
    "arrest_date", "felony_review_date", "felony_review_result",
    "arraignment_date", "updated_offense_category",
]

BOOLEAN_FIELDS = {"primary_charge", "current_sentence"}

DATASET_FIELDS = {
    "initiation": INITIATION_FIELDS,
    "disposition": DISPOSITION_FIELDS,
    "sentencing": SENTENCING_FIELDS,
}

SOURCE_DATASETS = ["initiation", "disposition", "sentencing"]


def dataset_schema(dataset: str) -> T.StructType:
    """Declared schema of a source dataset: booleans for the two flags, text otherwise."""
    return T.StructType([
        T.StructField(name, T.BooleanType() if name in BOOLEAN_FIELDS else T.StringType(), True)
        for name in DATASET_FIELDS[dataset]
    ])


# Columns each source contributes to the linked charge table, so that every
# non-key column has exactly one owning source.
INITIATION_OWNED = [
    "updated_offense_category", "bond_type_current", "bond_amount_current",
    "bond_electronic_flag_current",
]
DISPOSITION_OWNED = [
    "chapter", "act", "section", "class", "aoic", "event", "event_date",
    "law_enforcement_agency", "judge", "unit", "incident_end_date", "received_date",
    "charge_count",
]
SENTENCING_OWNED = [
    "charge_id", "offense_category", "primary_charge",
    "disposition_charged_offense_title", "age_at_incident", "gender", "race",
    "incident_begin_date", "arrest_date", "arraignment_date", "sentence_judge",
    "court_name", "court_facility", "sentence_phase", "sentence_date",
    "sentence_type", "current_sentence", "commitment_type", "commitment_term",
    "commitment_unit", "length_of_case_in_days", "felony_review_date",
    "felony_review_result",
]

LINKED_COLUMNS = CHARGE_KEY + INITIATION_OWNED + DISPOSITION_OWNED + SENTENCING_OWNED

# Categorical columns that are filled with "unknown" and one-hot encoded.
ENCODED_COLUMNS = [
    "sentence_judge", "unit", "gender", "race", "court_name", "offense_category",
    "disposition_charged_offense_title", "bond_type_current",
]

# Model inputs, in feature-vector order: three numbers, then seven one-hots.
NUMERIC_FEATURES = ["charge_count", "age_at_incident", "bond_amount_current"]
CATEGORICAL_FEATURES = [
    "sentence_judge", "unit", "gender", "race", "court_name", "offense_category",
    "disposition_charged_offense_title",
]

# Numeric text fields and how they are read.
INTEGER_FIELDS = ["age_at_incident", "charge_count", "commitment_term"]
FLOAT_FIELDS = ["bond_amount_current"]

# Peer group of comparable cases.
PEER_GROUP = ["charge_count", "offense_category", "disposition_charged_offense_title"]

# The eleven text fields of a case message, in message order.
MESSAGE_FIELDS = [
    "case_id", "charge_count", "age_at_incident", "bond_amount_current", "judge",
    "unit", "gender", "race", "court_name", "offense_category",
    "disposition_charged_offense_title",
]

# Cells of the keyed serving table, all text, keyed by case_id.
SERVING_COLUMNS = [
    "case_id", "offense_category", "offense_title", "received_date", "judge",
    "predicted_risk_percentile",
]

# Columns of a message topic as a Kafka source presents them (value as text).
MESSAGE_TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])
