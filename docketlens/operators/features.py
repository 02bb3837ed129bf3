"""Category indexes, one-hot encoding and the model feature vector.

Categories of each encoded column are numbered by falling frequency over all
linked charges, ties by code-point order of the text.  A column of k
categories takes k - 1 one-hot slots; the last category encodes as all
zeros.  The feature vector is the three numbers followed by the one-hots of
the seven categorical features, in a fixed order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketlens.schemas import CATEGORICAL_FEATURES, ENCODED_COLUMNS, NUMERIC_FEATURES


CATEGORY_PREFIX = "="


def _long_form(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, category) rows, one per input row and column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category"))
                      for c in cols])
    return df.select(F.inline(pairs))


def category_index_table(filled: DataFrame, cols: list[str] = ENCODED_COLUMNS) -> DataFrame:
    """Index, row count and one-hot slot of every category of each column.

    Counting is a grouped aggregate with map-side combine; numbering is a
    window per column over its distinct categories only, whose number is
    the width of the one-hot encoding.
    """
    counts = (_long_form(filled, cols)
              .groupBy("column_name", "category")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    by_freq = Window.partitionBy("column_name").orderBy(F.desc("n_rows"), F.asc("category"))
    per_col = Window.partitionBy("column_name")
    indexed = (counts
               .withColumn("category_index", (F.row_number().over(by_freq) - 1).cast("int"))
               .withColumn("_k", F.count(F.lit(1)).over(per_col)))
    return indexed.select(
        "column_name", "category", "category_index", "n_rows",
        F.when(F.col("category_index") < F.col("_k") - 1, F.col("category_index"))
        .cast("int").alias("slot"))


@dataclass
class CategoryIndex:
    """Ordered categories of each encoded column, as the fitted encoders hold them."""

    labels: dict[str, list[str]]

    @classmethod
    def from_table(cls, table: DataFrame) -> "CategoryIndex":
        """Collect the category lists; their size is the width of the encoding."""
        rows = table.select("column_name", "category", "category_index").collect()
        labels: dict[str, list[tuple[int, str]]] = {}
        for r in rows:
            labels.setdefault(r["column_name"], []).append((r["category_index"], r["category"]))
        return cls({c: [v for _, v in sorted(vals)] for c, vals in labels.items()})

    def slots(self, col: str) -> int:
        return max(len(self.labels.get(col, [])) - 1, 0)

    def slot_offsets(self, cols: list[str] = CATEGORICAL_FEATURES) -> dict[str, int]:
        """First feature-vector slot of each categorical column's one-hot block."""
        offsets, nxt = {}, len(NUMERIC_FEATURES)
        for c in cols:
            offsets[c] = nxt
            nxt += self.slots(c)
        return offsets

    def width(self, cols: list[str] = CATEGORICAL_FEATURES) -> int:
        return len(NUMERIC_FEATURES) + sum(self.slots(c) for c in cols)

    def feature_names(self, cols: list[str] = CATEGORICAL_FEATURES) -> list[str]:
        """Name of every slot: the column for numbers, ``column=category`` for one-hots."""
        names = list(NUMERIC_FEATURES)
        for c in cols:
            names += [f"{c}={v}" for v in self.labels.get(c, [])[:self.slots(c)]]
        return names

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(c, v, i) for c, vals in self.labels.items() for i, v in enumerate(vals)]
        return spark.createDataFrame(rows, "column_name string, category string, category_index int")


def empty_feature_frame(spark: SparkSession) -> DataFrame:
    """An empty frame with the model input columns; the pipeline learns nothing from rows."""
    schema = ", ".join([f"{c} double" for c in NUMERIC_FEATURES] + [f"{c} string" for c in CATEGORICAL_FEATURES])
    return spark.createDataFrame([], schema)


def fit_feature_pipeline(df: DataFrame, index: CategoryIndex,
                         cols: list[str] = CATEGORICAL_FEATURES,
                         output: str = "features") -> PipelineModel:
    """Indexer, one-hot encoder and assembler with the categories fixed by ``index``.

    The indexer is built from the known category lists and attaches them as
    column metadata, so the encoder learns its sizes without a pass over the
    data.  A column with a single category contributes no slot and is left
    out of the vector.
    """
    used = [c for c in cols if index.slots(c) > 0]
    cat_cols = [f"{c}__cat" for c in used]
    idx_cols = [f"{c}__idx" for c in used]
    vec_cols = [f"{c}__vec" for c in used]
    stages = []
    if used:
        # The encoder names its slots after the categories and rejects an empty
        # name, so categories are indexed with a one-character prefix; the
        # prefix changes neither the order nor the slots.
        prefixed = ", ".join(f"concat('{CATEGORY_PREFIX}', `{c}`) AS `{p}`" for c, p in zip(used, cat_cols))
        stages.append(SQLTransformer(statement=f"SELECT *, {prefixed} FROM __THIS__"))
        stages += [StringIndexerModel.from_labels(
            [CATEGORY_PREFIX + v for v in index.labels[c]], inputCol=cat, outputCol=idx,
            handleInvalid="error") for c, cat, idx in zip(used, cat_cols, idx_cols)]
        stages.append(OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, dropLast=True))
    stages.append(VectorAssembler(inputCols=[*NUMERIC_FEATURES, *vec_cols], outputCol=output,
                                  handleInvalid="error"))
    return Pipeline(stages=stages).fit(df)


def one_hot_rows(clean: DataFrame, index_table: DataFrame, index: CategoryIndex,
                 cols: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Non-zero feature-vector entries of every case as (case_id, slot, feature, value).

    Category slots come from an equi-join with the category index, whose row
    count is the encoding width (known, since the index is held by the
    model); it is broadcast only when that count is small.
    """
    spark = clean.sparkSession
    offsets = index.slot_offsets(cols)
    numeric = clean.select(
        "case_id",
        F.inline(F.array(*[F.struct(F.lit(i).alias("slot"), F.lit(c).alias("feature"),
                                    F.col(c).cast("double").alias("value"))
                           for i, c in enumerate(NUMERIC_FEATURES)])))
    numeric = numeric.filter(F.col("value") != 0)
    offset_df = spark.createDataFrame([(c, o) for c, o in offsets.items()],
                                      "column_name string, _offset int")
    slots = (index_table.filter(F.col("slot").isNotNull())
             .join(offset_df, "column_name")
             .select("column_name", "category",
                     (F.col("_offset") + F.col("slot")).alias("slot"),
                     F.concat_ws("=", "column_name", "category").alias("feature")))
    categorical = clean.select("case_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in cols])))
    cat_rows = (categorical.join(slots, ["column_name", "category"], "inner")
                .select("case_id", "slot", "feature", F.lit(1.0).alias("value")))
    return numeric.unionByName(cat_rows)


def with_one_hot(df: DataFrame, index: CategoryIndex, cols: list[str] = ENCODED_COLUMNS) -> DataFrame:
    """Add a ``<col>_onehot`` vector for each encoded column (k - 1 slots, last category all zeros).

    A column with a single category has no slot and gets no vector.
    """
    used = [c for c in cols if index.slots(c) > 0]
    if not used:
        return df
    prefixed = ", ".join(f"concat('{CATEGORY_PREFIX}', `{c}`) AS `{c}__cat`" for c in used)
    stages = [SQLTransformer(statement=f"SELECT *, {prefixed} FROM __THIS__")]
    stages += [StringIndexerModel.from_labels([CATEGORY_PREFIX + v for v in index.labels[c]],
                                              inputCol=f"{c}__cat", outputCol=f"{c}__idx",
                                              handleInvalid="error") for c in used]
    stages.append(OneHotEncoder(inputCols=[f"{c}__idx" for c in used],
                                outputCols=[f"{c}_onehot" for c in used], dropLast=True))
    encoded = Pipeline(stages=stages).fit(df).transform(df)
    return encoded.drop(*[f"{c}__cat" for c in used], *[f"{c}__idx" for c in used])
