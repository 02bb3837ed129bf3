"""Where each value stands among all values: exact and approximate percentiles.

Neither form sorts all rows in one task.  The exact form counts each
distinct value, splits the distinct values into ranges of similar size from
a quantile sketch, and adds per-range offsets to ranks within each range.
The approximate form reads ranks off a bounded set of sketch quantiles.
"""

from __future__ import annotations

import bisect

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of value ranges used to spread the exact ranking over tasks.
RANGE_COUNT = 512
# Quantile points and their relative rank error for the approximate form: the
# share below a value is off by at most (1/points + error) * n/(n-1) <= 6e-4.
SKETCH_POINTS = 4000
SKETCH_ERROR = 5e-5


def _ranges(values: DataFrame, col: str, count: int) -> list[float]:
    """Strictly increasing split points for a Bucketizer, open at both ends."""
    probs = [i / count for i in range(1, count)]
    cuts = sorted(set(values.approxQuantile(col, probs, 1.0 / (4 * count)))) if count > 1 else []
    return [float("-inf"), *cuts, float("inf")]


def smaller_counts(df: DataFrame, col: str, range_count: int = RANGE_COUNT) -> DataFrame:
    """Each distinct value of ``col`` with the number of rows holding a strictly smaller value.

    Distinct values are counted first (partial aggregation collapses ties),
    bucketed into ranges of similar size, and ranked within each range; the
    offsets of the ranges come from a cumulative sum over one row per range.
    """
    distinct = df.groupBy(col).agg(F.count(F.lit(1)).alias("_c")).filter(F.col(col).isNotNull())
    splits = _ranges(distinct, col, range_count)
    bucketed = Bucketizer(splits=splits, inputCol=col, outputCol="_r").transform(distinct)
    totals = bucketed.groupBy("_r").agg(F.sum("_c").alias("_t"))
    offsets = totals.withColumn(
        "_off", F.coalesce(F.sum("_t").over(Window.orderBy("_r").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    within = F.coalesce(F.sum("_c").over(Window.partitionBy("_r").orderBy(col).rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    ranked = bucketed.withColumn("_within", within)
    return (ranked.join(F.broadcast(offsets.select("_r", "_off")), "_r")
            .select(col, (F.col("_off") + F.col("_within")).alias("n_smaller")))


def empirical_percentile(df: DataFrame, col: str, out: str = "empirical_percentile") -> DataFrame:
    """Share of rows with a strictly smaller value: smaller / (n - 1), 0 when n is 1."""
    n = df.count()
    ranks = smaller_counts(df, col)
    denom = max(n - 1, 1)
    return df.join(ranks, col, "left").withColumn(
        out, F.when(F.lit(n) > 1, F.col("n_smaller") / F.lit(float(denom))).otherwise(F.lit(0.0))
    ).drop("n_smaller")


def approx_percentile(df: DataFrame, col: str, out: str = "approx_percentile",
                      points: int = SKETCH_POINTS, error: float = SKETCH_ERROR) -> DataFrame:
    """Approximate share of rows with a smaller value, from sketch quantiles.

    ``points + 1`` quantiles of the column are taken from one pass of a
    quantile sketch; the share below a value is read as the fraction of
    those quantiles below it, found by binary search (a Bucketizer) and a
    broadcast lookup of at most ``points + 2`` rows, with no shuffle of the
    rows.
    """
    n = df.count()
    if n <= 1:
        return df.withColumn(out, F.lit(0.0))
    probs = [i / points for i in range(points + 1)]
    quantiles = sorted(df.approxQuantile(col, probs, error))
    distinct = sorted(set(quantiles))
    below_or_equal = [bisect.bisect_right(quantiles, u) for u in distinct]
    splits = [float("-inf"), *distinct, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=col, outputCol="_b").transform(df)
    # Bucket b holds x with u_b <= x < u_{b+1} (u_0 = -inf).  Quantiles below x number
    # C_b when x > u_b and C_{b-1} when x == u_b, C_b counting quantiles <= u_b.
    counts = [0, *below_or_equal]
    lookup = df.sparkSession.createDataFrame(
        [(b, float("-inf") if b == 0 else distinct[b - 1], counts[b], counts[max(b - 1, 0)])
         for b in range(len(counts))],
        "_b int, _lo double, _at long, _before long")
    joined = bucketed.withColumn("_b", F.col("_b").cast("int")).join(F.broadcast(lookup), "_b")
    below = F.when(F.col(col) > F.col("_lo"), F.col("_at")).otherwise(F.col("_before"))
    share = (below - F.lit(1)).cast("double") / F.lit(float(points))
    scaled = F.least(F.greatest(share * F.lit(n / (n - 1)), F.lit(0.0)), F.lit(1.0))
    return joined.withColumn(out, scaled).drop("_b", "_lo", "_at", "_before")
