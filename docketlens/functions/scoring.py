"""Risk calibration, scores and risk bands as native column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketlens.functions.parse import FLOAT_TEXT

# Mean and standard deviation of the training risk used by the published
# scoring job to turn a risk into a percentile.
DEFAULT_RISK_MEAN = 0.6306682392110071
DEFAULT_RISK_STDDEV = 0.07616869432724285

# Abramowitz and Stegun formula 7.1.26 for erf(x), x >= 0 (largest error 1.5e-7).
_AS_P = 0.3275911
_AS_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def erf(x: Column) -> Column:
    """Error function, odd-extended from the x >= 0 approximation."""
    ax = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_AS_P) * ax)
    poly = F.lit(_AS_A[4])
    for a in reversed(_AS_A[:4]):
        poly = poly * t + F.lit(a)
    y = F.lit(1.0) - poly * t * F.exp(-(ax * ax))
    return F.signum(x) * y


def normal_percentile(x: Column, mu: float = DEFAULT_RISK_MEAN,
                      sigma: float = DEFAULT_RISK_STDDEV) -> Column:
    """Normal cumulative probability of ``x``: (1 + erf((x - mu) / (sigma * sqrt 2))) / 2."""
    return (F.lit(1.0) + erf((x - F.lit(mu)) / F.lit(sigma * math.sqrt(2.0)))) / 2


def risk_score(p: Column) -> Column:
    """Percentile times 100, rounded half up to a whole number (a double in 0..100)."""
    return F.round(p * 100, 0).cast("double")


def positive_probability(probability: Column) -> Column:
    """Probability of class 1 from a classifier's probability vector."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(probability)[1]


def score_from_text(text: Column) -> Column:
    """A served score cell read as a decimal number; null when it is not one."""
    return F.when(text.rlike(FLOAT_TEXT), F.regexp_extract(text, FLOAT_TEXT, 1).try_cast("double"))


def risk_band(score: Column) -> Column:
    """Band of a 0..100 score: lower up to 60, higher up to 90, then very high."""
    return (F.when(score.isNull(), F.lit("unavailable"))
            .when(score <= 60, F.lit("lower"))
            .when(score <= 90, F.lit("higher"))
            .otherwise(F.lit("very high")))


def comparison_pct(score: Column) -> Column:
    """Share of people compared against: 99 - s when lower, s - 1 when higher, else null."""
    return (F.when(score.isNull(), F.lit(None).cast("double"))
            .when(score <= 60, F.lit(99.0) - score)
            .when(score <= 90, score - F.lit(1.0))
            .otherwise(F.lit(None).cast("double")))


def score_text(score: Column) -> Column:
    """A score written as a decimal with one fractional digit, e.g. '73.0'."""
    return F.when(score.isNotNull(), F.format_string("%.1f", score))
