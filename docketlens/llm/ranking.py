"""Quality scores learned from preferences between pairs of documents.

Under the Bradley-Terry model the odds that one document is preferred to
another depend on the difference of their scores alone.  With scores linear in
a text's measures, fitting them is logistic regression on differences of
measures, without an intercept.  A quantile of the scores then parts good from
bad.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlens.llm.quality_rules import text_measures
from docketlens.operators.percentiles import smaller_counts

#: SQL over the columns of ``text_measures``; rates are raised to logarithms, as small ones tell texts apart too.
MEASURES = {
    "symbols": "log1p(100 * n_symbols / greatest(n_words, 1))",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "log1p(10 * n_repeat_words / greatest(n_words, 1))",
    "word_length": "least(20, word_chars / greatest(n_words, 1))",
    "capitals": "log1p(10 * n_capitals / greatest(word_chars, 1))",
    "exclamations": "log1p(100 * n_exclamations / greatest(n_words, 1))",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "length": "log1p(n_words)",
}

#: Parts in which documents are numbered, and rows of pairs that one task of the fit takes.
LOTS = 1024
ROWS_PER_TASK = 100_000


def ranked_measures(docs: DataFrame) -> DataFrame:
    """(doc_id, measures...) of every document; those of a text without words are 0."""
    return text_measures(docs).select("doc_id", *[F.expr(f"cast({sql} as double)").alias(m) for m, sql in MEASURES.items()])


@dataclass
class PairwiseRanker:
    """A document's score is the weighted sum of its measures; ``threshold`` is the score that parts good from bad."""

    weights: dict[str, float]
    threshold: float = 0.0
    share: float = 0.5

    def score(self) -> Column:
        return sum((F.col(m) * w for m, w in self.weights.items()), F.lit(0.0))

    def probability(self, at_threshold: float) -> Column:
        """The score between 0 and 1, ``at_threshold`` for documents at the threshold; the learned share if nothing was learned."""
        if not self.weights:
            return F.lit(self.share)
        return 1 / (1 + F.exp(self.threshold - self.score() - log(at_threshold / (1 - at_threshold))))


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``slot``: the rows numbered from 0, lot by lot of a hash, so that no task sorts them all."""
    dealt = rows.withColumn("lot", F.pmod(F.xxhash64("doc_id", F.lit("lot")), F.lit(LOTS)))
    sizes = dealt.groupBy("lot").count()
    before = sizes.select("lot", (F.sum("count").over(Window.orderBy("lot")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("lot").orderBy("doc_id", *MEASURES)) - 1
    return dealt.withColumn("within", within).join(F.broadcast(before), "lot").select(
        (F.col("before") + F.col("within")).alias("slot"), *MEASURES)


def fit_ranker(measured: DataFrame, partners: int = 8) -> PairwiseRanker:
    """Fit on all rows of ``measured(doc_id, label, measures...)``.

    Every good document is preferred to ``partners`` bad ones drawn by a hash.
    The threshold is the least score above as many rows as there are bad documents.
    """
    rows = measured.checkpoint()
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    bad, total = counts.get(0.0, 0), sum(counts.values())
    if not bad or bad == total:
        return PairwiseRanker({}, share=(total - bad) / total if total else 0.5)
    others = _numbered(rows.where("label = 0")).withColumnsRenamed({m: f"other_{m}" for m in MEASURES})
    drawn = rows.where("label > 0").select("*", F.explode(F.sequence(F.lit(1), F.lit(partners))).alias("draw"))
    pairs = drawn.withColumn("slot", F.pmod(F.xxhash64("doc_id", "draw"), F.lit(bad))).join(others, "slot")
    # Each pair is told both ways round, as regression needs both outcomes.
    told = pairs.withColumn("preferred", F.explode(F.array(F.lit(1.0), F.lit(-1.0))))
    differences = told.select(F.greatest("preferred", F.lit(0.0)).alias("label"),
                              *[((F.col(m) - F.col(f"other_{m}")) * F.col("preferred")).alias(m) for m in MEASURES])
    vectors = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(differences).select("label", "features")
    parts = max(4, 2 * partners * (total - bad) // ROWS_PER_TASK)
    model = LogisticRegression(fitIntercept=False, regParam=1e-3, maxIter=100).fit(vectors.coalesce(parts).checkpoint())
    ranker = PairwiseRanker(dict(zip(MEASURES, map(float, model.coefficients))), share=1 - bad / total)
    scores = smaller_counts(rows.select(ranker.score().alias("score")), "score")
    ranker.threshold = scores.where(F.col("n_smaller") <= bad).agg(F.max("score")).first()[0]
    return ranker
