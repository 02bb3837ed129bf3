"""Toxicity scores from boosted trees over a dozen dense features of a text.

The features measure how densely a text uses words typical of toxic documents
and how near those stand to the second person, besides its capitals,
punctuation and obfuscated words.  The typical words are learned from labelled
documents in whatever languages these have.  Isotonic regression on rows that
the trees have not seen turns their output into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log1p

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pronouns of the second person in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre "
                          "vos tú ti tu tus usted ustedes vosotros vuestro".split())
FEATURES = ("term_rate", "distinct_terms", "strongest_term", "term_weight", "near_you", "capital_rate",
            "punctuation_rate", "exclamation_rate", "obfuscated_rate", "log_words")
#: Parts into which labelled rows are dealt, so that no row is described with terms learned from itself.
FOLDS = 4
#: Lengths of word beginnings that count as terms beside whole words: inflected words share them.
STEMS = (5, 7)
_WORD = re.compile(r"[^\W\d_]+")
_OBFUSCATED = re.compile(r"[^\W\d_][\d@$*!.\-_]{1,2}[^\W\d_]")
_NEAR = 5


def learn_terms(labelled: DataFrame, max_terms: int = 20_000, min_docs: int = 3, min_odds: float = 8) -> list[dict[str, float]]:
    """Terms typical of toxic documents with their log odds, learned without each fold and, last, from all.

    ``labelled`` has (text, label, fold).  A term is typical when at least
    ``min_docs`` toxic documents have it and it is ``min_odds`` times as common in
    toxic documents as in others; the ``max_terms`` most common are used.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))

    def stems(length: int) -> Column:
        longer = F.filter(words, lambda w: F.length(w) > length)
        return F.array_distinct(F.transform(longer, lambda w: F.concat(F.substring(w, 1, length), F.lit("~"))))

    terms = labelled.select("fold", "label", F.explode(F.concat(words, *map(stems, STEMS))).alias("term"))
    toxic = [F.count(F.when((F.col("label") > 0) & (F.col("fold") == k), 1)).alias(f"toxic{k}") for k in range(FOLDS)]
    clean = [F.count(F.when((F.col("label") <= 0) & (F.col("fold") == k), 1)).alias(f"clean{k}") for k in range(FOLDS)]
    counted = terms.groupBy("term").agg(*toxic, *clean)
    in_toxic, in_clean = (sum(F.col(f"{kind}{k}") for k in range(FOLDS)) for kind in ("toxic", "clean"))
    sizes = {(r["fold"], r["label"] > 0): r["count"] for r in labelled.groupBy("fold", "label").count().collect()}
    total = [sum(n for (_, toxic), n in sizes.items() if toxic == kind) for kind in (True, False)]
    typical = (counted.where((in_toxic >= min_docs) & (in_toxic * (total[1] + 1) >= min_odds * (in_clean + 0.5) * (total[0] + 1) / 2))
               .orderBy(in_toxic.desc(), "term").limit(max_terms).collect())
    found = []
    for left_out in [*range(FOLDS), None]:
        kept = [k for k in range(FOLDS) if k != left_out]
        n_toxic, n_clean = (sum(sizes.get((k, kind), 0) for k in kept) for kind in (True, False))
        weights = {}
        for row in typical:
            toxic_docs, clean_docs = (sum(row[f"{kind}{k}"] for k in kept) for kind in ("toxic", "clean"))
            odds = (toxic_docs + 0.1) / (n_toxic + 1) * (n_clean + 1) / (clean_docs + 0.5)
            if toxic_docs >= min_docs - (left_out is not None) and odds >= min_odds:
                weights[row["term"]] = log(odds)
        found.append(weights)
    return found


def _capitals(text: str, folded: str) -> int:
    """Characters that lower-casing changes."""
    if len(text) != len(folded):
        return sum(c != c.lower() for c in text)
    return int((np.frombuffer(text.encode("utf-32-le"), "<u4") != np.frombuffer(folded.encode("utf-32-le"), "<u4")).sum())


def describe(text: str, terms: dict[str, float]) -> list[float]:
    """The features of one text, in the order of ``FEATURES``; all are 0 for a text without words."""
    folded = text.lower()
    words = _WORD.findall(folded)
    if not words:
        return [0.0] * len(FEATURES)
    counts, hits = Counter(words), {}
    for word in counts:
        weight = terms.get(word) or max(terms.get(word[:n] + "~", 0.0) if len(word) > n else 0.0 for n in STEMS)
        if weight:
            hits[word] = weight
    n_hits = sum(counts[w] for w in hits)
    near = 0
    if hits and not SECOND_PERSON.isdisjoint(counts):
        you = [i for i, w in enumerate(words) if w in SECOND_PERSON]
        beside = {i + d for i in you for d in range(-_NEAR, _NEAR + 1)}
        near = sum(w in hits and i in beside for i, w in enumerate(words))
    size, n = len(text), len(words)
    marks = sum(text.count(c) for c in ".,;:!?\"'()[]{}#*$%&|<>@~^_-")
    return [n_hits / n, log1p(len(hits)), max(hits.values(), default=0.0), sum(counts[w] * v for w, v in hits.items()) / n,
            near / max(1, n_hits), _capitals(text, folded) / size, marks / size,
            text.count("!") / n, len(_OBFUSCATED.findall(folded)) / n, log1p(n)]


def with_features(texts: DataFrame, terms: list[dict[str, float]]) -> DataFrame:
    """(doc_id, fold, label, features...) of ``texts(doc_id, text, fold, label)``; fold -1 uses the terms of all folds."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)
    schema = "doc_id long, fold int, label double, " + ", ".join(f"{f} double" for f in FEATURES)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for batch in rows:
            texts, folds = batch.column("text"), batch.column("fold").to_pylist()
            found = [describe(t.as_py(), terms[fold]) for t, fold in zip(texts, folds)]
            columns = [pa.array(c, pa.float64()) for c in zip(*found)] or [pa.array([], pa.float64())] * len(FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("fold"), batch.column("label"), *columns],
                                             ["doc_id", "fold", "label", *FEATURES])

    return texts.select("doc_id", "text", "fold", "label").mapInArrow(batches, schema)


@dataclass
class ToxicityModel:
    """Terms, trees and calibration; without both kinds of labels every score is ``share``."""

    share: float
    terms: list[dict[str, float]]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc_id, score) of every document, whole texts read; a null text counts as empty."""
        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                            F.lit(-1).alias("fold"), F.lit(0.0).alias("label"))
        if self.trees is None:
            return texts.select("doc_id", F.lit(self.share).alias("score"))
        raw = _tree_scores(self.trees, with_features(texts, self.terms))
        score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score"))
        return self.calibration.transform(raw).select("doc_id", score.alias("score"))


def _assembled(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)


def _tree_scores(trees: GBTClassificationModel, features: DataFrame) -> DataFrame:
    scored = trees.transform(_assembled(features))
    return scored.select("doc_id", "label", vector_to_array("rawPrediction")[1].alias("margin"))


def fit_toxicity(labelled: DataFrame, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Fit on ``labelled(doc_id, text, label)``, a bounded sample; the first fold calibrates what the others teach."""
    rows = labelled.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int")).checkpoint()
    sizes = {(r["calibrates"], r["label"]): r["count"]
             for r in rows.groupBy((F.col("fold") == 0).alias("calibrates"), "label").count().collect()}
    share = sum(n for (_, label), n in sizes.items() if label > 0) / max(1, sum(sizes.values()))
    if len({label for _, label in sizes}) < 2 or len([1 for c, _ in sizes if not c]) < 2:
        return ToxicityModel(share, [{}] * (FOLDS + 1))
    terms = learn_terms(rows)
    features = with_features(rows, terms).coalesce(4).checkpoint()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(_assembled(features.where("fold <> 0")))
    held = features if len([1 for c, _ in sizes if c]) < 2 else features.where("fold = 0")
    calibration = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(_tree_scores(model, held))
    return ToxicityModel(share, terms, model, calibration)
