"""Mixing a corpus to target shares of its sources, languages and topics.

Token counts per combination of source, language and topic are raked by
iterative proportional fitting until the weights meet all three sets of target
shares.  Documents are then drawn with probabilities in proportion to weight
over tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlens.llm.quality_rules import split_words

DIMENSIONS = ("source", "lang", "topic")
#: Terms that tell what a text is about.
TOPIC_TERMS = {
    "law": ("license", "copyright", "all rights reserved", "warranty", "liability"),
    "contact": ("@", "phone", "call ", "contact", "address"),
    "computing": ("password", "token", "api", "server", "function"),
}


def topic_of(text: Column, terms: dict[str, tuple[str, ...]] = TOPIC_TERMS) -> Column:
    """The topic of which a text holds most terms, the first listed of several, or ``general``."""
    counts = {t: sum(F.contains(text, F.lit(term)).cast("int") for term in some) for t, some in terms.items()}
    most = F.greatest(F.lit(0), F.lit(0), *counts.values())
    return F.when(most > 0, F.coalesce(*[F.when(n == most, F.lit(t)) for t, n in counts.items()])).otherwise("general")


def tempered_shares(cells: DataFrame, dimension: str, exponent: float) -> DataFrame:
    """Target shares of a dimension's values: their token shares to a power, so that small ones gain on large ones."""
    totals = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("raised"))
    return totals.select(dimension, (F.col("raised") / F.sum("raised").over(Window.partitionBy())).alias("target"))


def _bounded(share: np.ndarray, groups: list[tuple[np.ndarray, np.ndarray]], bound: np.ndarray, passes: int,
             tolerance: float) -> tuple[np.ndarray, float]:
    """Weights below ``bound`` in proportion to factors of each dimension, and how far a sum is from its target at most."""
    free, off = share.copy(), np.inf
    for _ in range(passes):
        for codes, target in groups:
            free *= (target / np.bincount(codes, np.minimum(free, bound)))[codes]
        weight = np.minimum(free, bound)
        off = max(float(np.abs(np.bincount(codes, weight) / target - 1).max()) for codes, target in groups)
        if off <= tolerance:
            break
    return np.minimum(free, bound), off


def rake(cells: DataFrame, targets: dict[str, DataFrame], passes: int = 500, tolerance: float = 1e-3,
         keep_share: float | None = None) -> DataFrame:
    """``cells`` with ``weight``: token shares scaled until each dimension's sums meet its target shares.

    ``cells`` has one row for each combination of values, with its ``tokens``;
    ``targets`` has (value, target) for each dimension.  Stops when no sum is
    further from its target than ``tolerance`` of it, or after ``passes``.

    With ``keep_share``, that share of all tokens is to be drawn by weight, so no
    weight may ask for more tokens than its cell has.  Where the targets can't be
    met so, the share is lowered until they can.  The column ``kept`` has it.
    The cells are few, one for each combination, and are worked on in the driver.
    """
    for dimension, target in targets.items():
        cells = cells.join(target.withColumnRenamed("target", f"{dimension}_target"), dimension)
    table = cells.toArrow()
    if not table.num_rows:
        return cells.withColumns({"weight": F.lit(0.0), "kept": F.lit(keep_share).cast("double")})
    share = table["tokens"].to_numpy().astype(float)
    share /= share.sum()
    groups = []
    for dimension in targets:
        codes = table[dimension].combine_chunks().dictionary_encode().indices.to_numpy()
        target = np.zeros(codes.max() + 1)
        target[codes] = table[f"{dimension}_target"].to_numpy()
        groups.append((codes, target))
    weight, off = _bounded(share, groups, np.full(len(share), np.inf), passes, tolerance)
    kept = keep_share
    if keep_share and (weight * keep_share > share).any():
        least, free = float((share / weight).min()), weight  # the share that these weights allow
        while kept > least:
            weight, far = _bounded(share, groups, share / kept, passes, tolerance)
            if far <= max(off, tolerance):
                break
            kept *= 0.98
        else:
            weight, kept = free, least
    return cells.sparkSession.createDataFrame(
        table.append_column("weight", pa.array(weight)).append_column("kept", pa.array([kept] * len(weight), pa.float64())))


def mix_to_targets(docs: DataFrame, exponent: float = 0.7, keep_share: float = 0.7, seed: int = 7,
                   id_col: str = "doc_id") -> DataFrame:
    """Sampling probability and outcome of every document.

    Returns (doc_id, source, lang, topic, n_tokens, probability, selected), and
    for its source, language and topic the target share and the share reached on
    average.  ``keep_share`` of all tokens are kept, or fewer if a value has too
    few tokens for its target otherwise.
    Tokens are counted as words.  Null sources and languages form values of
    their own; documents without words are kept, as they weigh nothing.  The
    draw depends on ``doc_id``, the text and the seed only, so it can be repeated,
    and documents without an id or with the same one are drawn each on their own.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.size(split_words(text)).cast("long")
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("long"), "text", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), drawn.alias("drawn"), F.coalesce("source", F.lit("")).alias("source"),
                        F.coalesce("lang", F.lit("")).alias("lang"), topic_of(F.lower(text)).alias("topic"),
                        words.alias("n_tokens")).checkpoint()
    cells = named.where("n_tokens > 0").groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    raked = rake(cells, {d: tempered_shares(cells, d, exponent) for d in DIMENSIONS}, keep_share=keep_share)
    tokens = F.sum("tokens").over(Window.partitionBy())
    reached = {f"{d}_reached": F.sum("weight").over(Window.partitionBy(d)) / F.sum("weight").over(Window.partitionBy())
               for d in DIMENSIONS}
    shares = [f"{d}_{kind}" for d in DIMENSIONS for kind in ("target", "reached")]
    rates = raked.withColumns(reached | {"probability": F.least(F.lit(1.0), F.col("weight") * F.col("kept") * tokens / F.col("tokens"))})
    rates = rates.select(*DIMENSIONS, "probability", *shares).checkpoint()
    rate = F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(1.0)
    return named.join(rates, list(DIMENSIONS), "left").select(
        "doc_id", "source", "lang", "topic", "n_tokens", rate.alias("probability"), (F.col("drawn") < rate).alias("selected"), *shares)
