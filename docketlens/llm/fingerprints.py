"""Fingerprints of documents by consistent weighted sampling.

A text is a set of words, each weighing as often as it occurs.  Every sample
picks one word and a level of its weight, by gamma-distributed numbers that
belong to the word and the sample alone.  Two texts agree in a sample with a
probability equal to their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections import Counter, OrderedDict
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Samples of a fingerprint; its likeness is off by at most 0.044 in two of three cases.
SAMPLES = 128
#: Rows of random numbers.  Words that share a row are told apart by their hashes.
ROWS = 1 << 14
#: Words weighed at once, and fingerprints that a worker keeps for repeated texts.
BLOCK = 1024
KEPT_TEXTS = 24_000


class WeightedSampler:
    """Draws consistent weighted samples from texts."""

    def __init__(self, samples: int = SAMPLES, seed: int = 42):
        rng = np.random.default_rng(seed)
        self.samples = samples
        self._rate = rng.standard_gamma(2.0, (ROWS, samples), np.float32)
        self._shift = rng.random((ROWS, samples), np.float32)
        self._level = np.log(rng.standard_gamma(2.0, (ROWS, samples), np.float32)) - self._rate
        self._kept: OrderedDict[bytes, str] = OrderedDict()

    def _draw(self, rows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of every word in every sample (the least wins), and the level of its weight."""
        rate, shift = self._rate[rows], self._shift[rows]
        step = np.floor(np.log(weights)[:, None] / rate + shift)
        return self._level[rows] - rate * (step - shift), step

    def sample(self, text: str) -> np.ndarray:
        """One 16-bit number for each sample; a text without words counts as one empty word."""
        counts = Counter(text.encode("utf-8", "surrogatepass").split()) or {b"": 1}
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, counts), np.uint64, len(counts))
        weights = np.fromiter(counts.values(), np.float32, len(counts))
        order = np.argsort(hashes)  # the order of the words in the text must not decide between equal ranks
        hashes, weights = hashes[order], weights[order]
        best = np.full(self.samples, np.inf, np.float32)
        picked = np.zeros(self.samples, np.uint64)
        for at in range(0, len(hashes), BLOCK):
            part = hashes[at:at + BLOCK]
            rank, step = self._draw((part % np.uint64(ROWS)).astype(np.int64), weights[at:at + BLOCK])
            first = rank.argmin(axis=0)
            columns = np.arange(self.samples)
            lower = rank[first, columns] < best
            level = step[first, columns].astype(np.int64).astype(np.uint64)
            best = np.where(lower, rank[first, columns], best)
            picked = np.where(lower, part[first] + level * np.uint64(0x9E3779B97F4A7C15), picked)
        return (picked >> np.uint64(48)).astype("<u2")

    def fingerprint(self, text: str) -> str:
        """The samples in hexadecimal digits; those of a text seen lately are not drawn again."""
        key = xxhash.xxh3_128_digest(text.encode("utf-8", "surrogatepass"))
        found = self._kept.get(key)
        if found is None:
            found = self._kept[key] = self.sample(text).tobytes().hex()
            if len(self._kept) > KEPT_TEXTS:
                self._kept.popitem(last=False)
        return found


@lru_cache(maxsize=1)
def _sampler() -> WeightedSampler:
    return WeightedSampler()


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of a text column: four hexadecimal digits a sample.  Null counts as an empty text."""
    draw = _sampler().fingerprint
    return pd.Series([draw(t or "") for t in texts], dtype=object)


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Share of equal samples of two fingerprints, 0 to 1; null if one is missing."""

    def share(a: str | None, b: str | None) -> float | None:
        if a is None or b is None:
            return None
        return float(np.mean(np.frombuffer(bytes.fromhex(a), "<u2") == np.frombuffer(bytes.fromhex(b), "<u2")))

    return pd.Series([share(a, b) for a, b in zip(left, right)], dtype="float64")

