"""Fingerprints agree as often as the generalised Jaccard similarity of their texts says."""

import random
from collections import Counter

import numpy as np

from docketlens.llm.fingerprints import WeightedSampler, fingerprint, likeness


def _jaccard(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_samples_collide_at_the_rate_of_the_similarity():
    sampler, rng = WeightedSampler(), random.Random(3)
    errors = []
    for _ in range(300):
        words = [f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(rng.randint(5, 400))]
        other = [w if rng.random() < 0.7 else f"x{rng.randint(0, 50)}" for w in words] + words[:rng.randint(0, 40)]
        rng.shuffle(other)
        a, b = " ".join(words), " ".join(other)
        errors.append(np.mean(sampler.sample(a) == sampler.sample(b)) - _jaccard(a, b))
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < 0.06


def test_the_order_of_words_does_not_matter_and_long_texts_are_sampled_whole():
    sampler = WeightedSampler()
    words = [f"w{i}" for i in range(30_000)]
    shuffled = random.Random(1).sample(words, len(words))
    assert sampler.fingerprint(" ".join(words)) == sampler.fingerprint("\n".join(shuffled))
    half = " ".join(words[:15_000] + [f"x{i}" for i in range(15_000)])
    share = np.mean(sampler.sample(" ".join(words)) == sampler.sample(half))
    assert abs(share - 1 / 3) < 0.15


def test_columns_with_missing_texts(spark):
    # Made-up texts: a null, an empty and a blank one count alike.
    rows = [(1, None), (2, ""), (3, " \t"), (4, "one two two"), (5, "two one  two"), (6, "three")]
    drawn = spark.createDataFrame(rows, "id int, text string").select("id", fingerprint("text").alias("f")).cache()
    got = dict(map(tuple, drawn.collect()))
    assert got[1] == got[2] == got[3] != got[4] == got[5] != got[6]
    pairs = drawn.alias("a").join(drawn.alias("b")).select("a.id", "b.id", likeness("a.f", "b.f")).collect()
    near = {(a, b): s for a, b, s in pairs}
    assert near[4, 5] == 1 and near[4, 6] < 0.05 and near[1, 2] == 1
