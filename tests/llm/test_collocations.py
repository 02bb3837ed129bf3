"""Collocations equal those of counting every phrase by its words, also where short fingerprints collide."""

import random
import re
from collections import Counter, defaultdict

import pytest

from docketlens.llm import collocations


def _plain(rows, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                for i in range(len(words) - n + 1):
                    counts[lang or "und"][tuple(words[i:i + n])] += 1
    out = []
    for lang, held in counts.items():
        candidates = {p: a for p, a in held.items() if len(p) > 1 and a >= 10}
        ranked = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items()):
                continue
            score, k = min((10**6 * a * a // (held[p[:k]] * held[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), held[p[:k]], held[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def _rows():
    rng = random.Random(11)
    words = ["New", "york", "city", "hall", "of", "the", "é", "😀", "a\u0000b", "x y", "in", "time"]
    texts = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" "] * 8 + ["\t", "  ", ", ", ".", "\r\n", " "]) for _ in range(rng.randint(0, 40)))
        texts.append((rng.choice(["en", "en", "en", "de", None]), text + " New York city" * (i % 3)))
    return texts + [("en", None), ("en", ""), ("fr", "un"), ("en", " ".join(["again"] * 3000))] + [("de", "Copy of a text")] * 30


@pytest.mark.parametrize("bits", [64, 9])
def test_collocations_match_plain_counts(spark, monkeypatch, bits):
    monkeypatch.setattr(collocations, "LOOKED_UP", 200)
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, count int").repartition(5)
    got = sorted(tuple(r) for r in collocations.collocations(docs, bits=bits).collect())
    assert got == _plain(rows)


def test_small_slices_and_blocks_change_nothing(spark):
    runs, words = collocations.WordRuns(), [w for _, t in _rows() for w in collocations.words_of(t or "")]
    whole = Counter(int(p) for n, _, prints, _ in runs.of(words * 40) for p in prints)
    counted = Counter(int(p) for n, _, prints, _ in runs.of(words) for p in prints)
    assert whole == Counter({p: 40 * n for p, n in counted.items()})


def test_no_documents_have_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
