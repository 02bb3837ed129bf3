"""Phrases whose words belong together, mined from a whole corpus by fingerprints.

Every run of one to three words is a Rabin-Karp fingerprint, a difference of
two prefix polynomials.  Only fingerprints travel, each with its number of
occurrences, a pointer to a text that holds it and a second fingerprint.  The
frequent ones are then read from the texts that they point to.  Where one
fingerprint comes with several second ones, different runs share it; those runs
are counted by their words instead, in another pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlens.sources.tables import materialize, new_work_dir

MAX_WORDS = 3
#: Words whose hashes a worker keeps, and fingerprints that it gathers before it sends them, at most.
KEPT_WORDS = 150_000
GATHERED = 1_000_000
#: Words whose runs are hashed at once.
SLICE = 1 << 18
#: Bytes of text to each block of fingerprints; a task merges one block of a language at a time.
BLOCK_BYTES = 4 << 20
#: Shared fingerprints that are looked up in one pass over the texts at most.
LOOKED_UP = 100_000

_END = b"\n"
_SIGNS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", _END * 9 + b" ")
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_POWERS = [np.cumprod(np.array([1] + [b] * (SLICE + MAX_WORDS), np.uint64)) for b in _BASES]
_INVERSES = [np.cumprod(np.array([1] + [pow(b, -1, 1 << 64)] * (SLICE + MAX_WORDS), np.uint64)) for b in _BASES]

#: Fingerprints with their counts, second fingerprints (0: several) and pointers.
Prints = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def words_of(text: str) -> list[bytes]:
    """The words of a text in lower case, with a line break after each piece."""
    pieces = text.encode().lower().translate(_SIGNS).replace(_END, b" \n ")
    return [w for w in pieces.split(b" ") if w] + [_END]


class WordRuns:
    """Fingerprints of all runs of up to three words; ``bits`` shortens them."""

    def __init__(self, bits: int = 64):
        self._mask = np.uint64((1 << bits) - 1)
        self._hashes: dict[bytes, tuple[int, int]] = {}

    def _hashed(self, words: list[bytes]) -> np.ndarray:
        if len(self._hashes) > KEPT_WORDS:
            self._hashes.clear()
        for word in set(words).difference(self._hashes):
            digest = xxhash.xxh3_128_intdigest(word)
            self._hashes[word] = digest & 0xFFFFFFFFFFFFFFFF, digest >> 64
        return np.array(list(map(self._hashes.__getitem__, words)), np.uint64).reshape(-1, 2)

    def of(self, words: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(n, starts, fingerprints, second fingerprints) of the runs of n words within pieces, part by part."""
        for at in range(0, len(words), SLICE):
            part = words[at:at + SLICE + MAX_WORDS - 1]
            hashes = self._hashed(part)
            inside = np.fromiter((w != _END for w in part), bool, len(part))
            prefixes = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes[:, k] * _POWERS[k][:len(part)], dtype=np.uint64)))
                        for k in (0, 1)]
            whole = np.ones(len(part), bool)
            for n in range(1, MAX_WORDS + 1):
                whole = whole[:len(part) - n + 1] & inside[n - 1:]
                starts = np.flatnonzero(whole[:SLICE])
                first, second = ((p[starts + n] - p[starts]) * i[starts] for p, i in zip(prefixes, _INVERSES))
                # The leading bits of a product depend on all of its bits: they become the fingerprint's last ones.
                first = (first + np.uint64(n)) * np.uint64(_BASES[1])
                yield n, at + starts, (first ^ (first >> np.uint64(32))) & self._mask, (second >> np.uint64(48)).astype(np.uint16) | np.uint16(1)


def merged(parts: list[Prints]) -> Prints:
    """Distinct fingerprints of several lots, with summed counts and the smallest of their pointers."""
    prints, counts, seconds, pointers = (np.concatenate(column) for column in zip(*parts))
    if not len(prints):
        return prints, counts, seconds, pointers
    order = np.argsort(prints)
    prints, seconds = prints[order], seconds[order]
    starts = np.flatnonzero(np.concatenate(([True], prints[1:] != prints[:-1])))
    low, high = np.minimum.reduceat(seconds, starts), np.maximum.reduceat(seconds, starts)
    return (prints[starts], np.add.reduceat(counts[order], starts), np.where(low == high, low, 0).astype(np.uint16),
            np.minimum.reduceat(pointers[order], starts))


def _by_language(rows: Iterator[pa.RecordBatch], size: int = 1024) -> Iterator[tuple[str, list[str], list[int]]]:
    """(language, texts, pointers) from batches of (lang, text, pointer)."""
    for batch in rows:
        for at in range(0, batch.num_rows, size):
            lots: dict[str, tuple[list[str], list[int]]] = {}
            for lang, text, pointer in zip(*(column.to_pylist() for column in batch.slice(at, size).columns)):
                texts, pointers = lots.setdefault(lang, ([], []))
                texts.append(text)
                pointers.append(pointer)
            for lang, (texts, pointers) in lots.items():
                yield lang, texts, pointers


_PACKED = "block int, lang string, words long, prints binary, counts binary, seconds binary, pointers binary"
_TYPES = (np.uint64, np.int64, np.uint16, np.uint32)


def _packed(gathered: dict[str, list[Prints]], n_words: dict[str, int], blocks: int) -> pa.RecordBatch:
    """The merged fingerprints of each language in blocks; the first block of a language carries its number of words.

    Fingerprints that occur once come last in their block and leave out their counts.
    """
    rows = []
    for lang, parts in gathered.items():
        found = merged(parts)
        block = (found[0] % np.uint64(blocks)).astype(np.int64)
        single = found[1] == 1
        order = np.lexsort((single, block))
        edges = np.searchsorted(block[order], np.arange(blocks + 1))
        words = n_words[lang]
        for k in np.flatnonzero(np.diff(edges)).tolist():
            chosen = order[edges[k]:edges[k + 1]]
            prints, counts, seconds, pointers = (column[chosen] for column in found)
            rows.append((k, lang, words, prints.tobytes(), counts[counts > 1].tobytes(), seconds.tobytes(), pointers.tobytes()))
            words = 0
    types = [pa.int32(), pa.string(), pa.int64(), *[pa.binary()] * 4]
    names = ["block", "lang", "words", "prints", "counts", "seconds", "pointers"]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def _frequent_prints(texts: DataFrame, min_count: int, bits: int) -> DataFrame:
    """(lang, print, count, shared, pointer) of the frequent fingerprints, and a row without pointer with each number of words."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + n_bytes // BLOCK_BYTES

    def pack(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, gathered, n_words, size = WordRuns(bits), {}, {}, 0
        for lang, some, pointers in _by_language(rows):
            split = [words_of(t) for t in some]
            pointer = np.repeat(np.array(pointers, np.uint32), [len(w) for w in split])
            for n, starts, prints, seconds in runs.of([w for words in split for w in words]):
                part = merged([(prints, np.ones(len(prints), np.int64), seconds, pointer[starts])])
                gathered.setdefault(lang, []).append(part)
                size += len(part[0])
                if n == 1:
                    n_words[lang] = n_words.get(lang, 0) + len(starts)
            if size > GATHERED:
                yield _packed(gathered, n_words, blocks)
                gathered, n_words, size = {}, {}, 0
        if gathered:
            yield _packed(gathered, n_words, blocks)

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        columns = [[np.frombuffer(v.as_py(), t) for v in table.column(c)]
                   for c, t in zip(("prints", "counts", "seconds", "pointers"), _TYPES)]
        columns[1] = [np.concatenate((c, np.ones(len(p) - len(c), np.int64))) for p, c in zip(*columns[:2])]
        prints, counts, seconds, pointers = merged(list(zip(*columns)))
        kept = counts >= min_count
        n_words = sum(table.column("words").to_pylist())
        return pa.table({
            "lang": pa.array([key[1].as_py()] * (int(kept.sum()) + 1), pa.string()),
            "print": np.append(prints[kept].view(np.int64), 0), "count": np.append(counts[kept], n_words),
            "shared": np.append(seconds[kept] == 0, False),
            "pointer": pa.array([*pointers[kept].tolist(), None], pa.int64())})

    return texts.mapInArrow(pack, _PACKED).groupBy("block", "lang").applyInArrow(
        merge, "lang string, print long, count long, shared boolean, pointer long")


def _read_phrases(texts: DataFrame, prints: DataFrame, bits: int) -> DataFrame:
    """(lang, phrase, count) of fingerprints, read from the texts that they point to."""

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, done = WordRuns(bits), set()
        for batch in rows:
            found = []
            for text, pointer, wanted in zip(*(batch.column(i) for i in range(3))):
                digest = xxhash.xxh3_64_intdigest(text.as_py().encode())
                if digest in done:  # a copy of a text that was read
                    continue
                done.add(digest)
                words = words_of(text.as_py())
                prints = wanted.values.to_numpy().view(np.uint64)
                for n, starts, held, _ in runs.of(words):
                    at = np.flatnonzero(np.isin(held, prints))
                    first = dict(zip(held[at].view(np.int64).tolist(), starts[at].tolist()))
                    found += [(pointer.as_py(), p, b" ".join(words[s:s + n]).decode()) for p, s in first.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
                ["pointer", "print", "phrase"])

    wanted = prints.groupBy("pointer").agg(F.collect_set("print").alias("prints"))
    phrases = texts.join(wanted, "pointer").select("text", "pointer", "prints").mapInArrow(
        read, "pointer long, print long, phrase string")
    return prints.join(phrases.distinct(), ["pointer", "print"]).select("lang", "phrase", "count")


def _count_phrases(texts: DataFrame, prints: DataFrame, min_count: int, bits: int) -> DataFrame:
    """(lang, phrase, count) of the frequent runs behind shared fingerprints, counted by their words."""
    spark = texts.sparkSession
    passes = 1 + prints.count() // LOOKED_UP
    found = spark.createDataFrame([], "lang string, phrase string, count long")
    for k in range(passes):
        part = prints.where(F.pmod(F.xxhash64("print"), F.lit(passes)) == k).select("print").distinct()
        chosen = spark.sparkContext.broadcast(np.array([r[0] for r in part.collect()], np.int64))

        def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            runs, wanted = WordRuns(bits), chosen.value.view(np.uint64)
            for lang, some, _ in _by_language(rows):
                words, counts = [w for t in some for w in words_of(t)], {}
                for n, starts, held, _ in runs.of(words):
                    at = np.flatnonzero(np.isin(held, wanted))
                    for p, s in zip(held[at].view(np.int64).tolist(), starts[at].tolist()):
                        run = p, b" ".join(words[s:s + n]).decode()
                        counts[run] = counts.get(run, 0) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts), pa.string()), pa.array([r[0] for r in counts], pa.int64()),
                     pa.array([r[1] for r in counts], pa.string()), pa.array(list(counts.values()), pa.int64())],
                    ["lang", "print", "phrase", "count"])

        counted = (texts.mapInArrow(count, "lang string, print long, phrase string, count long")
                   .groupBy("lang", "print", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count))
        # Only where the fingerprint is shared within the language; elsewhere the phrase is read by its pointer.
        found = found.union(counted.join(prints, ["lang", "print"], "left_semi").select("lang", "phrase", "count").checkpoint())
    return found


def frequent_runs(docs: DataFrame, min_count: int = 10, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, count) of the runs of up to three words that are frequent in a language, and (lang, n): its words.

    Words are parted by blanks and tabs, pieces by signs and line breaks; runs
    don't leave their piece.  A null language counts as ``und``, a null text as
    empty.  Ids play no part, so missing and repeated ones change nothing.
    """
    texts = docs.where(F.octet_length("text") > 0).select(
        F.coalesce("lang", F.lit("und")).alias("lang"), "text",
        F.shiftrightunsigned(F.xxhash64("text"), 32).alias("pointer"))
    found = materialize(_frequent_prints(texts, min_count, bits), new_work_dir(docs.sparkSession, "phrase-prints"))
    totals = found.where("pointer is null").groupBy("lang").agg(F.sum("count").alias("n"))
    runs, shared = found.where("pointer is not null and not shared"), found.where("shared")
    phrases = _read_phrases(texts, runs, bits)
    if not shared.isEmpty():
        phrases = phrases.union(_count_phrases(texts, shared, min_count, bits))
    return materialize(phrases, new_work_dir(docs.sparkSession, "phrases")), totals


def collocations(docs: DataFrame, min_count: int = 10, top: int = 2000, bits: int = 64) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of each language whose words most depend on each other.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut with the
    lowest score, which is a million times a * a / (l * r), rounded down.  A
    phrase inside a longer one that has at least half its occurrences is left
    out.
    """
    counts, totals = frequent_runs(docs, min_count, bits)
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("count").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def part(first: F.Column, length: F.Column) -> F.Column:
        return F.array_join(F.slice("words", first, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    sides = [counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
             for side, name in (("left", "l"), ("right", "r"))]
    score = F.expr("(1000000BD * cast(a as decimal(19)) * cast(a as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = (cuts.join(sides[0], ["lang", "left"]).join(sides[1], ["lang", "right"]).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))
    inner = (phrases.where(F.size("words") == MAX_WORDS)
             .select("lang", F.col("a").alias("longer"), F.explode(F.array(part(F.lit(1), F.lit(2)), part(F.lit(2), F.lit(2)))).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
