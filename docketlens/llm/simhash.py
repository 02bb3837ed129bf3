"""Near duplicates by SimHash: fingerprints of whole texts, linked at a small bit distance.

A fingerprint of 64 bits is eight bytes.  Two fingerprints that differ in at
most ``max_bits`` bits agree in at least ``8 - max_bits`` bytes at the same
positions, so links are found with an inverted index from positional bytes to
fingerprints: pairs that meet in it are kept when the tally of shared bytes
reaches that minimum, and then verified by their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm.components import connected_components

HASH_SEED = 42
BYTES = 8
_SLICE = 1 << 18


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the text's word shingles as an unsigned integer; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words than a shingle is one shingle.  A bit is set when more than half of
    the shingles, repeats included, have it in their XXH64.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[-n:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _SLICE):
        spans = zip(starts[at:min(n, at + _SLICE)].tolist(), ends[at:at + _SLICE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed 64-bit integer) of every document; a null text has no words."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            prints = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return picked.mapInArrow(batches, "doc_id long, fingerprint long")


def _positional_byte(fingerprint: F.Column, position: int) -> F.Column:
    return F.shiftrightunsigned(fingerprint, 8 * position).bitwiseAND(F.lit(255))


def index_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Byte positions indexed together, such that any ``8 - max_bits`` shared bytes hold one of the sets.

    A single byte would list one fingerprint in 256, so postings would grow
    with the square of the corpus.  The eight positions are cut into two
    halves: one of them holds at least half of the shared bytes.
    """
    together = -(-(BYTES - max_bits) // 2)
    return [c for half in (range(0, 4), range(4, 8)) for c in combinations(half, together)]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints, a < b, that differ in at most ``max_bits`` (0 to 4) bits."""
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must lie between 0 and 4")
    groups = index_positions(max_bits)

    def key(value: F.Column, positions: tuple[int, ...]) -> F.Column:
        mask = sum(255 << (8 * p) for p in positions)
        return value.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))

    postings = prints.select("fingerprint", F.posexplode(F.array(*[key(F.col("fingerprint"), g) for g in groups]))
                             .alias("positions", "bytes"))
    a, b = postings.alias("a"), postings.alias("b")
    x, y = F.col("a.fingerprint"), F.col("b.fingerprint")
    shared = sum((_positional_byte(x, p) == _positional_byte(y, p)).cast("int") for p in range(BYTES))
    # A pair met under several keys is reported under the first of them only.
    first = F.coalesce(*[F.when(key(x, g) == key(y, g), F.lit(i)) for i, g in enumerate(groups)])
    return (a.join(b, (F.col("a.positions") == F.col("b.positions")) & (F.col("a.bytes") == F.col("b.bytes"))
                   & (x < y) & (F.bit_count(x.bitwiseXOR(y)) <= max_bits)
                   & (shared >= BYTES - max_bits) & (first == F.col("a.positions")))
            .select(x.alias("a"), y.alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Fingerprint and duplicate group of every document.

    Returns (doc_id, fingerprint, component_id): 16 hexadecimal digits and the
    smallest id reachable over links of at most ``max_bits`` differing bits.
    Texts that are null or without words have fingerprint zero and are linked
    like any other.  Copies share a fingerprint, so they are grouped before
    pairs are sought.  An empty table gives an empty result.
    """
    prints = with_fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    smallest = (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
                .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = smallest.checkpoint()
    of_group = smallest.groupBy("component").agg(F.min("first_id").alias("component_id")).checkpoint()
    named = smallest.join(of_group, "component").select("fingerprint", "component_id").checkpoint()
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
