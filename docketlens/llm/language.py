"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Every language
gets a zstandard dictionary of raw sample text; a document is compressed with
each of them and takes the language with the smallest total, or is marked
rejected when the runner-up comes too close.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Bytes compressed at once, so that a long text's own history doesn't replace the dictionary.
PIECE_BYTES = 4096
LEVEL = 5
_SPACES = b"\t\n\v\f\r"
_TO_SPACE = bytes(32 if b in _SPACES else b for b in range(256))
_NOT_LETTERS = bytes(b for b in range(128) if not (chr(b).isalpha() or chr(b).isspace()))


def letters_only(text: str) -> bytes:
    """Lower-case text without ASCII digits and punctuation, which tell nothing about its language."""
    return text.lower().encode().translate(_TO_SPACE, _NOT_LETTERS)


def language_samples(labelled: DataFrame, samples: int = 128, sample_bytes: int = 512) -> dict[str, bytes]:
    """Raw dictionary text of every language in ``labelled(doc_id, text, lang)``, most frequent language first.

    At most ``samples`` texts of a language are used and ``sample_bytes`` of
    each; they are the ones with the smallest hashed id in as many hash
    buckets, so the choice is repeatable and needs no sort of the corpus.
    Rows with a null text or language are ignored.
    """
    rows = (labelled.where("text is not null and lang is not null")
            .select("lang", "text", F.xxhash64("doc_id").alias("drawn")))
    drawn = (rows.groupBy("lang", F.pmod("drawn", F.lit(samples)).alias("bucket"))
             .agg(F.min("drawn").alias("drawn"), F.count("*").alias("rows")).checkpoint())
    totals = {r["lang"]: r["rows"] for r in drawn.groupBy("lang").agg(F.sum("rows").alias("rows")).collect()}
    texts: dict[str, list[bytes]] = {lang: [] for lang in sorted(totals, key=lambda x: (-totals[x], x))}
    picked = rows.join(F.broadcast(drawn.select("lang", "drawn")), ["lang", "drawn"])
    for row in picked.select("lang", F.substring("text", 1, 2 * sample_bytes).alias("text"), "drawn").orderBy("drawn").collect():
        texts[row["lang"]].append(letters_only(row["text"])[:sample_bytes])
    return {lang: b" ".join(parts) for lang, parts in texts.items()}


def identify(docs: DataFrame, samples: dict[str, bytes], min_margin: float = 0.02, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, margin, rejected) of every document, whole texts read.

    ``margin`` is how much larger the second smallest total is, as a share of
    it; below ``min_margin`` the document is ``rejected`` and ``lang_pred`` is
    only the best guess.  Ties go to the language listed first.  A text that
    is null or has no letter, or any text when no language is known, gets
    ``und`` with score 0.
    """
    langs = list(samples)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = []
        for sample in samples.values():
            known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False,
                                                        write_checksum=False))
        for batch in rows:
            out = []
            for text in batch.column(1):
                out.append(_closest(letters_only(text.as_py() or ""), compressors))
            best, score, margin = zip(*out) if out else ((), (), ())
            names = [UNDETERMINED if b < 0 else langs[b] for b in best]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(score, pa.float64()),
                 pa.array(margin, pa.float64()), pa.array([m < min_margin for m in margin], pa.bool_())],
                ["doc_id", "lang_pred", "score", "margin", "rejected"])

    text = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).mapInArrow(
        batches, "doc_id long, lang_pred string, score double, margin double, rejected boolean")


def _closest(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> tuple[int, float, float]:
    """Position of the best compressor, its share of belief and its margin; -1 without text or compressors."""
    if not text or not compressors:
        return -1, 0.0, 0.0
    pieces = [text[at:at + PIECE_BYTES] for at in range(0, len(text), PIECE_BYTES)]
    sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in compressors], float)
    best = int(sizes.argmin())
    second = np.delete(sizes, best).min() if len(sizes) > 1 else 2 * sizes[best]
    # A byte saved is worth eight bits of evidence; long texts are scaled to that of one piece.
    belief = np.exp2(-8 * (sizes - sizes[best]) / len(pieces) / 4)
    return best, float(belief[best] / belief.sum()), float(1 - sizes[best] / second)
