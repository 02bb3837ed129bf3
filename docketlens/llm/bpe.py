"""Byte-level BPE over a corpus, reusing the tokens of text that documents share.

Texts are cut where a rolling hash of the last bytes says so, hence copies are
cut alike wherever they stand.  A chunk is encoded once and its tokens are
reused; around each cut the text between the nearest places where tokens must
end is encoded again, until the new tokens agree with those kept on both
sides.  The result is the same as that of encoding each text whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE splits a text before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of a chunk on average, as a power of two, and of all chunks that a worker keeps at most.
CHUNK_BITS = 9
KEPT_BYTES = 32 << 20
#: Words whose tokens a worker keeps at most.
KEPT_WORDS = 400_000
#: White space other than lone spaces, or the first bytes of characters that may be such.
_OTHER_SPACE = re.compile(rb" [\t-\r ]|[\t-\r] |[\xc2\xe1-\xe3]")
_WINDOW = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, as character to byte.

    Printable Latin-1 characters stand for themselves, the others for the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encoder and decoder for a byte-level BPE vocabulary in the tokenizers library's JSON format."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        alphabet = byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.special = [s.encode() for s in special]
        self._engine = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        size = max([*ranks.values(), *special.values()]) + 1
        self._bytes = [b""] * size
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self._bytes[i] = token
        self._lengths = np.array([len(t) for t in self._bytes], np.int64)
        self._chunks: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        self._kept = 0
        self._words: dict[bytes, bytes] = {}

    def _engine_ids(self, text: bytes) -> np.ndarray:
        return self._engine.encode_to_numpy(text.decode(), allowed_special="all", disallowed_special=())

    def encode_whole(self, text: bytes) -> np.ndarray:
        """Token ids of a text encoded at one go; where only lone spaces part the words, each word once."""
        if _OTHER_SPACE.search(text):
            return self._engine_ids(text)
        if len(self._words) > KEPT_WORDS:
            self._words.clear()
        first, *words = text.split(b" ")
        found = list(map(self._words.get, words))
        if None in found:
            self._learn([w for w, ids in zip(words, found) if ids is None])
            found = list(map(self._words.__getitem__, words))
        return np.frombuffer((self._engine_ids(first).tobytes() if first else b"") + b"".join(found), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _learn(self, words: list[bytes]) -> None:
        """Keep the tokens of words, each with the space before it; they are encoded together."""
        ids = self._engine_ids(b" " + b" ".join(words))
        ends = np.searchsorted(np.cumsum(self._lengths[ids]), np.cumsum([len(w) + 1 for w in words])) + 1
        tokens, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist()):
            self._words[word] = tokens[start:end]
            start = end

    def _chunk(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a chunk and the byte positions at which tokens begin or end; encoded once."""
        known = self._chunks.get(text)
        if known is None:
            ids = self.encode_whole(text)
            known = ids, np.concatenate(([0], np.cumsum(self._lengths[ids])))
            self._chunks[text] = known
            self._kept += len(text)
            while self._kept > KEPT_BYTES:  # the oldest go; they are encoded again if they return
                oldest = next(iter(self._chunks))
                del self._chunks[oldest]
                self._kept -= len(oldest)
        return known

    def encode(self, text: bytes) -> np.ndarray:
        """Token ids of a text, put together from chunks."""
        cuts, safe = cut_points(text)
        if not cuts.size:
            return self.encode_whole(text)
        edges = [0, *cuts.tolist(), len(text)]
        left = np.concatenate(([0], safe))[np.searchsorted(safe, cuts, "right")].tolist()
        right = np.append(safe, len(text))[np.searchsorted(safe, cuts, "left")].tolist()
        out, done = [], 0
        for k, start in enumerate(edges[:-1]):
            end = edges[k + 1]
            until = left[k] if k < len(left) else end
            if until > max(done, start):
                ids, places = self._chunk(text[start:end])
                i, j = np.searchsorted(places, (max(done, start) - start, until - start))
                if places[i] + start == max(done, start) and places[j] + start == until:
                    out.append(ids[i:j])
                else:  # the chunk's tokens don't agree with the places where they must end
                    out.append(self.encode_whole(text[max(done, start):until]))
                done = until
            if k < len(right) and right[k] > done:
                if k + 1 < len(left) and left[k + 1] < right[k]:
                    continue  # no safe place before the next cut: one repair covers both
                out.append(self.encode_whole(text[done:right[k]]))
                done = right[k]
        if done < len(text):
            out.append(self.encode_whole(text[done:]))
        return np.concatenate(out)


def cut_points(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the rolling hash cuts a text, and where a token is sure to begin: a lone space between visible ASCII signs."""
    data = np.frombuffer(text, np.uint8)
    if data.size <= 2 << CHUNK_BITS:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    rolling = np.ndarray((data.size - _WINDOW + 1,), "<u8", text, strides=(1,))
    cuts = np.flatnonzero((rolling * _MULTIPLIER) >> np.uint64(64 - CHUNK_BITS) == 0) + _WINDOW
    cuts = cuts[cuts < data.size]
    cuts = cuts[(data[cuts] & 0xC0) != 0x80]
    if cuts.size:  # repeated text can be cut at every period: keep the first of those close together
        cuts = cuts[np.concatenate(([True], np.diff(cuts) >= 64))]
    seen = (data > 32) & (data < 127)
    safe = np.flatnonzero((data[1:-1] == 32) & seen[:-2] & seen[2:]) + 1
    return cuts, safe


@lru_cache(maxsize=2)
def _codec(vocabulary_json: str) -> Codec:
    return Codec(vocabulary_json)


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file's text; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, token_ids, decoded) of every document.

    ``token_ids`` holds little-endian unsigned 32-bit integers, ``decoded`` is
    the text that they stand for.  A null text counts as empty and has no
    tokens.  Special tokens written out in a text are encoded as such.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in rows:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [codec.encode((t.as_py() or "").encode()) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                     pa.array([codec.decode(i) for i in ids], pa.string())], ["doc_id", "token_ids", "decoded"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        batches, "doc_id long, token_ids binary, decoded string")
