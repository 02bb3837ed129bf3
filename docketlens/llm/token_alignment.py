"""Aligning the tokens of two tokenizers over the same texts, and weighing which of them stand for each other.

Both tokenizers cut a text into bytes that join up to the same whole.  Where
tokens of both end at the same byte, a group ends; most groups are one token
of each.  Such stretches are jumped: the ends of both tokenizers are compared
at the present shift between their indexes, twice as many each time, and halved
back to the last equal one.  Only the irregular group that follows is walked
token by token, which gives the next shift.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm.bpe import SPLIT_PATTERN, byte_alphabet
from docketlens.sources.tables import materialize, new_work_dir

#: Pairs of tokens that are sent to every task at most.
SENT_PAIRS = 300_000
#: Pairs of a group from which equal ones are counted before they are paired.
LARGE_GROUP = 64
#: Tokens compared one by one before their number is doubled; most one-to-one stretches are shorter.
NEAR = 16

_LINKS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))
_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,n:long>>"


def token_groups(ends_a: list[int], ends_b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Stretches (from, to, from, to) of token indexes of both tokenizers, given where their tokens end.

    A stretch of equal length holds one-to-one groups, unless it is a single
    group that both cut differently; the ends inside it tell which.
    """
    i = j = 0
    total = len(ends_a)
    while i < total:
        k, shift = i, j - i
        near = min(i + NEAR, total)
        while k < near and ends_a[k] == ends_b[k + shift]:
            k += 1
        if k == near:
            step = NEAR
            while k < total and ends_a[k:k + step] == ends_b[k + shift:k + shift + step]:
                k += step
                step *= 2
            while step > 1 and k < total:
                step //= 2
                if ends_a[k:k + step] == ends_b[k + shift:k + shift + step]:
                    k += step
            k = min(k, total)
        if k > i:
            yield i, k, j, k + shift
            i, j = k, k + shift
            continue
        p, q = i, j
        while ends_a[p] != ends_b[q]:
            if ends_a[p] < ends_b[q]:
                p += 1
            else:
                q += 1
        yield i, p + 1, j, q + 1
        i, j = p + 1, q + 1


class TokenAligner:
    """Encodes texts with a byte-level BPE vocabulary (A) and a sentencepiece model (B) and aligns the tokens."""

    def __init__(self, vocabulary_json: str, piece_model: bytes):
        spec = json.loads(vocabulary_json)
        alphabet, special = byte_alphabet(), {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._a = tiktoken.Encoding("alignment", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self._lengths = [0] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self._lengths[i] = len(token)
        self._names_a = [f"{i}|" for i in range(len(self._lengths))]
        self._pieces = [self._piece_bytes(self._b.id_to_piece(i)) for i in range(self._b.get_piece_size())]
        self._piece_lengths = [len(p) for p in self._pieces]
        self._names_b = list(map(str, range(len(self._pieces))))

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray, np.ndarray] | None:
        """Numbers of tokens and groups, the groups as text, and the linked pairs with how often each is linked.

        Pairs are numbered as token of A times the size of B plus token of B.
        None for an empty text and for one that B doesn't hold whole.
        """
        whole = (" " + text).encode()
        pieces = self._b.encode(text) if text else []
        if not text or b"".join(map(self._pieces.__getitem__, pieces)) != whole:
            return None
        tokens = self._a.encode_ordinary(" " + text)
        ends_a = list(accumulate(map(self._lengths.__getitem__, tokens)))
        ends_b = list(accumulate(map(self._piece_lengths.__getitem__, pieces)))
        if ends_a[-1] != len(whole):
            return None
        listed, left, right, n_groups = [], [], [], 0
        counted: Counter[int] = Counter()
        size = len(self._pieces)
        for i, i_end, j, j_end in token_groups(ends_a, ends_b):
            some_a, some_b = tokens[i:i_end], pieces[j:j_end]
            if ends_a[i] == ends_b[j]:
                n_groups += len(some_a)
                listed += map(add, map(self._names_a.__getitem__, some_a), map(self._names_b.__getitem__, some_b))
                left += some_a
                right += some_b
                continue
            n_groups += 1
            listed.append(f"{','.join(map(str, some_a))}|{','.join(map(str, some_b))}")
            if len(some_a) * len(some_b) < LARGE_GROUP:
                left += [a for a in some_a for _ in some_b]
                right += some_b * len(some_a)
            else:
                often_b = Counter(some_b).items()
                for a, n in Counter(some_a).items():
                    for b, m in often_b:
                        counted[a * size + b] += n * m
        distinct, times = np.unique(np.array(left, np.int64) * size + np.array(right, np.int64), return_counts=True)
        if counted:
            distinct, place = np.unique(np.concatenate((distinct, list(counted))), return_inverse=True)
            summed = np.zeros(len(distinct), np.int64)
            np.add.at(summed, place, np.concatenate((times, list(counted.values()))))
            times = summed
        return len(tokens), len(pieces), n_groups, ";".join(listed), distinct, times

    def batch(self, ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        """The aligned documents of a batch; one that can't be aligned has no tokens."""
        numbers, groups, pairs, times, offsets = [], [], [], [], [0]
        for text in texts:
            found = self.align(text.as_py() or "")
            if found is None:
                numbers.append((0, 0, 0, 0))
                groups.append("")
                offsets.append(offsets[-1])
                continue
            numbers.append((*found[:3], int(found[5].sum())))
            groups.append(found[3])
            pairs.append(found[4])
            times.append(found[5])
            offsets.append(offsets[-1] + len(found[4]))
        linked = np.concatenate(pairs) if pairs else np.empty(0, np.int64)
        size = len(self._pieces)
        fields = [pa.array((linked // size).astype(np.int32)), pa.array((linked % size).astype(np.int32)),
                  pa.array(np.concatenate(times) if times else linked)]
        links = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["a", "b", "n"]))
        counts = [pa.array(column, pa.int64()) for column in zip(*numbers)]
        return pa.RecordBatch.from_arrays([ids, *counts, pa.array(groups, pa.string()), links.cast(_LINKS)],
                                          ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])


@lru_cache(maxsize=2)
def _aligner(vocabulary_json: str, piece_model: bytes) -> TokenAligner:
    return TokenAligner(vocabulary_json, piece_model)


def read_piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The sentencepiece model file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def align_documents(docs: DataFrame, vocabulary_json: str, piece_model: bytes, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, links) of every document.

    ``groups`` lists the token ids of each group, A's and B's parted by a bar;
    ``links`` holds every distinct pair of tokens that share a group and how
    often they do.  Null and empty texts, and those that B alters, have no
    tokens.  Special tokens written out in a text are plain text.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary_json, piece_model))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in rows:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield aligner.batch(part.column(0), part.column(1))

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(batches, _SCHEMA)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, documents, best): in how many documents each pair is linked, and whether no pair of ``a`` is in more."""
    counts = (aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("documents"))).checkpoint()
    # One row for each token of A.
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(F.broadcast(most), "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """The columns of ``aligned`` but ``links``, with ``n_best`` and ``count_sum``.

    ``count_sum`` adds up, over a document's links, the number of documents
    that hold the pair; ``n_best`` counts the links whose pair is the most
    frequent of its token of A, ties included.  Pairs found in more than their
    share of documents are few by arithmetic and are sent to all tasks; only
    the links of the others are shuffled, so no pair makes a large group.
    ``aligned`` is written first, as it is read several times; rows with equal
    or missing ids stay apart.
    """
    spark = aligned.sparkSession
    kept = materialize(aligned.withColumn("_row", F.monotonically_increasing_id()), new_work_dir(spark, "aligned"))
    counts = pair_counts(kept).checkpoint()
    # Fewer than SENT_PAIRS pairs can have more than this many documents each.
    share = (counts.agg(F.sum("documents")).first()[0] or 0) / SENT_PAIRS
    common = F.broadcast(counts.where(F.col("documents") > share))
    links = kept.select("_row", F.inline("links"))
    weighed = [links.join(common, ["a", "b"]),
               links.join(common, ["a", "b"], "left_anti").join(counts.where(F.col("documents") <= share), ["a", "b"])]
    sums = [F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("documents")).alias("count_sum")]
    found = [part.groupBy("_row").agg(*sums) for part in weighed]
    total = found[0].union(found[1]).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return (kept.drop("links").join(total, "_row", "left").drop("_row")
            .withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_best", "count_sum")}))
