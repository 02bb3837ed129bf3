"""Near-duplicate vectors by a subspace join.

Two unit vectors with a cosine of at least ``c`` lie within a squared distance
of ``2 - 2c``.  After a rotation the dimensions are cut into blocks; in at
least one block a pair then lies within the block's share of that distance.
Vectors are dealt to ranges of the first coordinate that are as wide as the
allowed distance, so that each pair of the same or neighbouring ranges meets
once.  There every block is searched within its own share, and what comes close
enough in any of them is verified by its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm.components import connected_components

BLOCKS = 4
#: Vectors of a range that are compared at once; fuller ranges are cut into chunks of about this size.
CHUNK = 2048
#: Rotated coordinates are kept as whole multiples of this, so that distances come out the same in every task.
_STEP = 2.0 ** -20
_SLACK = 1e-4


def _blocks(size: int) -> list[slice]:
    edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int).tolist()
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def _budgets(size: int, min_cosine: float) -> list[float]:
    """Each block's share of the squared distance, in proportion to its dimensions."""
    return [(2 - 2 * min_cosine + _SLACK) * (b.stop - b.start) / size for b in _blocks(size)]


def _rotated(unit: np.ndarray) -> np.ndarray:
    """Unit vectors turned by a fixed random rotation, which spreads their differences over all dimensions."""
    turn, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((unit.shape[1],) * 2))
    return np.rint(unit @ turn / _STEP)


def _unit(raw: list[bytes]) -> np.ndarray:
    vectors = np.stack([np.frombuffer(r, np.float64) for r in raw])
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _packed(vectors: DataFrame) -> DataFrame:
    """(id, label, vector as bytes) of all vectors; null in place of those that cannot have links."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids, labels, raw = [], [], []
            for i, label, vector in zip(*(c.to_pylist() for c in batch.columns)):
                usable = i is not None and label is not None and vector and None not in vector
                values = np.array(vector if usable else [], np.float64) + 0.0  # no negative zeros: equal vectors, equal bytes
                usable = np.isfinite(values).all() and values.any()
                ids.append(i), labels.append(label), raw.append(values.tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(labels, pa.string()),
                                              pa.array(raw, pa.binary())], ["vec_id", "label", "vector"])

    return vectors.mapInArrow(batches, "vec_id long, label string, vector binary")


def _ranges(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """The vectors with the range that each lies in."""
    width = np.sqrt(2 - 2 * min_cosine + _SLACK)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            raw, sizes = batch.column("vector").to_pylist(), batch.column("size").to_numpy()
            cells = np.zeros(len(raw), np.int32)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                cells[at] = np.floor(_rotated(_unit([raw[i] for i in at]))[:, 0] * _STEP / width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], [*batch.schema.names, "cell"])

    return distinct.mapInArrow(batches, "label string, vector binary, vec_id long, copies long, size int, cell int")


def _tiles(ranges: DataFrame) -> DataFrame:
    """Deal vectors to tiles such that all pairs of the same or neighbouring ranges meet in exactly one tile."""
    place = ["label", "size"]
    counts = (ranges.groupBy(*place, "cell").count()
              .withColumn("chunks", F.ceil(F.col("count") / CHUNK).cast("int")).drop("count").checkpoint())
    after = counts.select(*place, (F.col("cell") - 1).alias("cell"), F.col("chunks").alias("after"))
    before = counts.select(*place, (F.col("cell") + 1).alias("cell"), F.col("chunks").alias("before"))
    sized = counts.join(after, [*place, "cell"], "left").join(before, [*place, "cell"], "left").checkpoint()
    dealt = (ranges.join(sized, [*place, "cell"])
             .withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int")))

    def each(number: str):
        return F.when(F.col(number) > 0, F.sequence(F.lit(0), F.col(number) - 1)).otherwise(F.array().cast("array<int>"))

    def tile(cell, other, one, two, side):
        return F.struct(cell.alias("cell"), F.lit(other).alias("next"), one.alias("one"), two.alias("two"), F.lit(side).alias("side"))

    own = F.transform(each("chunks"), lambda k: tile(F.col("cell"), 0, F.least(k, "chunk"), F.greatest(k, "chunk"),
                                                     0))
    up = F.transform(each("after"), lambda k: tile(F.col("cell"), 1, F.col("chunk"), k, 0))
    down = F.transform(each("before"), lambda k: tile(F.col("cell") - 1, 1, k, F.col("chunk"), 1))
    return (dealt.select(*place, "vec_id", "copies", "vector", "chunk", F.explode(F.concat(own, up, down)).alias("tile"))
            .select(*place, "vec_id", "copies", "vector", "tile.cell", "tile.next", "tile.one", "tile.two",
                    F.when(F.col("tile.next") == 1, F.col("tile.side")).otherwise((F.col("chunk") != F.col("tile.one")).cast("int"))
                    .alias("side")))


def _tile_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    """For each vector with links in a tile: their number, copies included, and the smallest id joined to it there."""
    ids, copies = (tile.column(c).to_numpy() for c in ("vec_id", "copies"))
    side = tile.column("side").to_numpy()
    within = tile.column("next")[0].as_py() == 0 and tile.column("one")[0].as_py() == tile.column("two")[0].as_py()
    unit = _unit(tile.column("vector").to_pylist())
    turned, blocks, budgets = _rotated(unit), _blocks(unit.shape[1]), _budgets(unit.shape[1], min_cosine)
    left = np.arange(len(ids)) if within else np.flatnonzero(side == 0)
    right = left if within else np.flatnonzero(side == 1)

    def near(i: np.ndarray, k: int) -> np.ndarray:
        a, b = turned[i, blocks[k]], turned[right, blocks[k]]
        return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T) <= budgets[k] / _STEP ** 2

    linked = np.zeros((len(left), len(right)), bool)
    for at in range(0, len(left), 256):
        i = left[at:at + 256]
        found = near(i, 0)
        for k in range(1, len(blocks)):
            found |= near(i, k)
        if found.any():
            found &= unit[i] @ unit[right].T >= min_cosine
        linked[at:at + 256] = found
    if within:
        np.fill_diagonal(linked, False)
    number = np.zeros(len(ids), np.int64)
    np.add.at(number, left, linked @ copies[right])
    if not within:
        np.add.at(number, right, copies[left] @ linked)
    joined, last = ids.copy(), None
    while last is None or (joined != last).any():
        last = joined.copy()
        for at in range(0, len(left), 256):
            i, found = left[at:at + 256], linked[at:at + 256]
            least = np.where(found, joined[right], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
            joined[i] = np.minimum(joined[i], least)
            least = np.where(found, joined[i][:, None], np.iinfo(np.int64).max).min(axis=0, initial=np.iinfo(np.int64).max)
            joined[right] = np.minimum(joined[right], least)
    some = number > 0
    return pa.table({"vec_id": ids[some], "links": number[some], "joined": joined[some]})


def link_vectors(vectors: DataFrame, min_cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    Vectors are linked when their labels are equal and their cosine is at least
    ``min_cosine``.  ``component_id`` is the smallest id reachable over links;
    that vector is ``kept``.  Vectors that are null or zero, hold nulls or
    non-finite numbers, or have no label or id link with nothing, and so do
    vectors of different lengths.  Equal vectors are compared once.  Every row
    has its own in the result; rows that repeat an id belong to one group.
    """
    named = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
    packed = _packed(named).checkpoint()
    usable = packed.where("vector is not null")
    distinct = (usable.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                .withColumn("size", F.octet_length("vector")).checkpoint())
    tiles = _tiles(_ranges(distinct, min_cosine))
    found = (tiles.groupBy("label", "size", "cell", "next", "one", "two")
             .applyInArrow(lambda tile: _tile_links(tile, min_cosine), "vec_id long, links long, joined long").checkpoint())
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("joined").alias("b")))
    smallest = groups.groupBy("component").agg(F.min("node").alias("component_id"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    described = (distinct.join(links, "vec_id", "left")
                 .join(groups.join(smallest, "component").withColumnRenamed("node", "vec_id"), "vec_id", "left")
                 .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id")).checkpoint())
    alone = packed.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                  F.col("vec_id").alias("component_id"))
    return (usable.join(described, ["label", "vector"]).select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
