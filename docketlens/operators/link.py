"""Linking charge records of the three sources, and key audits.

All three sources share the key (case_id, case_participant_id,
charge_version_id).  Linking is an inner equi-join on that key; the audits
compare keys as sets where a null part equals a null part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.schemas import (
    CHARGE_KEY, DISPOSITION_OWNED, INITIATION_OWNED, LINKED_COLUMNS, SENTENCING_OWNED,
)


#: A key with more than this share of a source's rows is spread over ``SPREAD`` parts.
HOT_SHARE = 0.01
SPREAD = 64


def hot_keys(sources: list[DataFrame], keys: list[str]) -> list[list[int]]:
    """For each source, the hashes of keys that are hot and have most of their rows in it.

    One pass over the key columns fills a sketch of fixed size per source; it
    holds every key above the share, of which there are at most a hundred.
    """
    key = F.when(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]), F.xxhash64(*keys))
    counted = [df.agg(F.lit(i).alias("source"), F.count(F.lit(1)).alias("n"),
                      F.call_function("approx_top_k", key, F.lit(round(1 / HOT_SHARE)), F.lit(10_000)).alias("top")) for i, df in enumerate(sources)]
    most: dict[int, tuple[int, int]] = {}
    for row in reduce(DataFrame.unionByName, counted).collect():
        for item, count in row["top"] or []:
            if item is not None and count > max(HOT_SHARE * row["n"], SPREAD):
                most[item] = max(most.get(item, (0, 0)), (count, row["source"]))
    return [[k for k, (_, source) in most.items() if source == i] for i in range(len(sources))]


def _spread(df: DataFrame, keys: list[str], own: list[int], others: list[int]) -> DataFrame:
    """Add ``_lot``: a hot key's rows are dealt over the parts in its own source and repeated for each part in the others."""
    key, parts = F.xxhash64(*keys), F.array([F.lit(i) for i in range(SPREAD)])
    dealt = df.withColumn("_dealt", F.when(key.isin(own), F.monotonically_increasing_id() % SPREAD).otherwise(0).cast("int"))
    return dealt.withColumn("_lot", F.explode(F.when(key.isin(others), parts).otherwise(F.array("_dealt")))).drop("_dealt")


def link_records(initiation: DataFrame, disposition: DataFrame, sentencing: DataFrame,
                 keys: list[str] = CHARGE_KEY) -> DataFrame:
    """Inner-join the three sources on the key, each non-key column from its owning source.

    Every combination of matching rows is kept, so repeated keys multiply,
    and a null key part never matches.  Each source is projected to its owned
    columns, which prunes the Parquet scans.  A key that holds a large share of
    a source's rows is spread over many tasks.
    """
    sources = [initiation.select(*keys, *INITIATION_OWNED), disposition.select(*keys, *DISPOSITION_OWNED),
               sentencing.select(*keys, *SENTENCING_OWNED)]
    hot = hot_keys(sources, keys)
    if any(hot):
        every = [k for own in hot for k in own]
        sources = [_spread(df, keys, own, [k for k in every if k not in own]) for df, own in zip(sources, hot)]
        keys = [*keys, "_lot"]
    return reduce(lambda a, b: a.join(b, keys, "inner"), sources).select(*LINKED_COLUMNS)


def common_keys(sources: list[DataFrame], keys: list[str] = CHARGE_KEY) -> DataFrame:
    """Distinct key tuples present in every source; null parts compare equal."""
    projected = [df.select(*keys) for df in sources]
    return reduce(lambda a, b: a.intersect(b), projected)


def key_counts(sources: dict[str, DataFrame], keys: list[str] = CHARGE_KEY) -> DataFrame:
    """One row: ``<source>_rows`` of every source and ``common_keys``, the distinct keys found in all, in one grouping."""
    tagged = [df.select(*keys, *[F.lit(int(n == name)).alias(f"{n}_rows") for n in sources]) for name, df in sources.items()]
    per_key = reduce(DataFrame.union, tagged).groupBy(*keys).agg(*[F.sum(f"{n}_rows").alias(f"{n}_rows") for n in sources])
    everywhere = reduce(lambda a, b: a & b, [F.col(f"{n}_rows") > 0 for n in sources])
    return per_key.agg(*[F.coalesce(F.sum(f"{n}_rows"), F.lit(0)).alias(f"{n}_rows") for n in sources],
                       F.count_if(everywhere).alias("common_keys"))


def unlinked_keys(sources: dict[str, DataFrame], keys: list[str] = CHARGE_KEY) -> DataFrame:
    """Key tuples held by some but not all sources, with the sources holding and lacking them.

    Each source contributes one flag column; a grouped aggregate (with
    map-side partial aggregation) ORs the flags per key, nulls grouping
    together, so no full outer join of the sources is needed.
    """
    names = list(sources)
    tagged = [
        df.select(*keys, *[F.lit(n == name).alias(f"_in_{n}") for n in names])
        for name, df in sources.items()
    ]
    flags = (reduce(lambda a, b: a.unionByName(b), tagged)
             .groupBy(*keys)
             .agg(*[F.max(f"_in_{n}").alias(f"_in_{n}") for n in names]))
    present = F.filter(F.array(*[F.when(F.col(f"_in_{n}"), F.lit(n)) for n in names]),
                       lambda x: x.isNotNull())
    missing = F.filter(F.array(*[F.when(~F.col(f"_in_{n}"), F.lit(n)) for n in names]),
                       lambda x: x.isNotNull())
    every = reduce(lambda a, b: a & b, [F.col(f"_in_{n}") for n in names])
    return (flags.filter(~every)
            .select(*keys, present.alias("present"), missing.alias("missing")))


def duplicate_keys(df: DataFrame, keys: list[str] = CHARGE_KEY) -> DataFrame:
    """Keys occurring on more than one row, with row count and count of distinct whole rows.

    Whole rows are first counted per distinct row (partial aggregation
    collapses repeats before the shuffle), then per key, so a key holding a
    large share of the rows never has to be held as a set in one task.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(*keys)
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
            .filter(F.col("n_rows") > 1))


def exact_duplicate_counts(df: DataFrame) -> DataFrame:
    """One row: rows, distinct rows (all columns, nulls equal) and their difference."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                        F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")))
