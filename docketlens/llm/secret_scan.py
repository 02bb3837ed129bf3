"""Finding credentials in a corpus with a trigram index.

Most rules can only match a text that holds certain three-character strings.
Which ones is derived from each rule's regular expression as alternatives of
trigrams that must all occur.  An inverted index of just these trigrams gives
the documents that a rule has to read; rules without such trigrams read all.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_parser = re._parser


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern, and the least length of the given group of a match."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


#: The first three are the base kinds, in the order in which spans with the same start are listed.
RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               8, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 32),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0),
    SecretRule("github", r"gh[opsru]_[A-Za-z0-9]{36,}", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", 15),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 24),
)
BASE_KINDS = ("assign", "access", "hex")


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams such that a match holds all of at least one of them.

    An alternative without trigrams means that the pattern can match any text.
    """
    return _alternatives(_parser.parse(pattern))


def _alternatives(items) -> list[frozenset[str]]:
    found, run = [frozenset()], ""
    for op, value in [*items, (None, None)]:
        if str(op) == "LITERAL":
            run += chr(value).lower()
            continue
        trigrams = frozenset(run[i:i + 3] for i in range(len(run) - 2))
        found, run = [f | trigrams for f in found], ""
        if str(op) == "SUBPATTERN":
            inner = _alternatives(value[-1])
        elif str(op) == "BRANCH":
            inner = [a for branch in value[1] for a in _alternatives(branch)]
        elif str(op) == "MAX_REPEAT" and value[0] > 0:
            inner = _alternatives(value[2])
        else:
            continue
        found = [a | b for a, b in product(found, inner)]
    return found


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query each document meets, for documents that meet any."""
    clauses = [(r.kind, i, t, len(alternative)) for r in rules
               for i, alternative in enumerate(trigram_query(r.pattern)) for t in sorted(alternative)]
    schema = "kind string, clause int, trigram string, needed int"
    wanted = docs.sparkSession.createDataFrame(clauses, schema)
    held = [F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in sorted({c[2] for c in clauses})]
    postings = (docs.select("doc_id", F.lower("text").alias("folded"))
                .select("doc_id", F.explode(F.array_compact(F.array(*held))).alias("trigram")))
    # ``wanted`` has a row for each trigram of the rules, a few dozen.
    met = (postings.join(F.broadcast(wanted), "trigram").groupBy("doc_id", "kind", "clause", "needed").count()
           .where("count >= needed"))  # more where documents share an id; what they hold is verified anyway
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _spans(rule: SecretRule, order: int, text: Column) -> Column:
    """Spans (start, order, end, kind) of a rule's matches in a text, in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    # What lies between the matches tells where each of them starts.
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("judged"))
    none = F.expr("cast(array() as array<struct<start:int, order:int, end:int, kind:string>>)")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(F.length(x["judged"]) >= rule.min_length,
                                                F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return F.when(F.regexp_like(text, pattern), F.aggregate(
        found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, text, secrets) of every document.

    ``secrets`` lists the spans of all rules by start, then by the rules'
    order.  Matches of one rule don't overlap; those of different rules may.  A
    null text counts as empty and has none.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    indexed = tuple(r for r in rules if all(trigram_query(r.pattern)))
    read = texts.join(candidates(texts, indexed), "doc_id", "left") if indexed else texts.withColumn("kinds", F.lit(None))
    spans = []
    for order, rule in enumerate(rules):
        found = _spans(rule, order, F.col("text"))
        # The index can't tell documents without an id apart, so those are read by every rule.
        wanted = F.array_contains("kinds", rule.kind) | F.col("doc_id").isNull()
        spans.append(F.when(wanted, found) if rule in indexed else found)
    return read.select("doc_id", "text", F.sort_array(F.flatten(F.array_compact(F.array(*spans)))).alias("secrets"))


def span_list(secrets: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, secrets: Column) -> Column:
    """The text with every secret replaced by its kind in brackets; overlapping secrets are replaced as one."""

    def step(done: Column, s: Column) -> Column:
        new = s["start"] >= done["at"]
        kept = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(
            new, F.concat(done["text"], kept, F.lit("["), s["kind"], F.lit("]"))).otherwise(done["text"]).alias("text"))

    return F.when(F.size(secrets) > 0, F.aggregate(
        secrets, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))).otherwise(text)
