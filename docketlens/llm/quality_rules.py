"""Quality filtering by weak supervision: rules vote or abstain, and their votes are weighed.

No rule decides alone.  Each looks at one measure of a text and votes for
good, for bad or not at all.  Expectation-maximisation over the counts of all
vote patterns estimates how each rule votes on good and on bad documents, and
a document's votes then give its probability of being good.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, BAD, ABSTAIN = 1, -1, 0


@dataclass(frozen=True)
class Rule:
    """Votes good while a measure lies within ``good``, bad outside ``bad``, and abstains between them."""

    name: str
    measure: str
    good: tuple[float, float]
    bad: tuple[float, float]

    def vote(self) -> Column:
        value = F.expr(self.measure)
        return (F.when(value.between(*self.good), GOOD).when(~value.between(*self.bad), BAD)
                .otherwise(ABSTAIN))


#: Measures are SQL over the columns of ``text_measures`` and hold for texts with at least one word.
RULES = (
    Rule("symbols", "n_symbols / n_words", (0, 0.02), (0, 0.1)),
    Rule("letters", "1 - (n_symbols + n_punctuation) / word_chars", (0.95, 1), (0.92, 1)),
    Rule("punctuation", "n_symbols / (n_punctuation + 1)", (0, 0.2), (0, 1)),
    Rule("repeated lines", "n_dup_lines / n_lines", (0, 0.05), (0, 0.3)),
    Rule("repeated words", "n_repeat_words / n_words", (0, 0.1), (0, 0.3)),
    Rule("word length", "word_chars / n_words", (3.5, 9), (2.5, 12)),
    Rule("capitals", "n_capitals / word_chars", (0, 0.1), (0, 0.3)),
    Rule("exclamations", "n_exclamations / n_words", (0, 0.05), (0, 0.2)),
    Rule("distinct words", "n_distinct_words / n_words", (0.4, 1), (0.2, 1)),
)


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over every whole text: words, characters, symbols, lines and repetition.

    Words end at ASCII white space; ``n_repeat_words`` counts the words that
    lie in a window of three words which the text has at least twice.  A null
    text counts as empty.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    split = texts.select(
        "doc_id", split_words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_replace("text", r"[^\p{P}\p{S}\p{Lu}]+", "").alias("marks"))
    windows = split.select(
        "*", F.slice(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))),
                     F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"))
    # Only texts with a repeated window need to find out where it stands.
    placed = windows.select("*", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("window"), i.alias("at"))))).alias("placed"))
    alike = F.zip_with("placed", F.slice("placed", F.lit(2), F.size("placed")),
                       lambda x, y: F.when(x["window"] == y["window"], F.array(x["at"], y["at"])))
    repeated = placed.select("*", F.sort_array(F.array_distinct(F.flatten(F.array_compact(alike)))).alias("repeats"))
    covered = F.aggregate(
        F.transform("repeats", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("repeats", i + 1) - at, F.lit(3)))),
        F.lit(0), lambda total, n: total + n)

    def count(expression: Column) -> Column:
        return expression.cast("long")

    def marks(other: str) -> Column:
        return count(F.length(F.regexp_replace("marks", other, "")))

    return repeated.select(
        "doc_id", count(F.size("words")).alias("n_words"), count(F.length(F.array_join("words", ""))).alias("word_chars"),
        marks(r"[^#*$%&|<>]+").alias("n_symbols"), marks(r"[#*$%&|<>\p{Lu}]+").alias("n_punctuation"),
        count(F.size("lines")).alias("n_lines"),
        count(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        count(F.coalesce(covered, F.lit(0))).alias("n_repeat_words"),
        count(F.size(F.array_distinct("words"))).alias("n_distinct_words"),
        marks(r"\P{Lu}+").alias("n_capitals"), marks(r"[^!]+").alias("n_exclamations"))


def split_words(text: Column) -> Column:
    """Words of a text: what stands between ASCII white space."""
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def rule_accuracies(patterns: list[tuple[tuple[int, ...], int]], passes: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Log odds that a document is good, before any vote and for each rule's vote.

    ``patterns`` lists the votes of all rules with the number of documents that
    have them: at most three to the power of the number of rules, whatever the
    size of the corpus.  Rules start out as careful ones, which catch some bad
    documents and hardly ever vote against a good one; that belief weighs as
    much as one document in a hundred.
    """
    total = sum(n for _, n in patterns)
    weight = 1 + 0.01 * total
    prior, caught, wronged = 0.9, 0.3, 0.003
    odds = log(prior / (1 - prior))
    names = range(len(patterns[0][0]) if patterns else 0)
    rules = [{GOOD: log((1 - wronged) / (1 - caught)), BAD: log(wronged / caught), ABSTAIN: 0.0} for _ in names]
    for _ in range(passes):
        belief = [1 / (1 + exp(-min(500, max(-500, odds + sum(r[v] for r, v in zip(rules, votes)))))) for votes, _ in patterns]
        good = sum(n * b for (_, n), b in zip(patterns, belief)) + prior * weight
        odds = log(good / (total + weight - good))
        for k, rule in enumerate(rules):
            on_good = {GOOD: (1 - wronged) * weight, BAD: wronged * weight}
            on_bad = {GOOD: (1 - caught) * weight, BAD: caught * weight}
            for (votes, n), b in zip(patterns, belief):
                if votes[k] != ABSTAIN:
                    on_good[votes[k]] += n * b
                    on_bad[votes[k]] += n * (1 - b)
            for vote in (GOOD, BAD):
                rule[vote] = log(on_good[vote] / sum(on_good.values())) - log(on_bad[vote] / sum(on_bad.values()))
    return odds, rules


def judge_quality(measures: DataFrame, in_question: Column, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measures`` with ``quality``: the probability that a document is good, given all rules' votes.

    The accuracies are estimated from all documents ``in_question``, those
    whose fate the votes decide.  Documents without words get probability 0.
    """
    names = [f"vote_{i}" for i in range(len(rules))]
    voted = measures.select("*", *[F.when(F.col("n_words") > 0, r.vote()).alias(n) for n, r in zip(names, rules)])
    counted = voted.where(in_question & (F.col("n_words") > 0)).groupBy(*names).count().collect()
    odds, ratios = rule_accuracies([(tuple(row[:-1]), row["count"]) for row in counted])
    evidence = F.lit(odds)
    for name, ratio in zip(names, ratios):
        evidence += F.when(F.col(name) == GOOD, ratio[GOOD]).when(F.col(name) == BAD, ratio[BAD]).otherwise(0.0)
    return voted.withColumn("quality", F.when(F.col("n_words") > 0, 1 / (1 + F.exp(-evidence))).otherwise(0.0)).drop(*names)


def filter_by_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_quality: float = 0.5,
                    min_words: int = 50) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks documents under ``min_words`` words or with over half
    of their words repeated; they are never ``kept``, whatever the rules say.
    """
    measures = text_measures(docs).checkpoint()
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge_quality(measures, ~failed, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("quality") >= min_quality)).alias("kept"), "quality")
