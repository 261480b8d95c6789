"""Telling good prose from junk: simple rules vote, and their agreement shows which to trust."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.scratch import stored

#: Least probability of good quality for a text to be kept.
LEAST_QUALITY = 0.5
#: Turns of estimating the rules' accuracies, at most.
TURNS = 12

_SPACE = r"[ \t-\r]"


@dataclass(frozen=True)
class Rule:
    """Votes bad from a bound of a measure on, good up to another if it has one, and else abstains."""

    name: str
    measure: str
    bad_from: float
    good_to: float | None = None

    def vote(self) -> Column:
        value = F.expr(self.measure)
        vote = F.when(value >= self.bad_from, -1)
        return (vote if self.good_to is None else vote.when(value <= self.good_to, 1)).otherwise(0)


#: Measures are shares of the words, so they suit texts of any length.
RULES = (
    Rule("symbols", "n_symbols / n_words", 0.3),
    Rule("repeated lines", "n_dup_lines / n_lines", 0.4),
    Rule("repeated words", "n_repeat_words / n_words", 0.45),
    Rule("capitals", "n_capital_runs / n_words", 0.4),
    Rule("exclamations", "n_exclamations / n_words", 0.3),
    Rule("word length", "abs(word_chars / n_words - 6)", 5.0, good_to=2.5),
)
#: Rules are written to spare good texts and to catch bad ones: bounds for how often a bad vote
#: falls on good texts, at most, and on bad texts, at least. They also keep the classes apart.
MOST_FALSE, LEAST_CAUGHT = 0.002, 0.2


def text_measures(documents: DataFrame) -> DataFrame:
    """Counts over each whole text: doc_id, n_words, word_chars, n_symbols, n_dup_lines and others.

    Words are separated by ASCII white space. n_repeat_words counts the words in runs of three that
    occur twice or more. A null text has no words, and all its counts are 0.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    # Each array below is named in two places or more, which keeps Spark from computing it again
    # for every element.
    words = documents.select(
        "doc_id", F.array_remove(F.split(text, _SPACE + "+"), "").alias("words"), lines.alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]{3}")).alias("n_capital_runs"), F.regexp_count(text, F.lit("[!?]{2}")).alias("n_exclamations"),
    )
    words = words.select(
        "doc_id", "n_symbols", "n_capital_runs", "n_exclamations", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    runs = F.greatest(F.size("hashes") - 2, F.lit(0))
    first, second, third = (F.slice("hashes", k, runs) for k in (1, 2, 3))
    pairs = F.zip_with(first, second, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    windows = words.select(
        "*",
        F.zip_with(pairs, third, lambda pair, c: F.xxhash64(pair.a, pair.b, c)).alias("windows"),
    ).drop("hashes")
    # sorted by hash and place, equal windows are neighbours
    keyed = F.expr("sort_array(transform(windows, (x, i) -> struct(x as hash, i as place)))")
    keyed = windows.select("*", keyed.alias("keyed")).drop("windows")
    equal = F.expr("""filter(
        zip_with(slice(keyed, 1, greatest(size(keyed) - 1, 0)), slice(keyed, 2, greatest(size(keyed) - 1, 0)), (x, y) -> struct(x, y)),
        pair -> pair.x.hash = pair.y.hash)""")
    found = keyed.select("*", equal.alias("equal")).drop("keyed")
    places = F.expr("""array_sort(array_distinct(concat(
        transform(equal, pair -> cast(pair.x.place as long)), transform(equal, pair -> cast(pair.y.place as long)))))""")
    covered = F.aggregate(
        places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda state, at: F.struct((state.n + at + 3 - F.greatest(at, state.end)).alias("n"), (at + 3).alias("end")), lambda state: state.n,
    )
    return found.select("*", covered.alias("n_repeat_words")).drop("equal")


@dataclass(frozen=True)
class Model:
    """The share of good texts, and how often each rule votes good and bad on good and bad texts."""

    good: float
    rates: tuple[tuple[float, float, float, float], ...]  # good on good, bad on good, good on bad, bad on bad

    def quality(self, votes: list[Column]) -> Column:
        """Probability of good quality, given all votes, by Bayes' rule."""
        odds = F.lit(self.good / (1 - self.good))
        for vote, (yes, no, yes_bad, no_bad) in zip(votes, self.rates, strict=True):
            odds = odds * F.when(vote == 1, yes / yes_bad).when(vote == -1, no / no_bad).otherwise((1 - yes - no) / (1 - yes_bad - no_bad))
        return odds / (1 + odds)


def learn_votes(votes: DataFrame, turns: int = TURNS) -> Model:
    """Fit the rules' rates by expectation-maximisation, without any labels.

    Only the counts of different votes are used, 3 ** (number of rules) at most. The first guess
    takes texts with a bad vote as bad. Each turn fits the rates and then every text's probability;
    it stops when the share of good texts settles.
    """
    columns = [F.col(name) for name in votes.columns]
    counts = stored(votes.groupBy(*columns).agg(F.count("*").alias("n")).coalesce(1))
    quality = F.when(F.least(*columns) == -1, 0.1).otherwise(0.9)
    model = Model(0.5, ((0.4, MOST_FALSE, 0.4, LEAST_CAUGHT),) * len(columns))
    for _ in range(turns):
        weighed = counts.select(*columns, (F.col("n") * quality).alias("good"), (F.col("n") * (1 - quality)).alias("bad"))
        sums = [F.sum(F.col(part) * (vote == cast).cast("int")) for vote in columns for part in ("good", "bad") for cast in (1, -1)]
        good, bad, *cast = weighed.agg(F.sum("good"), F.sum("bad"), *sums).first()
        if good is None:
            return model
        rates = []
        for k in range(len(columns)):
            yes, no, yes_bad, no_bad = ((n + 0.1) / (total + 0.3) for n, total in zip(cast[4 * k : 4 * k + 4], (good, good, bad, bad), strict=True))
            no, no_bad = min(no, MOST_FALSE), max(no_bad, LEAST_CAUGHT)
            rates.append((min(yes, 0.99 - no), no, min(yes_bad, 0.99 - no_bad), min(no_bad, 0.98)))
        share = min(max(good / (good + bad), 0.05), 0.95)
        settled = abs(share - model.good) < 1e-3
        model = Model(share, tuple(rates))
        quality = model.quality(columns)
        if settled:
            break
    return model


def judge_quality(documents: DataFrame) -> DataFrame:
    """Whether to keep each document, with its measures and its probability of good quality.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept
    and quality. A text with fewer than 50 words, or half of them in repeated runs, fails at once.
    For the others, rules vote or abstain, and the votes of all documents show how far to trust
    each. A null or empty text fails. Columns other than doc_id and text are ignored.
    """
    names = [f"vote_{k}" for k in range(len(RULES))]
    measured = text_measures(documents).withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    votes = [F.when(F.col("n_words") > 0, rule.vote()).otherwise(0).alias(name) for rule, name in zip(RULES, names, strict=True)]
    measured = stored(measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", *votes))
    quality = learn_votes(measured.select(*names)).quality([F.col(name) for name in names])
    return measured.withColumn("quality", quality).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= LEAST_QUALITY)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
