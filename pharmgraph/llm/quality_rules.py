"""Quality rules that vote, weighted by how reliable they prove to be on the corpus itself.

Filters that drop a document when any rule fails lose good texts to the worst rule.
Here every rule votes for a good text, against it, or abstains, and nobody has to
label anything: the corpus is taken as a mix of good and bad texts, and
expectation-maximisation finds the share of both and how each rule votes on either.
A document's probability of being good follows from its votes.

The votes of all documents are counted by pattern; there are at most
``3 ** len(RULES)`` patterns, whatever the size of the corpus, and the estimation needs
nothing else.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmgraph.llm.staging import stored

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
#: Matches that are counted in a text.
COUNTED = {
    "n_symbols": "[#*$%&|<>]",
    "n_exclamations": "!",
    "n_capitals": r"\p{Lu}",
    "n_letters": r"[\p{L}\p{N}]",
    "n_bare_words": rf"(?<!{WORD})[^\x20\x09-\x0D\p{{L}}\p{{N}}]++(?!{WORD})",
}
WINDOW_WORDS = 5
#: A text fails outright with fewer words, or with a larger percentage of them in repeated windows.
LEAST_WORDS, MOST_REPEATED = 10, 20
#: Rounds of expectation-maximisation at most, and the change of a document's probability that ends them.
ROUNDS, SETTLED = 200, 1e-6


class Rule(NamedTuple):
    """A measure of a text: it speaks for the text up to ``good`` and against it from ``bad`` on."""

    name: str
    measure: str
    good: float
    bad: float


RULES = [
    Rule("symbols", "n_symbols / n_words", 0.03, 0.15),
    Rule("signs among letters and digits", "1 - n_letters / word_chars", 0.15, 0.25),
    Rule("words of signs", "n_bare_words / n_words", 0.1, 0.3),
    Rule("exclamations", "n_exclamations / n_words", 0.05, 0.25),
    Rule("capitals", "n_capitals / word_chars", 0.15, 0.3),
    Rule("repeated words", "n_repeat_words / n_words", 0.05, 0.2),
    Rule("few different words", "1 - n_distinct_words / n_words", 0.7, 0.9),
    Rule("repeated lines", "n_dup_lines / n_lines", 0.2, 0.5),
    Rule("brevity", "10 / n_words", 0.4, 1.01),
]
#: How likely a rule is believed to vote (against, abstain, for) on bad and on good texts before the corpus is seen,
#: and the share of the corpus that this belief weighs.
BELIEF = {-1: (0.25, 0.01), 0: (0.05, 0.04), 1: (0.7, 0.95)}
BELIEF_WEIGHT = 0.05


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a run of ``WINDOW_WORDS`` that the list has more than once."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            def again(x: Column, i: Column) -> Column:
                return ((i > 0) & (F.get(s, i - 1)["h"] == x["h"])) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))

            return F.sort_array(F.transform(F.filter(s, again), lambda x: x["i"]))

        def total(places: Column) -> Column:
            to_next = F.transform(
                places, lambda p, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW_WORDS)))
            )
            return F.aggregate(to_next, F.lit(0), lambda a, b: a + b)

        sums = _let(_let(placed, repeated), total)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(sums)

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW_WORDS - 1), F.lit(0)))
        return F.transform(starts, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW_WORDS))))

    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows), covered)


def measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What the rules look at, for every whole text.

    Words are what ASCII white space separates.  ``word_chars`` counts their characters,
    ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an
    earlier one, and ``n_repeat_words`` the words in five-word windows that the text has twice
    or more, the first time included.  Null and empty texts have no words.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.array_remove(F.split(text, f"{SPACE}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def counted(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    def repeated(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    return docs.select(
        F.col(id_column).alias("doc_id"),
        _let(words, counted).alias("of_words"),
        _let(lines, repeated).alias("of_lines"),
        *(
            F.regexp_count(text, F.lit(pattern)).cast("long").alias(name)
            for name, pattern in COUNTED.items()
        ),
    ).select("doc_id", "of_words.*", "of_lines.*", *COUNTED)


def vote(rule: Rule) -> Column:
    """1 for a good text, -1 against it, 0 to abstain; a text without words gets no vote."""
    measure = F.expr(f"CASE WHEN n_words > 0 THEN {rule.measure} END")
    return F.when(measure <= rule.good, 1).when(measure >= rule.bad, -1).otherwise(0)


class Reliability(NamedTuple):
    """The share of good texts, and for each rule how likely each vote is on (bad, good) texts."""

    good: float
    votes: list[dict[int, tuple[float, float]]]

    def log_odds(self, pattern: tuple[int, ...]) -> float:
        """How much more likely than bad a text with these votes is good, as a logarithm."""
        total = math.log(self.good / (1 - self.good))
        return total + sum(math.log(p[v][1] / p[v][0]) for p, v in zip(self.votes, pattern))


def estimate(patterns: dict[tuple[int, ...], int]) -> Reliability:
    """Reliabilities that best explain how often each pattern of votes occurs.

    The estimation starts from ``BELIEF``, which also counts as that many texts
    with known quality, so the two kinds of text can't change places.
    """
    total = sum(patterns.values())
    weight = 1 + BELIEF_WEIGHT * total
    found = Reliability(0.9, [BELIEF] * len(RULES))
    good = dict.fromkeys(patterns, 0.5)
    for _ in range(ROUNDS):
        after = {p: 1 / (1 + math.exp(-found.log_odds(p))) for p in patterns}
        moved = max((abs(after[p] - good[p]) for p in patterns), default=0)
        good = after
        if moved < SETTLED:
            break
        texts = [sum(n * (1 - good[p]) for p, n in patterns.items()), sum(n * good[p] for p, n in patterns.items())]
        votes = []
        for r in range(len(RULES)):
            seen = {v: [weight * b for b in BELIEF[v]] for v in BELIEF}
            for p, n in patterns.items():
                seen[p[r]][0] += n * (1 - good[p])
                seen[p[r]][1] += n * good[p]
            votes.append({v: (s[0] / (weight + texts[0]), s[1] / (weight + texts[1])) for v, s in seen.items()})
        found = Reliability((0.9 * weight + texts[1]) / (weight + total), votes)
    return found


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.5) -> DataFrame:
    """One row per document: its measures (see ``measures``), ``base_failed``, ``good`` and ``kept``.

    ``good`` is the probability from all votes.  A document is kept if that is ``least`` or
    more and it doesn't fail outright, as texts with fewer than ten words or with more
    than 20 percent of them in repeated windows do.  Rows that repeat an identifier, or have
    none, are judged one by one; other columns are ignored.
    """
    votes = [F.col(f"votes.v{i}") for i in range(len(RULES))]
    measured = measures(docs, id_column, text_column)
    rows = stored(measured.withColumn("votes", F.struct(*(vote(r).alias(f"v{i}") for i, r in enumerate(RULES)))), "votes")
    counted = rows.where("n_words > 0").groupBy(*votes).count().collect()  # at most 3 ** len(RULES) patterns
    found = estimate({tuple(r[:-1]): r[-1] for r in counted})
    odds = F.lit(math.log(found.good / (1 - found.good)))
    for column, likely in zip(votes, found.votes):
        against, abstain, favour = (math.log(likely[v][1] / likely[v][0]) for v in (-1, 0, 1))
        odds += F.when(column == -1, against).when(column == 1, favour).otherwise(abstain)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        rows.withColumn("base_failed", failed)
        .withColumn("good", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("good") >= least))
        .drop("votes")
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
