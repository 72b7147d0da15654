"""Quality filter by weak supervision.

Nine rules look at a text and each vote good, bad or abstain.  No labels are used: expectation-maximisation over
the counts of vote patterns estimates how often each rule votes what on good and on bad texts, and a text is kept
by its posterior probability of being good, not by passing every rule.  Everything runs as built-in column
expressions and aggregates; a text never leaves its row, so no shuffle carries more than vote patterns.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.texts import read_table
from adfunnel.session import run_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Common short function words of English, French, German and Spanish.
FUNCTION_WORDS = ["the", "of", "and", "to", "in", "is", "that", "for", "with", "le", "la", "les", "de", "et", "des",
                  "un", "que", "der", "die", "und", "das", "von", "mit", "ist", "el", "los", "las", "del", "y", "en"]
#: Rule, the condition for a bad vote, the condition for a good vote; otherwise the rule abstains.
RULES = {
    "word_length": ("word_chars < 2 * n_words or word_chars > 15 * n_words", "word_chars between 3 * n_words and 10 * n_words"),
    "symbols": ("10 * n_symbols > n_words", "100 * n_symbols <= n_words"),
    "duplicate_lines": ("10 * n_dup_lines > 3 * n_lines", "n_dup_lines = 0 and n_lines > 1"),
    "repeated_words": ("100 * n_repeat_words > 15 * n_words", "100 * n_repeat_words <= n_words"),
    "capitals": ("10 * n_capitals > 4 * word_chars", "10 * n_capitals <= word_chars"),
    "digits": ("10 * n_digits > 3 * word_chars", "100 * n_digits <= 5 * word_chars"),
    "function_words": ("n_function_words = 0 and n_words >= 40", "n_function_words >= 2"),
    "sentences": ("n_words > 80 * n_stops", "n_words <= 40 * n_stops"),
    "symbol_share": ("20 * n_symbols > word_chars", "200 * n_symbols <= word_chars"),
}
BAD, ABSTAIN, GOOD = -1, 0, 1


def _chars_of(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules read; a missing text counts as empty.

    ``n_repeat_words`` counts words inside any five-word window that occurs at least twice in the text.  Windows
    are compared by 64-bit hashes; only texts with a repeated one go through the positions.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text",
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != "").alias("lines"))
    counted = base.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        _chars_of(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _chars_of(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZÄÖÜÉÈÊÀÇÑÍÓ").alias("n_capitals"),
        _chars_of(F.col("text"), "0123456789").alias("n_digits"),
        _chars_of(F.col("text"), ".!?").alias("n_stops"),
        F.size(F.array_intersect("words", F.array(*map(F.lit, FUNCTION_WORDS)))).alias("n_function_words"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    windows = counted.withColumn("windows", F.expr(
        f"case when n_words > {WINDOW} then transform(sequence(0, size(hashes) - {WINDOW}), i -> xxhash64("
        + ", ".join(f"hashes[i + {k}]" for k in range(WINDOW)) + ")) else array() end")).drop("hashes")
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = windows.withColumn("placed", F.when(repeated, F.sort_array(F.transform(
        "windows", lambda value, at: F.struct(value.alias("v"), at.alias("at")))))).drop("windows")
    starts = placed.withColumn("starts", F.expr(
        "sort_array(transform(filter(transform(placed, (x, i) -> struct(x.at as at,"
        " (i > 0 and x.v = placed[greatest(i - 1, 0)].v)"
        " or (i + 1 < size(placed) and x.v = placed[least(i + 1, size(placed) - 1)].v) as twice)),"
        " x -> x.twice), x -> x.at))")).drop("placed")
    covered = F.expr(f"coalesce(aggregate(starts, named_struct('n', 0L, 'end', 0), (a, at) -> named_struct("
                     f"'n', a.n + at + {WINDOW} - greatest(at, a.end), 'end', at + {WINDOW}), a -> a.n), 0L)")
    return starts.withColumn("n_repeat_words", covered).drop("starts")


def votes(measures: DataFrame) -> DataFrame:
    """``measures`` with one column of votes per rule."""
    return measures.withColumns({f"vote_{name}": F.expr(f"case when {bad} then {BAD} when {good} then {GOOD} else {ABSTAIN} end")
                                 for name, (bad, good) in RULES.items()})


def _posterior(chances: dict[tuple[str, int, int], float], share: float) -> Column:
    """Probability that a row of votes comes from a good text, for given vote chances and share of good texts."""
    margin = F.lit(log(share / (1 - share)))
    for name in RULES:
        vote = F.col(f"vote_{name}")
        weight = {v: log(chances[name, v, 1] / chances[name, v, 0]) for v in (BAD, ABSTAIN, GOOD)}
        margin = margin + F.when(vote == BAD, weight[BAD]).when(vote == GOOD, weight[GOOD]).otherwise(weight[ABSTAIN])
    return 1 / (1 + F.exp(-margin))


def fit_vote_model(patterns: DataFrame, steps: int = 12, prior_weight: float = 0.02) -> Column:
    """The posterior as a column expression, fitted by expectation-maximisation.

    ``patterns`` has the votes and ``n``, the texts that vote so: at most three to the number of rules rows,
    whatever the corpus.  The first guess takes a text for bad if any rule says so.  Each class keeps a prior of
    ``prior_weight`` of all texts, by which bad votes are rare on good texts; it settles which class is the good one.
    """
    names = [f"vote_{name}" for name in RULES]
    posterior = F.when(F.least(*names) == BAD, 0.1).otherwise(0.95)
    for _ in range(steps):
        weighted = patterns.withColumn("good", posterior * F.col("n")).withColumn("bad", F.col("n") - F.col("good"))
        sums = weighted.agg(F.sum("n").alias("n"), F.sum("good").alias("good"), *[
            F.sum(F.when(F.col(f"vote_{name}") == vote, F.col(side)).otherwise(0.0)).alias(f"{name}:{vote}:{side}")
            for name in RULES for vote in (BAD, ABSTAIN, GOOD) for side in ("good", "bad")]).first()
        if not sums["n"]:
            return F.lit(0.0)
        prior = 1 + prior_weight * sums["n"]
        of_class = {1: sums["good"], 0: sums["n"] - sums["good"]}
        expected = {1: {BAD: 0.02, ABSTAIN: 0.18, GOOD: 0.8}, 0: {BAD: 0.3, ABSTAIN: 0.2, GOOD: 0.5}}
        chances = {(name, vote, k): (sums[f"{name}:{vote}:{side}"] + prior * expected[k][vote]) / (of_class[k] + prior)
                   for name in RULES for vote in (BAD, ABSTAIN, GOOD) for k, side in ((1, "good"), (0, "bad"))}
        posterior = _posterior(chances, (of_class[1] + 0.9 * prior) / (sums["n"] + prior))
    return posterior


def judge_quality(docs: DataFrame, work_folder: str, keep_from: float = 0.5) -> DataFrame:
    """One row per document with its measures, votes, ``quality`` (the posterior) and ``kept``.

    A text of fewer than ten words, or with over 20 % of its words in repeated windows, fails outright.  The
    measures are written once to ``work_folder``; the model is fitted on all of them and then applied to all.
    Empty and missing texts have zero counts and are not kept; repeated rows are judged alike.
    """
    votes(text_measures(docs)).write.parquet(work_folder)
    measured = docs.sparkSession.read.parquet(work_folder)
    patterns = measured.groupBy(*[f"vote_{name}" for name in RULES]).agg(F.count(F.lit(1)).alias("n"))
    patterns.coalesce(1).write.parquet(f"{work_folder}-patterns")
    posterior = fit_vote_model(docs.sparkSession.read.parquet(f"{work_folder}-patterns"))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return (measured.withColumn("base_failed", failed).withColumn("quality", posterior)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from)))


def kept_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document of the ``documents`` table."""
    judged = judge_quality(read_table(spark, folder, "documents"), run_dir(spark, "quality-rules"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality")
