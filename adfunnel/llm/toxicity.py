"""Toxicity classifier: boosted trees over dense features of a text, with isotonic calibration.

A lexicon of insulting words and word beginnings is learned from labelled texts.  Each word gets a small set of
flags once (insult, address of the reader, capitals, disguised spelling), so a text's features are counts over
the flags of its words, whatever its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.boosting import BoostedTrees, Isotonic, fit_isotonic, fit_trees
from adfunnel.llm.texts import WordCache, fold, labelled_sample, read_table, releasing

#: Insults that count from the start; the learned lexicon adds to them.
INSULTS = ["idiot", "moron", "stupid", "loser", "scum", "trash", "worthless", "pathetic", "disgusting", "imbecile",
           "dumb", "bastard", "crétin", "connard", "abruti", "salaud", "arschloch", "trottel", "dummkopf", "abschaum",
           "estúpido", "imbécil", "cabrón", "inútil"]
#: The reader addressed, in English, French, German and Spanish.
SECOND_PERSON = {"you", "your", "yours", "yourself", "u", "ur", "tu", "toi", "ton", "ta", "tes", "vous", "votre", "vos",
                 "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tú", "ti", "usted", "ustedes", "vosotros"}
INSULT, STRONG, ADDRESS, CAPITALS, DISGUISED, SHOUT = 1, 2, 4, 8, 16, 32
STEM_CHARS = range(5, 10)
LEET = str.maketrans("013457@$!|", "oieastasii")
EDGES = re.compile(r"^\W+|\W+$")
TOXIC_FROM = 0.7


def stems(word: str) -> list[str]:
    """The word marked as whole, and its beginnings."""
    return [f"{word}.", *(word[:n] for n in STEM_CHARS if len(word) > n)]


def bare(word: str) -> str:
    return EDGES.sub("", word).lower()


@dataclass
class Lexicon:
    """Weights (log odds of toxic against clean texts) of words and word beginnings."""

    weights: dict[str, float]

    def flags(self, word: str) -> int:
        core = EDGES.sub("", word)
        lower = core.lower()
        weight = max((self.weights.get(stem, 0.0) for stem in stems(lower)), default=0.0)
        out = ADDRESS if lower in SECOND_PERSON else 0
        if len(core) > 1 and core.isupper():
            out |= CAPITALS
        if not core.isalpha() and any(map(str.isalpha, core)):
            plain = re.sub(r"[\W_]", "", lower.translate(LEET))
            hidden = max((self.weights.get(stem, 0.0) for stem in stems(plain)), default=0.0)
            if hidden > weight:
                weight, out = hidden, out | DISGUISED
        if word.endswith(("!", "?!")):
            out |= SHOUT
        return out | (INSULT if weight > 0 else 0) | (STRONG if weight > 3 else 0)


FEATURES = ["words", "insults", "strong", "insult_density", "strong_density", "near_address", "address_density", "capitals",
            "disguised", "shouts", "upper_share", "mark_share"]


def features(text: str, flags_of: WordCache) -> list[float]:
    """The dense features of a whole text; all are zero for an empty one."""
    words = text.split()
    flags = np.frombuffer(bytes(map(flags_of.__getitem__, words)), np.uint8)
    n = max(1, len(words))
    counts = np.bincount(flags, minlength=64)[:64]
    total = {bit: int(counts[(np.arange(64) & bit) > 0].sum()) for bit in (INSULT, STRONG, ADDRESS, CAPITALS, DISGUISED, SHOUT)}
    near = 0
    if total[INSULT] and total[ADDRESS]:
        addressed = np.flatnonzero(flags & ADDRESS)
        insulted = np.flatnonzero(flags & INSULT)
        at = np.searchsorted(addressed, insulted)
        gap = np.minimum(np.abs(insulted - addressed[np.minimum(at, len(addressed) - 1)]),
                         np.abs(insulted - addressed[np.maximum(at - 1, 0)]))
        near = int((gap <= 3).sum())
    upper = sum(map(text.count, "AEIOUTNS"))
    marks = sum(map(text.count, "!?*#$%&@"))
    return [log(1 + len(words)), total[INSULT], total[STRONG], total[INSULT] / n, total[STRONG] / n, near, total[ADDRESS] / n,
            total[CAPITALS] / n, total[DISGUISED] / n, total[SHOUT] / n, upper / max(1, len(text)), marks / max(1, len(text))]


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees | None = None
    calibration: Isotonic | None = None

    def measure(self, texts: list[str]) -> np.ndarray:
        flags_of = WordCache(self.lexicon.flags)
        return np.array([features(text, flags_of) for text in texts]).reshape(-1, len(FEATURES))


def learn_lexicon(sample: DataFrame, entries: int = 4000, least_texts: int = 3) -> Lexicon:
    """Words and beginnings much more frequent in toxic than in clean texts of ``sample`` (``text``, ``label``).

    Counts are summed per batch before the shuffle; at most ``entries`` reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                found = {stem for word in set(text.split()) for stem in stems(bare(word)) if len(stem) > 3}
                seen[label].update(found)
            yield pd.DataFrame([(stem, seen[1][stem], seen[0][stem]) for stem in seen[0].keys() | seen[1].keys()],
                               columns=["stem", "toxic", "clean"])

    texts = sample.groupBy().agg(F.count_if(F.col("label") == 1).alias("t"), F.count_if(F.col("label") == 0).alias("c")).first()
    odds = F.log((F.col("toxic") + 0.5) / (texts["t"] + 1)) - F.log((F.col("clean") + 0.5) / (texts["c"] + 1))
    learned = (sample.select("text", "label").mapInPandas(releasing(count), "stem string, toxic long, clean long")
               .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where(F.col("toxic") >= least_texts).withColumn("odds", odds).where("odds > 1.6")
               .orderBy(F.desc(F.col("odds") * F.log("toxic")), "stem").limit(entries).collect())
    return Lexicon({f"{word}.": 3.5 for word in INSULTS} | {row.stem: row.odds for row in learned})


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from, per_class: int = 4000) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each class, half for the lexicon and half for the trees.

    The calibration uses scores of trees that did not see the text: each fifth of the second half is scored by
    trees fitted on the other fifths.  Only numbers and lexicon entries reach the driver.
    """
    part = F.abs(F.xxhash64("doc_id", F.lit("part"))) % 10
    sample = labelled_sample(docs, labels, "toxic", learn_from, per_class).where("text != ''").withColumn("part", part)
    model = ToxicityModel(learn_lexicon(sample.where("part < 5")))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame(model.measure(list(batch["text"])), columns=FEATURES)
            yield out.assign(label=batch["label"].to_numpy(), part=batch["part"].to_numpy())

    schema = ", ".join(f"{name} double" for name in FEATURES) + ", label int, part long"
    seen = (sample.where("part >= 5").select("text", "label", "part").mapInPandas(releasing(measure), schema).toPandas()
            .sort_values(FEATURES))
    x, y, part = seen[FEATURES].to_numpy(), seen["label"].to_numpy(), seen["part"].to_numpy()
    unseen = np.zeros(len(y))
    for held in range(5, 10):
        unseen[part == held] = fit_trees(x[part != held], y[part != held]).probabilities(x[part == held])
    model.trees = fit_trees(x, y)
    model.calibration = fit_isotonic(unseen, y)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability that the text is toxic in ``column``.  A missing text counts as empty."""

    @F.pandas_udf("double")
    @releasing
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        flags_of = WordCache(model.lexicon.flags)
        for texts in batches:
            x = np.array([features(text or "", flags_of) for text in texts]).reshape(-1, len(FEATURES))
            yield pd.Series(model.calibration(model.trees.probabilities(x)))

    return docs.withColumn(column, score("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document.  A third of the ids, by CRC-32, is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit_toxicity(docs, labels, ~held_out)
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))
