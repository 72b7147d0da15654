"""Quality classifier by compression.

Two Zstandard dictionaries are built, one from passages of good and one from passages of bad labelled texts.  A
text that resembles the good ones compresses better with the good dictionary; the difference of the two compressed
sizes, as a share of the text's own size, is mapped to the probability of good quality by isotonic calibration.
Endless repetition compresses to nothing either way, so its difference is near zero, well below that of good prose.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.boosting import Isotonic, fit_isotonic
from adfunnel.llm.texts import fold, labelled_sample, read_table

PASSAGE_CHARS = 1500
DICTIONARY_BYTES = 112 * 1024
LEVEL = 3
PRIOR_BYTES = 100
GOOD_FROM = 0.3


def passages(text: str) -> list[bytes]:
    """The whole text in pieces of ``PASSAGE_CHARS``, so that a dictionary matters as much late in a long text."""
    return [text[at:at + PASSAGE_CHARS].encode("utf-8", "replace") for at in range(0, len(text), PASSAGE_CHARS)]


@dataclass
class CompressionClassifier:
    """Dictionaries of both classes and the calibration of their size difference."""

    good: bytes
    bad: bytes
    usual: float = 0.0
    calibration: Isotonic | None = None

    def differences(self, texts: list[str]) -> np.ndarray:
        """Per text, as a share of its bytes; positive if the good dictionary compresses it better.

        ``PRIOR_BYTES`` of a usual good text are added to each, so a text of a few words is near the usual
        difference, and an empty one has it.
        """
        sizers = []
        for content in (self.bad, self.good):
            known = zstandard.ZstdCompressionDict(content)
            known.precompute_compress(level=LEVEL)
            sizers.append(zstandard.ZstdCompressor(dict_data=known, write_checksum=False, write_content_size=False,
                                                   write_dict_id=False))
        out = np.full(len(texts), self.usual)
        for i, text in enumerate(texts):
            if text:
                pieces = passages(text)
                bad, good = (sum(len(sizer.compress(piece)) for piece in pieces) for sizer in sizers)
                out[i] = (bad - good + PRIOR_BYTES * self.usual) / (sum(map(len, pieces)) + PRIOR_BYTES)
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        return self.calibration(self.differences(texts))


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the raw samples where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"no samples"


def _spread(items: list, n: int) -> list:
    return items[::max(1, len(items) // n)]


def fit_classifier(docs: DataFrame, labels: DataFrame, learn_from, per_class: int = 3000,
                   passages_per_class: int = 4000) -> CompressionClassifier:
    """Fit on at most ``per_class`` labelled documents of each class.

    Half of them give at most ``passages_per_class`` passages per class for the dictionaries, the other half
    calibrates.  Passages are chosen by hash from anywhere in a text, so what reaches the driver is bounded.
    """
    sample = labelled_sample(docs, labels, "quality", learn_from, per_class).where("text != ''")
    for_calibration = F.abs(F.xxhash64("doc_id", F.lit("part"))) % 2 == 0
    pieces = (sample.where(~for_calibration).select("label", F.explode(F.expr(
        f"transform(sequence(0, (length(text) - 1) div {PASSAGE_CHARS}), "
        f"i -> substring(text, i * {PASSAGE_CHARS} + 1, {PASSAGE_CHARS}))")).alias("piece")))
    chosen = {label: [row.piece.encode("utf-8", "replace") for row in
                      pieces.where(F.col("label") == label).orderBy(F.xxhash64("piece"), "piece").limit(passages_per_class)
                      .select("piece").collect()] for label in (0, 1)}
    model = CompressionClassifier(_dictionary(chosen[1]), _dictionary(chosen[0]))

    typical = [text.decode("utf-8", "replace") for text in _spread(chosen[1], 200)]
    model.usual = float(np.median(model.differences(typical))) if typical else 0.0

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"difference": model.differences(list(batch["text"])), "label": batch["label"]})

    seen = sample.where(for_calibration).select("text", "label").mapInPandas(measure, "difference double, label int").toPandas()
    model.calibration = fit_isotonic(seen["difference"].to_numpy(), seen["label"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality.  A missing text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores([text or "" for text in texts]))

    return docs.withColumn("score", score("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document.  A fifth of the ids, by CRC-32, is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_classifier(docs, labels, ~held_out)
    return (score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")))
