"""Language-model scores of texts.

The model reads subword ids, each a symbol of its own.  A symbol's chance is that of its class, which a self-attention
model gives from the context, times its chance within the class after the symbol before it, which corpus counts give.
Counts cover every pair of symbols in all training texts, and the attention weights learn from every window of them: each
task fits the weights to its own texts, and their mean is the model.  Beside this score stands the text's word-unigram
probability.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.attention import Adam, Attention, windows
from adfunnel.llm.packing import WordEncoder
from adfunnel.llm.texts import KeyTable, Powers, Tally, fold, read_table, slices, word_hashes
from adfunnel.session import run_dir

CLASSES = 64
FREQUENT_WORDS = 300_000
FREQUENT_PAIRS = 2_000_000
PRIOR_WEIGHT = 4  # of what is known without the symbol before, in counts
END_WORD = np.array([1], np.uint64)  # stands for the end among the word hashes
WORD, PAIR = 0, 1
BATCH_WINDOWS = 128
STEP_WINDOWS = 256
TEXTS, SYMBOLS = 2048, 600_000  # at a time


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that a later task finds the words of earlier ones."""
    return WordEncoder(tokenizer)


@dataclass
class Subwords:
    """Maps a text to model symbols: its subword ids and the end."""

    tokenizer: str
    end: int  # the symbol after the last id

    def encoder(self):
        encode = shared_encoder(self.tokenizer)

        def packed(texts: list[str]) -> Iterator[bytes]:
            for ids in encode(texts):
                yield np.append(ids, self.end).astype(self._stored()).tobytes()

        return packed

    def unpack(self, packed: bytes) -> np.ndarray:
        return np.frombuffer(packed, self._stored()).astype(np.int32)

    def _stored(self) -> str:
        return "<u2" if self.end < 1 << 16 else "<u4"

    def pairs(self, found: np.ndarray) -> np.ndarray:
        """A key for each symbol of a text with the one before it; the end stands before the first."""
        return self.pair_keys(np.append(self.end, found[:-1]), found)

    def pair_keys(self, before: np.ndarray, found: np.ndarray) -> np.ndarray:
        return before.astype(np.int64) * (self.end + 1) + found


def _joined(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where each of some filled arrays starts in all of them joined, and these."""
    return np.cumsum([0, *map(len, parts[:-1])]), np.concatenate(parts)


def _unknown(keys: np.ndarray, known: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """The keys not known, apart for each text."""
    return np.split(keys[~known], np.cumsum(np.add.reduceat(~known, starts, dtype=np.int64))[:-1])


@dataclass
class LanguageModel:
    subwords: Subwords
    class_of: np.ndarray
    prior: np.ndarray  # symbol before x class: natural log chance
    followed: np.ndarray  # symbol before x class: natural log of the count that chances within the class are shares of
    alone: np.ndarray  # symbol: natural log of its weight within its class without a symbol before it
    pair_gains: KeyTable  # what having seen each of the frequent pairs adds to the log chance
    has_all_pairs: bool
    network: Attention

    def scores(self, encoded: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Log10 probability of each text, given as symbols with the end, and its pairs whose gains are still to be added."""
        starts, found = _joined(encoded)
        before = np.append(self.subwords.end, found[:-1])
        before[starts] = self.subwords.end
        keys = self.subwords.pair_keys(before, found)
        gains, known = self.pair_gains.find(keys)
        out = np.add.reduceat(self.alone[found] - self.followed[before, self.class_of[found]] + gains, starts, dtype=float)
        rest = [keys[:0]] * len(encoded) if self.has_all_pairs else _unknown(keys, known, starts)
        x, y, counts, owner = windows(encoded, self.subwords.end)
        for at in range(0, len(x), BATCH_WINDOWS):
            part = slice(at, at + BATCH_WINDOWS)
            value = self.network.log_chances(x[part], self.class_of[y[part]], self.prior)
            out += np.bincount(owner[part][counts[part]], value[counts[part]], len(encoded))
        return out / np.log(10), rest


def _encode(texts: DataFrame, subwords: Subwords) -> DataFrame:
    """``doc_id, held_out`` of each text with the hashes of its ``words`` and its ``symbols``, both with the end."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers, packed = Powers(), subwords.encoder()
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            words = [np.append(word_hashes(text, powers), END_WORD).tobytes() for text in texts]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64").to_numpy(), "held_out": batch["held_out"].to_numpy(),
                                "words": pd.Series(words, dtype=object), "symbols": pd.Series(list(packed(texts)), dtype=object)})

    return texts.mapInPandas(encode, "doc_id long, held_out boolean, words binary, symbols binary")


def _unpack_words(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int64)


def _count_corpus(encoded: DataFrame, subwords: Subwords) -> DataFrame:
    """``kind, key, n``: words by hash, and pairs of symbols in a row."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared_encoder.cache_clear()  # the words it remembers take room, and all texts are encoded
        tallies = {WORD: Tally(), PAIR: Tally()}
        for batch in batches:
            symbols = list(map(subwords.unpack, batch["symbols"]))
            for part in slices(symbols, SYMBOLS, len(symbols)):
                for kind, seen in ((WORD, map(_unpack_words, batch["words"].iloc[part])), (PAIR, map(subwords.pairs, symbols[part]))):
                    for keys, n in tallies[kind].add(np.concatenate(list(seen))):
                        yield pd.DataFrame({"kind": kind, "key": keys, "n": n})
        for kind, tally in tallies.items():
            for keys, n in tally.rest():
                yield pd.DataFrame({"kind": kind, "key": keys, "n": n})

    return (encoded.select("words", "symbols").mapInPandas(count, "kind int, key long, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def _draw_windows(encoded: list[np.ndarray], end: int, random: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All windows of some texts, each once, in random groups: inputs, targets, whether a target counts."""
    x, y, counts, _ = windows(encoded, end)
    order = random.permutation(len(x))
    for at in range(0, len(x), STEP_WINDOWS):
        rows = order[at:at + STEP_WINDOWS]
        yield x[rows], y[rows], counts[rows]


def fit_attention(encoded: DataFrame, subwords: Subwords, network: Attention, class_of: np.ndarray, prior: np.ndarray) -> Attention:
    """``network`` with weights learned from every window of the texts.

    Each task starts from the given weights and goes through all its texts.  The result is the mean over the tasks, in which
    each counts by its number of windows.  Only weights leave a task.
    """
    names = [name for name in network.weights if name != "embedding"]

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = Attention(dict(network.weights))
        steps, random, seen = Adam(model), np.random.default_rng(TaskContext.get().partitionId()), 0
        for batch in batches:
            symbols = list(map(subwords.unpack, batch["symbols"]))
            for part in slices(symbols, SYMBOLS, TEXTS):
                for x, y, counts in _draw_windows(symbols[part], subwords.end, random):
                    steps.fit(x, class_of[y], counts, prior)
                    seen += len(x)
        if seen:
            values = np.concatenate([model.weights[name].ravel() for name in names]).astype(float)
            yield pd.DataFrame({"place": np.arange(len(values)), "value": values * seen, "windows": seen})

    mean = (encoded.select("symbols").mapInPandas(learn, "place int, value double, windows long")
            .groupBy("place").agg((F.sum("value") / F.sum("windows")).alias("value")).toPandas().sort_values("place"))
    if mean.empty:
        return network
    ends = np.cumsum([network.weights[name].size for name in names])[:-1]
    learned = {name: part.reshape(network.weights[name].shape) for name, part in zip(names, np.split(mean["value"].to_numpy(np.float32), ends))}
    return Attention(network.weights | learned)


def _embedding(prior: np.ndarray, weight: np.ndarray, width: int) -> np.ndarray:
    """Symbols as vectors, near each other if similar classes follow: the main directions of their log chances."""
    share = weight / weight.sum()
    centred = prior - share @ prior
    sizes, directions = np.linalg.eigh((centred * share[:, None]).T @ centred)
    return (centred @ directions[:, -width:] / (2 * np.sqrt(np.maximum(sizes[-width:], 1e-6)))).astype(np.float32)


def _classes(counts: np.ndarray) -> np.ndarray:
    """Classes of nearly equal weight over the symbols by falling count, so very frequent ones stand alone."""
    order = np.argsort(-counts, kind="stable")
    share = np.cumsum(counts[order]) / max(1, counts.sum())
    out = np.empty(len(counts), np.int64)
    out[order] = np.minimum((np.append(0, share[:-1]) * CLASSES).astype(int), CLASSES - 1)
    return out


def _table(rows: DataFrame, size: int) -> np.ndarray:
    """An array of ``size`` numbers from ``key, n``."""
    found, out = rows.select("key", "n").toArrow(), np.zeros(size)
    out[found["key"].to_numpy()] = found["n"].to_numpy()
    return out


def fit_language_model(training: DataFrame, subwords: Subwords, work_folder: str) -> tuple[LanguageModel, DataFrame, DataFrame]:
    """The model, the word counts (``key`` a hash, ``n``) and the gains of all pairs (``key, gain``) of the training texts.

    ``training`` has the ``words`` and ``symbols`` of each text.
    """
    spark, size = training.sparkSession, subwords.end + 1
    _count_corpus(training, subwords).write.parquet(f"{work_folder}/counts")
    counts = spark.read.parquet(f"{work_folder}/counts")

    pairs = counts.where(F.col("kind") == PAIR).select("key", "n", F.expr(f"key div {size}").alias("before"), (F.col("key") % size).alias("symbol"))
    single = _table(pairs.groupBy(F.col("symbol").alias("key")).agg(F.sum("n").alias("n")), size) + 0.5
    class_of = _classes(single)
    totals = np.bincount(class_of, single, CLASSES)
    alone = PRIOR_WEIGHT * single / totals[class_of]
    known = F.broadcast(spark.createDataFrame(pd.DataFrame({"symbol": np.arange(size), "class": class_of, "alone": alone})))
    pairs = pairs.join(known, "symbol")
    by_class = _table(pairs.groupBy((F.col("before") * CLASSES + F.col("class")).alias("key")).agg(F.sum("n").alias("n")),
                      size * CLASSES).reshape(size, CLASSES)
    prior = np.log((by_class + PRIOR_WEIGHT * totals / totals.sum() + 1e-9) / (by_class.sum(1, keepdims=True) + PRIOR_WEIGHT))
    gains = pairs.select("key", "n", F.log1p(F.col("n") / F.col("alone")).alias("gain"))
    sizes = pairs.groupBy(F.least("n", F.lit(100_000)).alias("n")).agg(F.count(F.lit(1)).alias("pairs")).toPandas().sort_values("n", ascending=False)
    fitting = sizes[sizes["pairs"].cumsum() <= FREQUENT_PAIRS]
    frequent = gains.where(F.col("n") >= int(fitting["n"].min() if len(fitting) else 100_000)).select("key", "gain").toArrow()
    prior, network = prior.astype(np.float32), Attention.new(size, CLASSES)
    network.weights["embedding"] = _embedding(prior, single, network.weights["embedding"].shape[1])
    model = LanguageModel(subwords, class_of, prior, np.log(by_class + PRIOR_WEIGHT).astype(np.float32),
                          np.log(alone), KeyTable(frequent["key"].to_numpy(), frequent["gain"].to_numpy().astype(np.float32)),
                          len(fitting) == len(sizes), fit_attention(training, subwords, network, class_of, prior))
    return model, counts.where(F.col("kind") == WORD).select("key", "n"), gains.select("key", "gain")


def score_texts(docs: DataFrame, held_out: Column, tokenizer_file: str, work_folder: str) -> DataFrame:
    """Model score and word-unigram score of every text; ``held_out`` rows teach neither.

    The most frequent words and pairs of symbols, a fixed number, travel to the texts; the remaining ones of each text
    are joined to their counts.  A missing text is empty and consists of its end.  Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    subwords = Subwords(tokenizer, shared_encoder(tokenizer).tokenizer.get_vocab_size())
    (_encode(docs.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out")), subwords)
     .write.option("compression", "zstd").parquet(f"{work_folder}/encoded"))
    texts = spark.read.parquet(f"{work_folder}/encoded")
    model, words, gains = fit_language_model(texts.where(~F.col("held_out")), subwords, work_folder)
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    frequent = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow().to_pandas()
    logs = KeyTable(frequent["key"].to_numpy(np.int64), np.log10(frequent["n"].to_numpy(float) + 1))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = 0
        for whole in batches:
            symbols = list(map(subwords.unpack, whole["symbols"]))
            for part in slices(symbols, SYMBOLS, TEXTS):
                batch = whole.iloc[part]
                starts, words = _joined(list(map(_unpack_words, batch["words"])))
                values, known = logs.find(words)
                scores, pairs = model.scores(symbols[part])
                ids = (batch["partition"].to_numpy(np.int64) << 33) + np.arange(row, row + len(batch))
                row += len(batch)
                yield pd.DataFrame({"row": ids, "doc_id": batch["doc_id"].astype("Int64").to_numpy(), "held_out": batch["held_out"].to_numpy(),
                                    "n_tokens": np.diff(starts, append=len(words)), "known": np.add.reduceat(known, starts, dtype=np.int64),
                                    "base": np.add.reduceat(values, starts), "score": scores,
                                    "rest": pd.Series(_unknown(words, known, starts), dtype=object), "pairs": pd.Series(pairs, dtype=object)})

    (texts.withColumn("partition", F.spark_partition_id())
     .mapInPandas(score, "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, score double, rest array<bigint>, pairs array<bigint>")
     .write.parquet(f"{work_folder}/scored"))
    scored = spark.read.parquet(f"{work_folder}/scored")
    rare = (scored.select("row", F.explode("rest").alias("key")).join(words, "key")
            .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs")))
    if not model.has_all_pairs:
        more = (scored.select("row", F.explode("pairs").alias("key")).join(gains, "key")
                .groupBy("row").agg((F.sum("gain") / F.log(F.lit(10.0))).alias("gains")))
        scored = scored.join(more, "row", "left").withColumn("score", F.col("score") + F.coalesce("gains", F.lit(0.0)))
    rest = F.log10(F.lit(float(totals["tokens"] + totals["distinct"] + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("logs", F.lit(0.0)) - F.col("n_tokens") * rest).alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Scores of every document.  A seventh of the ids, by CRC-32, is held out from learning."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return score_texts(read_table(spark, folder, "documents"), fold(F.col("doc_id"), 7) == 2, file, run_dir(spark, "language-model"))
