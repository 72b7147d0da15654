"""Benchmark passages in training texts, also edited and paraphrased ones.

Runs of three words that hardly ever meet by chance are the seeds that join a training text to a test item.  Around
each seed the item is aligned with the text by Smith-Waterman over words, so inserted, dropped and replaced words
cost little.  A text leaks an item if it holds half of it, or a shorter part that is still too long to be there by
chance, by the frequencies of its words.  The test items are the stated query set: they travel to the data in blocks of bounded size, and every
training text is searched whole where it lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.texts import Powers, read_table, releasing, window_hashes, word_hashes

SEED_WORDS = 3
SEED_STRETCH = 8  # every so many runs of an item have a seed, so that a copied part has one too
CHANCE_PASSAGES = 1e-3  # expected number of passages in all texts that match an item by chance and are taken for copies
KNOWN_SHARE = 0.5  # of a word's surprise; the rest is foreseen by the words before it, as in set phrases
MOST_SURPRISE = 2.5  # of one word, as a natural log, so that a name or title of a few rare words is no copy
BLOCK_WORDS = 2_000_000
FILTER_BITS = 22
LOW_BITS = np.uint64((1 << FILTER_BITS) - 1)
LEAKS = "array<struct<item_id: bigint, score: double, first_word: bigint, last_word: bigint>>"

MARKS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
WIDE_SPACES = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
WIDE_MARKS = re.compile("[\xa1-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\u2010-\u2027\u2030-\u205e\u3001-\u303f\uff01-\uff0f]")


def plain_hashes(text: str | None, powers: Powers) -> np.ndarray:
    """Hashes of a text's words without case and the marks around them, so that neither hides a copy."""
    if text and not text.isascii():
        text = WIDE_MARKS.sub("!", WIDE_SPACES.sub(" ", text)).lower()
    return word_hashes(text, powers, MARKS)


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman over words: the best local score and the word of ``text`` at which that alignment ends.

    A match counts 1, a replaced, missing or extra word -1.
    """
    steps = np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        following = np.zeros_like(row)
        following[1:] = np.maximum(row[:-1] + np.where(text == word, 1, -1), row[1:] - 1)
        row = np.maximum(np.maximum.accumulate(following + steps) - steps, 0)  # extra words, from left to right
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax()) - 1
    return best, end


@dataclass
class ItemIndex:
    """A block of test items with its seeds, small enough to be carried by every task."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray  # sorted hashes, with the item and the position of each
    seed_items: np.ndarray
    seed_positions: np.ndarray
    surprise: list[np.ndarray]  # for each word of each item
    n_words: int  # in all texts
    present: np.ndarray  # flags by the low bits of a hash; rules out nearly all windows of a text

    def leaks(self, hashes: np.ndarray, least_score: float) -> list[tuple[int, float, int, int]]:
        """``(item_id, score, first word, last word)`` of each item found, with its best place in the text."""
        windows = window_hashes(hashes, SEED_WORDS)
        near = np.flatnonzero(self.present[windows & LOW_BITS])
        left = np.searchsorted(self.seeds, windows[near], "left")
        right = np.searchsorted(self.seeds, windows[near], "right")
        starts: dict[int, set[int]] = {}
        for at, a, b in zip(near[right > left], left[right > left], right[right > left]):
            for seed in range(a, b):
                starts.setdefault(int(self.seed_items[seed]), set()).add(int(at - self.seed_positions[seed]))
        out = []
        for item, places in starts.items():
            words, found, covered = self.words[item], (0, 0, 0), -1
            slack = len(words) // 2 + 4
            surprise, needed = self.surprise[item], np.log(max(1, self.n_words) * len(words) / CHANCE_PASSAGES)
            for place in sorted(places):
                if place + len(words) <= covered:
                    continue
                low, covered = max(0, place - slack), place + len(words) + slack
                window = hashes[low:covered]
                shared = np.isin(words, window)
                if shared.sum() < least_score * len(words) and surprise[shared].sum() < needed:
                    continue
                score, end = align(words, window)
                if score > found[0]:
                    length = align(words[::-1], window[end::-1])[1]
                    found = (score, low + end - length, low + end)
            if found[0] >= least_score * len(words) or self._beyond_chance(item, hashes[found[1]:found[2] + 1], found[0], needed):
                out.append((self.ids[item], found[0] / len(words), found[1], found[2]))
        return out

    def _beyond_chance(self, item: int, passage: np.ndarray, score: int, needed: float) -> bool:
        """Whether the words that a passage shares with an item are, for its alignment score, too rare to meet by chance."""
        shared = np.isin(self.words[item], passage)
        return bool(shared.any()) and score * self.surprise[item][shared].mean() >= needed


def _flags(hashes: np.ndarray) -> np.ndarray:
    """Flags by the low bits of a hash, set for the given ones."""
    flags = np.zeros(1 << FILTER_BITS, bool)
    flags[hashes & LOW_BITS] = True
    return flags


def count_words(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each word hash of ``vocabulary`` (sorted) occurs in all texts, and the number of all words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers, total = Powers(), np.zeros(len(vocabulary) + 1, np.int64)
        present = _flags(vocabulary)
        for batch in batches:
            for text in batch["text"]:
                words = plain_hashes(text, powers)
                near = words[present[words & LOW_BITS]]
                found = np.searchsorted(vocabulary, near, "right") - 1
                found = found[(found >= 0) & (vocabulary[found] == near)]
                total += np.bincount(found, minlength=len(total))
                total[-1] += len(words) - len(found)
        yield pd.DataFrame({"place": np.flatnonzero(total), "n": total[total > 0]})

    rows = (docs.select("text").mapInPandas(releasing(count), "place long, n long")
            .groupBy("place").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for row in rows:
        counts[row.place] = row.n
    return counts[:-1], int(counts.sum())


def index_items(items: list[tuple[int, str]], docs: DataFrame, most_chance: float = 1e-8, least_seeds: int = 4) -> ItemIndex:
    """Choose the seeds of a block of items by the word counts of all training texts.

    A run of words is a seed if, by the frequencies of its words, it starts at a given place of a text with a
    chance of at most ``most_chance``.  This holds however often an item was copied.  An item with few such runs
    takes its ``least_seeds`` rarest, and each stretch of an item its rarest.
    """
    powers = Powers()
    hashed = [(name, plain_hashes(text, powers)) for name, text in items]
    hashed = [(name, words) for name, words in hashed if len(words) >= SEED_WORDS]
    vocabulary = np.unique(np.concatenate([words for _, words in hashed] or [np.empty(0, np.uint64)]))
    counts, total = count_words(docs, vocabulary)
    logs = np.log((counts + 1) / (total + 1))
    seeds, owners, positions, surprise = [], [], [], []
    for number, (_, words) in enumerate(hashed):
        each = logs[np.searchsorted(vocabulary, words)]
        chance = np.convolve(each, np.ones(SEED_WORDS), "valid")
        rarest = [at + int(chance[at:at + SEED_STRETCH].argmin()) for at in range(0, len(chance), SEED_STRETCH)]
        chosen = np.union1d(np.flatnonzero(chance <= max(np.log(most_chance), np.sort(chance)[:least_seeds][-1])), rarest)
        surprise.append(np.minimum(-KNOWN_SHARE * each, MOST_SURPRISE))
        seeds.append(window_hashes(words, SEED_WORDS)[chosen])
        owners.append(np.full(len(chosen), number))
        positions.append(chosen)
    joined = [np.concatenate(x) if x else np.empty(0, kind) for x, kind in
              ((seeds, np.uint64), (owners, np.int64), (positions, np.int64))]
    order = np.argsort(joined[0], kind="stable")
    return ItemIndex([name for name, _ in hashed], [words for _, words in hashed], *(x[order] for x in joined),
                     surprise, total, _flags(joined[0]))


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The test items in blocks of at most ``BLOCK_WORDS`` words, or one item; one partition at a time is read."""
    block, size = [], 0
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct().toLocalIterator():
        n = len(row.text.split())
        if block and size + n > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += n
    if block:
        yield block


def leak_finders(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> list[Column]:
    """For each block of test items a column of the leaks in ``text``; ``docs`` give the word counts."""

    def finder(index: ItemIndex) -> Column:
        def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            powers = Powers()
            for texts in batches:
                yield pd.Series([[dict(zip(("item_id", "score", "first_word", "last_word"), leak)) for leak in
                                  index.leaks(plain_hashes(text, powers), least_score)] for text in texts], dtype=object)

        find.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(releasing(find), LEAKS)("text")

    return [finder(index_items(block, docs)) for block in item_blocks(benchmark)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> DataFrame:
    """One row per training text and test item found in it, with the score and the words it covers.

    ``score`` is the alignment score as a share of the item's words: 1 for an exact copy.  It is less than
    ``least_score`` only for a part of an item that is too long to be in the text by chance.  Missing and empty texts have no leaks.  Items of fewer than three words
    say nothing about a leak and are not searched.  Repeated documents each have their rows.
    """
    out = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, first_word long, last_word long")
    for leaks in leak_finders(docs, benchmark, least_score):
        found = docs.select(F.col("doc_id").cast("long"), leaks.alias("leaks"))
        out = out.unionAll(found.select("doc_id", F.inline("leaks")))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``docs`` without the texts that hold a test item."""
    out = docs
    for leaks in leak_finders(docs, benchmark, least_score):
        out = out.where(F.size(leaks) == 0)
    return out


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Test items of the ``benchmark`` table found in the ``documents`` table."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
