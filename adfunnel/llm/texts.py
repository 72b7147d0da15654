"""Shared text helpers: the word rule, word hashes, bounded labelled samples."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_CACHE_ENTRIES = 400_000
LONGEST_CACHED_WORD = 64
SLICE_CHARS = 8_000_000
BATCH_BYTES = 8 << 20


def small_batches(spark: SparkSession) -> None:
    """Let Python workers get texts in batches of at most ``BATCH_BYTES``, so that two on an executor stay small."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of texts, for work in small batches."""
    small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def release_memory() -> None:
    """Give memory that this process no longer uses back to the system; allocators keep it otherwise."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
        trim(0)


def releasing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on the batches of a task, after which the memory it took goes back to the system.

    A Python worker stays for later tasks.  Without this it would hold the most that any task took, also while the
    executor sorts and joins and needs the memory itself.
    """

    @wraps(work)
    def run(batches):
        yield from work(batches)
        release_memory()

    return run


IS_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
BYTE_VALUES = np.random.default_rng(20).integers(0, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 2 ** 64)


class Powers:
    """Powers of the multiplier and of its inverse modulo 2**64, as many as the longest text so far needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up), 1 << 14)
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)), dtype=np.uint64)
                                  for base in (MULTIPLIER, INVERSE))
        return self.up, self.down


def word_hashes(text: str | None, powers: Powers, trimmed: np.ndarray | None = None) -> np.ndarray:
    """One unsigned 64-bit hash per word of a text, the same on every machine.

    Words are runs of bytes other than the space and \\x09-\\x0D, with A-Z lowered.  All words are hashed at once:
    a word's hash is a difference of running sums over the text, shifted back to the start.  Bytes flagged in
    ``trimmed`` do not count at both ends of a word.
    """
    raw = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8) if text else np.empty(0, np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64)
    space = IS_SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    edges = np.concatenate([[0] if not space[0] else [], edges, [len(raw)] if not space[-1] else []]).astype(np.int64)
    starts, ends = edges[::2], edges[1::2]
    if trimmed is not None:
        marked = np.flatnonzero(trimmed[raw[starts]] | trimmed[raw[ends - 1]])
        inner = np.append(np.flatnonzero(~(space | trimmed[raw])), len(raw)) if len(marked) else marked
        first, last = np.searchsorted(inner, starts[marked]), np.searchsorted(inner[:-1], ends[marked])
        for cuts, found in ((ends, inner[last - 1] + 1), (starts, inner[first])):
            cuts[marked] = np.where(last > first, found, starts[marked])
    up, down = powers.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[raw] * up[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class WordCache(dict):
    """``word -> value`` computed on first use, with a bounded number of remembered words."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, word):
        value = self.compute(word)
        if len(word) <= LONGEST_CACHED_WORD and len(self) < WORD_CACHE_ENTRIES:  # frequent words come early and stay
            self[word] = value
        return value


def distinct_words(texts: list[str], split: Callable[[pa.Array], pa.Array],
                   slice_chars: int = SLICE_CHARS) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """For slices of the texts: their distinct words, each word's place among these, and where each text begins and ends.

    ``split`` turns an array of texts into one of lists of words; empty words are left out.  What a caller works out
    per word is then worked out once per slice.  A slice ends once it has ``slice_chars`` characters.
    """
    first, size = 0, 0
    for at, text in enumerate(texts, 1):
        size += len(text)
        if size >= slice_chars or at == len(texts):
            lists = split(pa.array(texts[first:at], pa.large_string()))
            coded = lists.flatten().dictionary_encode()
            words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            if "" in words:
                filled = codes != words.index("")
                codes, offsets = codes[filled], np.append(0, np.cumsum(filled))[offsets]
            yield words, codes, offsets
            first, size = at, 0


def slices(texts: list[str], most_chars: int, most_texts: int) -> Iterator[slice]:
    """Consecutive slices of the texts that end once they have so many characters or texts."""
    first, size = 0, 0
    for at, text in enumerate(texts, 1):
        size += len(text)
        if size >= most_chars or at - first == most_texts or at == len(texts):
            yield slice(first, at)
            first, size = at, 0


class Tally:
    """Counts by 64-bit key in bounded memory: ``add`` merges, and hands out what it has once there are many keys."""

    def __init__(self, most_keys: int = 1_000_000):
        self.most_keys, self.waiting = most_keys, 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        self.parts.append(np.unique(keys, return_counts=True))
        self.waiting += len(self.parts[-1][0])
        if self.waiting > self.most_keys:
            keys, counts = self._merged()
            if len(keys) > self.most_keys // 2:
                yield keys, counts
            else:
                self.parts, self.waiting = [(keys, counts)], len(keys)

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.parts:
            yield self._merged()

    def _merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(x) for x in zip(*self.parts))
        self.parts, self.waiting = [], 0
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
        return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


class KeyTable:
    """Numbers by distinct 64-bit key.  A lookup takes a few steps however many keys there are.

    A key stands at the slot its hash names or, where others were there first, at the next free one.
    """

    FREE = -1  # marks a free slot; as a key it is left out, so it is never found

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        kept = keys != self.FREE
        keys, values = keys[kept], values[kept]
        bits = max(4, (2 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys, self.values = np.full(1 << bits, self.FREE, np.int64), np.zeros(1 << bits, values.dtype)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == self.FREE
            self.keys[slots[free]] = keys[free]  # of several for one slot, the last stays
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], self._next(slots[~placed])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(MULTIPLIER)) >> self.shift).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self.keys) - 1)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each key, 0 for unknown ones, and which keys are known."""
        slots = self._slots(keys)
        there = self.keys[slots]
        waiting = np.flatnonzero((there != keys) & (there != self.FREE))
        while len(waiting):
            slots[waiting] = self._next(slots[waiting])
            there = self.keys[slots[waiting]]
            waiting = waiting[(there != keys[waiting]) & (there != self.FREE)]
        known = (self.keys[slots] == keys) & (keys != self.FREE)
        return self.values[slots] * known, known


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for hashes a plain sort is several times faster than ``numpy.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def mix(values: np.ndarray) -> np.ndarray:
    """Finalizer that spreads every input bit over the 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words; shorter input gives none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    return mix(out)


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a key: CRC-32 of its decimal text; a missing key is fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, learn_from: Column, per_class: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``per_class`` labelled documents of each class, for fitting a classifier.

    ``learn_from`` is the condition on ``doc_id`` that keeps held-out rows away.  The choice follows a hash of
    the id, so it is the same in every run.  Rows without id or label are left out; an id with several labels
    takes the smallest.  The chosen ids are at most two times ``per_class`` rows, which bounds the broadcast.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(target).isNotNull() & learn_from)
             .groupBy("doc_id").agg(F.min(target).cast("int").alias("label")))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = (known.where("label = 0").orderBy(*order).limit(per_class)
              .unionAll(known.where("label = 1").orderBy(*order).limit(per_class)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def least_hashed(rows: DataFrame, column: str, most: int) -> DataFrame:
    """At most ``most`` distinct texts of ``column``, those with the least hashes, so the same ones in every run.

    Only hashes are ranked; of the texts, no task sends more than the chosen ones.
    """
    hashed = rows.select(column, F.xxhash64(column).alias("h"))
    last = hashed.select("h").distinct().orderBy("h").limit(most).agg(F.max("h")).first()[0]
    return hashed.where(F.col("h") <= F.lit(last)).groupBy("h").agg(F.first(column).alias(column)).select(column)
