"""Token counts of whole texts, as a byte-level BPE tokenizer gives them.

A text's count is the sum over its pieces, which the tokenizer never joins.  Every task looks pieces up in two tiers: a
broadcast table of frequent pieces with their lengths, then a cache that its Python worker keeps between tasks.  Only
pieces in neither go through the tokenizer, and no piece is ever shuffled.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adfunnel.llm.texts import LONGEST_CACHED_WORD, distinct_words, read_table

TOKEN_LIMIT = 1024
FREQUENT_PIECES = 65_536
PROBED_TEXTS = 4000
PROBED_LENGTH = 20_000
CACHED_PIECES = 600_000
JOINED_PIECES = 200
CUT = "\uffff"  # stands between pieces; texts that hold it are encoded whole
SPACES = r"\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
BEFORE_SPACE = f"([^{SPACES}]) "
BEFORE_SIGN = r"([0-9A-Za-zÀ-ÖØ-öø-ÿ])([!-/:-@\[-`{-~])"


def spaced_pieces(texts: pa.Array) -> pa.Array:
    """Each text cut before every space that follows something else than white space."""
    return pc.split_pattern(pc.replace_substring_regex(texts, BEFORE_SPACE, rf"\1{CUT} "), CUT)


def byte_level_pieces(texts: pa.Array) -> pa.Array:
    """Each text cut where byte-level BPE always cuts: before such spaces, and between a letter or digit and a sign."""
    return spaced_pieces(pc.replace_substring_regex(texts, BEFORE_SIGN, rf"\1{CUT}\2"))


class TokenCounter:
    """Counts tokens with a bounded cache of pieces; special strings inside texts count as their special token."""

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # every task already has a core of its own
        parts = json.loads(tokenizer)
        cuts = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or cuts.get("type") != "ByteLevel" or not cuts.get("use_regex") or cuts.get("add_prefix_space"):
            raise ValueError("the tokenizer is not plain byte-level BPE")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.lengths: dict[str, int] = {}

    def count(self, texts: list[str], frequent: pa.Array, frequent_lengths: np.ndarray) -> np.ndarray:
        """Tokens of each text; ``frequent`` are pieces whose lengths are known already."""
        whole = np.array([CUT in text or any(name in text for name in self.added) for text in texts], bool)
        totals, at = np.zeros(len(texts), np.int64), 0
        for words, codes, bounds in distinct_words(["" if odd else text for text, odd in zip(texts, whole)], byte_level_pieces):
            found = pc.fill_null(pc.index_in(pa.array(words, pa.string()), value_set=frequent), -1).to_numpy()
            lengths = np.append(frequent_lengths, 0)[found]
            misses = np.flatnonzero(found < 0)
            lengths[misses] = self._cached([words[i] for i in misses])
            totals[at:at + len(bounds) - 1] = np.diff(np.append(0, np.cumsum(lengths[codes]))[bounds])
            at += len(bounds) - 1
        for i in np.flatnonzero(whole):
            totals[i] = len(self.tokenizer.encode(texts[i], add_special_tokens=False).ids)
        return totals

    def _cached(self, pieces: list[str]) -> list[int]:
        known = self.lengths
        new = [piece for piece in pieces if piece not in known]
        fresh = dict(zip(new, self.encode_lengths(new)))
        out = [known[piece] if piece in known else fresh[piece] for piece in pieces]
        if len(known) < CACHED_PIECES:  # frequent pieces come early and stay
            known.update((piece, n) for piece, n in fresh.items() if len(piece) <= LONGEST_CACHED_WORD)
        return out

    def encode_lengths(self, pieces: list[str]) -> Iterator[int]:
        """The length of each piece.  Many pieces go through the tokenizer as one text, told apart by a special token."""
        if not self.added:
            yield from (len(x.ids) for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False))
            return
        name, mark = next(iter(self.added.items()))
        groups = [pieces[at:at + JOINED_PIECES] for at in range(0, len(pieces), JOINED_PIECES)]
        for at in range(0, len(groups), 50):
            joined = [name.join(group) + name for group in groups[at:at + 50]]
            for encoded in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False):
                yield from (np.diff(np.flatnonzero(np.asarray(encoded.ids) == mark), prepend=-1) - 1).tolist()


@lru_cache(maxsize=1)
def worker_counter(tokenizer: str) -> TokenCounter:
    """The counter of this Python process; tasks that run in it one after another share its cache."""
    return TokenCounter(tokenizer)


def frequent_pieces(docs: DataFrame, tokenizer: str, texts: int = PROBED_TEXTS, pieces: int = FREQUENT_PIECES) -> tuple[pa.Array, np.ndarray]:
    """At most ``pieces`` frequent pieces and their lengths in tokens.

    They come from the first ``texts`` texts of moderate length that Spark reads, so no pass over the corpus is spent on
    them.  The choice decides only how many lookups end in the first tier, never a count.
    """
    probe = docs.select("text").where(F.length("text") <= PROBED_LENGTH).take(texts)
    counter, counts = TokenCounter(tokenizer), Counter()
    for words, codes, _ in distinct_words([row.text for row in probe], byte_level_pieces):
        counts.update(dict(zip(words, np.bincount(codes, minlength=len(words)).tolist())))
    found = [piece for piece, _ in counts.most_common(pieces)
             if len(piece) <= LONGEST_CACHED_WORD and not any(name in piece for name in counter.added)]
    return pa.array(found, pa.string()), np.fromiter(counter.encode_lengths(found), np.int64, len(found))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Every row of ``docs`` by ``doc_id``, with its text's UTF-8 bytes, its tokens, and whether these exceed ``limit``.

    A missing or empty text has no tokens.  Repeated rows and missing ids are counted like any other.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    table = docs.sparkSession.sparkContext.broadcast(frequent_pieces(docs, tokenizer))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = worker_counter(tokenizer)
        for texts in batches:
            yield pd.Series(counter.count(texts.tolist(), *table.value))

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document of the ``documents`` table, as ``byte_bpe_50k.json`` gives them.

    ``tokenizers`` is the folder of the tokenizer files, by default the one that ``TOKENIZER_DIR`` names.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), file)
