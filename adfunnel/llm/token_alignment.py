"""Two tokenizers side by side: which tokens of one cover which tokens of the other, and how often in the corpus.

Both tokenizers cut a text before every space that follows something else than white space, so each distinct piece
between such cuts is aligned once per Python worker.  Character offsets of the byte-level tokenizer and byte spans of the
sentence-piece tokenizer give the ends of most tokens; tokens that end inside a character, and single-byte tokens, get
theirs from their decoded bytes.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adfunnel.llm.texts import LONGEST_CACHED_WORD, distinct_words, read_table
from adfunnel.llm.token_counts import CUT, spaced_pieces
from adfunnel.session import run_dir

SPACE = "▁"
SLICE_CHARS = 2_000_000
CACHED_PIECES = 300_000
JOINED_PIECES = 200
COUNTED_PAIRS = 2_000_000
COMMON_PAIRS = 2_000_000


class Piece(NamedTuple):
    """A piece's tokens in both vocabularies: how many, their groups as text, and every overlapping pair of ids."""
    n_a: int
    n_b: int
    n_groups: int
    groups: str
    pairs: bytes


EMPTY = Piece(0, 0, 0, "", b"")


class PieceAligner:
    """Aligns the tokens of pieces.  A piece starts with a space; ``None`` stands for one whose bytes a tokenizer changes."""

    def __init__(self, byte_level: str, sentence_piece: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # every task already has a core of its own
        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=sentence_piece)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.a.no_truncation()
        self.a.no_padding()
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("the sentence-piece tokenizer joins words")
        self.single = np.array([self.b.is_byte(i) for i in range(len(names))])
        self.b_bytes = [bytes([int(name[1:-1], 16)]) if single else name.replace(SPACE, " ").encode()
                        for name, single in zip(names, self.single)]
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        self.a_sizes = np.zeros(self.a.get_vocab_size(), np.int64)
        for name, token in self.a.get_vocab().items():
            self.a_sizes[token] = len(name)  # byte-level names have one character per byte
        self.lone_space = self.b.encode("a ")[-1]  # a text of its own begins with a space that is not written
        self.known: dict[str, Piece | None] = {}

    def __call__(self, pieces: list[str]) -> list[Piece | None]:
        new = [piece for piece in pieces if piece not in self.known]
        fresh, group = {"": EMPTY}, []
        for piece in filter(None, new):
            if piece[-1].isspace() or len(piece) > LONGEST_CACHED_WORD:  # white space at the end would run into the next piece
                fresh[piece] = self.align([piece])[0]
                continue
            group.append(piece)
            if len(group) == JOINED_PIECES:
                fresh.update(zip(group, self.align(group)))
                group = []
        if group:
            fresh.update(zip(group, self.align(group)))
        out = [self.known[piece] if piece in self.known else fresh[piece] for piece in pieces]
        if len(self.known) < CACHED_PIECES:  # frequent pieces come early and stay
            self.known.update((piece, found) for piece, found in fresh.items() if len(piece) <= LONGEST_CACHED_WORD)
        return out

    def align(self, pieces: list[str]) -> list[Piece | None]:
        """The tokens of pieces that follow each other in one text."""
        text = "".join(pieces)
        raw = text.encode()
        found_a = self.a.encode(text, add_special_tokens=False)
        found_b = [(piece.id, piece.end) for piece in self.b.encode(text[1:], return_type="proto").pieces] or [(self.lone_space, 0)]
        a, b = np.array(found_a.ids, np.int64), np.array([token for token, _ in found_b], np.int64)
        a_real, b_real = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        if a_real[-1] != len(raw) or b"".join([self.b_bytes[token] for token, _ in found_b]) != raw:
            return [None] if len(pieces) == 1 else [self.align([piece])[0] for piece in pieces]

        offsets = np.array(found_a.offsets, np.int64)
        a_ends = byte_places(text)[offsets[:, 1]]
        inside = np.append(offsets[1:, 0] < offsets[:-1, 1], False)  # the next token starts in the same character
        a_ends = np.where(inside, a_real, a_ends)
        b_ends = np.where(self.single[b], b_real, np.array([end for _, end in found_b], np.int64) + 1)
        return self._cut(pieces, a, b, a_ends, b_ends)

    def _cut(self, pieces: list[str], a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> list[Piece]:
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        a_upto, b_upto = (np.searchsorted(group, np.arange(len(common)), "right") for group in (a_group, b_group))
        # Tokens in the order they are written: a group's A ids, then its B ids.
        ids, signs = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), "U1")
        a_place, b_place = np.arange(len(a)) + np.append(0, b_upto)[a_group], np.arange(len(b)) + a_upto[b_group]
        ids[a_place], ids[b_place] = a, b
        signs[a_place] = np.where(np.append(a_group[1:] != a_group[:-1], True), "|", ",")
        signs[b_place] = np.where(np.append(b_group[1:] != b_group[:-1], True), ";", ",")
        written = [f"{token}{sign}" for token, sign in zip(ids.tolist(), signs.tolist())]
        # An A token overlaps the B tokens from the first that ends after its start to the last that starts before its end.
        first = np.searchsorted(b_ends, np.append(0, a_ends[:-1]), "right")
        n = np.searchsorted(np.append(0, b_ends[:-1]), a_ends, "left") - first
        ends = np.cumsum(n)
        partners = np.arange(ends[-1]) + np.repeat(first - ends + n, n)
        pairs = (np.repeat(a, n) * len(self.b_sizes) + b[partners]).astype("<u8").tobytes()

        stops = np.searchsorted(common, np.cumsum([len(piece.encode()) for piece in pieces])) + 1
        out, last = [], (0, 0, 0, 0)
        for stop in stops.tolist():
            now = (stop, int(a_upto[stop - 1]), int(b_upto[stop - 1]), int(ends[a_upto[stop - 1] - 1]))
            out.append(Piece(now[1] - last[1], now[2] - last[2], now[0] - last[0], "".join(written[last[1] + last[2]:now[1] + now[2]]),
                             pairs[8 * last[3]:8 * now[3]]))
            last = now
        return out


def byte_places(text: str) -> np.ndarray:
    """Where each character of a text starts in its UTF-8 bytes, and where the last one ends."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.append(0, np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)))


@lru_cache(maxsize=1)
def worker_aligner(byte_level: str, sentence_piece: bytes) -> PieceAligner:
    """The aligner of this Python process; tasks that run in it one after another share its cache."""
    return PieceAligner(byte_level, sentence_piece)


def _one_piece(texts: pa.Array) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(range(len(texts) + 1), pa.int64()), texts)


def _aligned(rows: np.ndarray, texts: list[str], split, align: PieceAligner) -> Iterator[pd.DataFrame]:
    """Counts, digest, and distinct pairs with their numbers for each text."""
    done = 0
    for words, codes, bounds in distinct_words(texts, split, SLICE_CHARS):
        n = len(bounds) - 1
        found = align(words)
        bad = np.array([piece is None for piece in found], bool)
        found = [piece or EMPTY for piece in found]
        spoilt = np.diff(np.append(0, np.cumsum(bad[codes]))[bounds]) > 0
        sizes = np.array([[p.n_a, p.n_b, p.n_groups, len(p.pairs) // 8] for p in found], np.int64).reshape(-1, 4)
        sums = np.diff(np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(sizes[codes], 0)])[bounds], axis=0)
        sums[spoilt] = 0

        links = sizes[:, 3]
        per_word = links[codes]
        ends = np.cumsum(per_word)
        places = np.repeat((np.cumsum(links) - links)[codes] - ends + per_word, per_word) + np.arange(ends[-1] if len(ends) else 0)
        pairs = np.frombuffer(b"".join([p.pairs for p in found]), "<u8")[places]
        cuts = np.append(0, ends)[bounds]
        out = []
        for i in range(n):
            if spoilt[i] or not sums[i, 0]:
                out.append(("", b"", b""))
                continue
            text = "".join([found[code].groups for code in codes[bounds[i]:bounds[i + 1]].tolist()])[:-1]
            own = np.sort(pairs[cuts[i]:cuts[i + 1]])
            starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            out.append((hashlib.sha256(text.encode()).hexdigest(), own[starts].tobytes(),
                        np.diff(np.append(starts, len(own))).astype("<u4").tobytes()))
        frame = pd.DataFrame(out, columns=["groups_sha256", "pairs", "times"])
        frame[["n_a", "n_b", "n_groups", "n_links"]] = sums
        frame["row"] = rows[done:done + n]
        done += n
        yield frame


def _pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many rows hold each pair; pairs are added up within the task as far as memory is bounded."""
    held, size = [], 0

    def merged() -> pd.DataFrame:
        pairs, counts = np.concatenate([x for x, _ in held]), np.concatenate([n for _, n in held])
        order = np.argsort(pairs, kind="stable")
        pairs, counts = pairs[order], counts[order]
        starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        return pd.DataFrame({"pair": pairs[starts].astype(np.int64), "n": np.add.reduceat(counts, starts)})

    for batch in batches:
        pairs, counts = np.unique(np.frombuffer(b"".join(batch["pairs"]), "<u8"), return_counts=True)
        if not len(pairs):
            continue
        held.append((pairs, counts))
        size += len(pairs)
        if size > 2 * COUNTED_PAIRS:
            frame = merged()
            if len(frame) > COUNTED_PAIRS:
                yield frame
                held, size = [], 0
            else:
                held, size = [(frame["pair"].to_numpy(np.uint64), frame["n"].to_numpy())], len(frame)
    if held:
        yield merged()


def align_tokens(docs: DataFrame, byte_level_file: str, sentence_piece_file: str, folder: str,
                 common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """One row per row of ``docs``: its tokens in both vocabularies, their groups, and how common its pairs of ids are.

    Texts are read with a space before them.  A group ends where tokens of both kinds end.  A link is a pair of tokens
    with bytes in common; the count of its ids is the number of rows that hold them linked.  ``n_best`` are the links
    whose count is the highest of their first id, ``count_sum`` adds the counts of all links.  A text that is missing,
    empty, or not given back byte for byte by a tokenizer has no tokens: zeros and an empty digest.

    At most ``common_pairs`` counts are broadcast; rarer pairs are joined to the texts that hold them.  ``folder`` must
    not exist yet; intermediate tables are written there.
    """
    spark = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as file:
        byte_level = file.read()
    with open(sentence_piece_file, "rb") as file:
        sentence_piece = file.read()
    n_second = SentencePieceProcessor(model_proto=sentence_piece).vocab_size()

    def align_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        align = worker_aligner(byte_level, sentence_piece)
        for batch in batches:
            texts = batch["text"].map(lambda text: " " + text if text and SPACE not in text else "")
            whole = texts.str.contains(CUT, regex=False).to_numpy(bool)
            for chosen, split in ((~whole, spaced_pieces), (whole, _one_piece)):
                for frame in _aligned(batch["row"].to_numpy()[chosen], texts[chosen].tolist(), split, align):
                    yield frame.merge(batch[["row", "doc_id"]], on="row")

    schema = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "pairs binary, times binary")
    (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
     .mapInPandas(align_partition, schema).write.option("compression", "zstd").parquet(f"{folder}/aligned"))
    aligned = spark.read.parquet(f"{folder}/aligned")
    (aligned.select("pairs").mapInPandas(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
     .withColumn("level", F.floor(F.log2("n") * 16)).write.parquet(f"{folder}/counts"))
    counts = spark.read.parquet(f"{folder}/counts")

    # Both tables are bounded: one row per level, one per id of the first vocabulary.
    levels = sorted(((row["level"], row["count"]) for row in counts.groupBy("level").count().collect()), reverse=True)
    total, lowest = 0, None
    for level, size in levels:
        total += size
        if total > common_pairs:
            break
        lowest = level
    highest = counts.groupBy((F.col("pair") / n_second).cast("long").alias("first")).agg(F.max("n").alias("highest"))
    best = highest.toPandas().set_index("first")["highest"]
    top = np.zeros(int(best.index.max()) + 1 if len(best) else 1, np.int64)
    top[best.index.to_numpy(np.int64)] = best.to_numpy()
    common = counts.where(F.col("level") >= lowest if lowest is not None else F.lit(False)).select("pair", "n").toPandas().sort_values("pair")
    table = spark.sparkContext.broadcast((common["pair"].to_numpy(np.uint64), common["n"].to_numpy(np.int64), top))

    def looked_up(batch: pd.DataFrame) -> tuple[np.ndarray, ...]:
        """Row numbers in the batch, pairs, how often, counts (0 for a rare pair)."""
        known, n, _ = table.value
        lengths = batch["pairs"].str.len().to_numpy(np.int64) // 8
        pairs = np.frombuffer(b"".join(batch["pairs"]), "<u8")
        times = np.frombuffer(b"".join(batch["times"]), "<u4").astype(np.int64)
        at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
        found = np.where(known[at] == pairs, n[at], 0) if len(known) else np.zeros(len(pairs), np.int64)
        return np.repeat(np.arange(len(batch)), lengths), pairs, times, found

    def sum_common(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, pairs, times, found = looked_up(batch)
            is_best = (found > 0) & (found == table.value[2][(pairs // np.uint64(n_second)).astype(np.int64)])
            batch["n_best"] = _sums(rows, times * is_best, len(batch))
            batch["count_sum"] = _sums(rows, times * found, len(batch))
            yield batch.drop(columns=["pairs", "times"])

    def rare_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, pairs, times, found = looked_up(batch)
            rare = found == 0
            yield pd.DataFrame({"row": batch["row"].to_numpy()[rows[rare]], "pair": pairs[rare].astype(np.int64), "times": times[rare]})

    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    out = aligned.mapInPandas(sum_common, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                          "groups_sha256 string, n_best long, count_sum long")
    if sum(size for _, size in levels) == len(common):
        return out.select(columns)
    # A rare pair is in few rows, so no key of this join is hot.
    rest = counts.where(F.col("level") < lowest if lowest is not None else F.lit(True)).select("pair", "n")
    first = (F.col("pair") / n_second).cast("long")
    added = (aligned.select("row", "pairs", "times").mapInPandas(rare_links, "row long, pair long, times long")
             .join(rest, "pair").withColumn("first", first).join(F.broadcast(highest), "first")
             .groupBy("row").agg(F.sum(F.when(F.col("n") == F.col("highest"), F.col("times")).otherwise(0)).alias("more_best"),
                                 F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    return (out.join(added, "row", "left")
            .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).select(columns))


def _sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``values`` per row number; ``rows`` is ascending."""
    return np.diff(np.append(0, np.cumsum(values))[np.searchsorted(rows, np.arange(n + 1))])


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of ``byte_bpe_50k.json`` beside those of ``piece_bpe_32k.model`` for every document of the ``documents`` table.

    ``tokenizers`` is the folder of the tokenizer files, by default the one that ``TOKENIZER_DIR`` names.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"),
                        os.path.join(files, "piece_bpe_32k.model"), run_dir(spark, "aligned-tokens"))
