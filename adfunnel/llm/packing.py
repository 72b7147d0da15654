"""Packing token sequences for training.

Documents are tokenized, cut at the sequence length, and their remainders packed by a vector heuristic: a sequence
takes the piece whose demands in tokens, segments and loss-bearing tokens point most nearly along what is still
free.  Each task packs its own documents, so nothing is shuffled, and a lost task gives the same rows again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adfunnel.llm.texts import LONGEST_CACHED_WORD, distinct_words, read_table, release_memory, releasing

SEQUENCE_TOKENS = 2048
MAX_SEGMENTS = 256
END_ID = 1
BUFFER_TOKENS = 4_000_000
CACHED_WORDS = 500_000
SLICE_CHARS = 1_000_000  # encoded at a time; a token takes some 30 bytes meanwhile
MARK = "\0"
CLOSING = r"""([0-9A-Za-zÀ-ÖØ-öø-ÿ])([!"#$%&()*,./:;?]+) """  # punctuation between a letter or digit and a space


def pack_vectors(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Bins of row numbers of ``demands`` such that each bin's sums stay within ``capacity`` in every column.

    The dot-product heuristic: an open bin takes the fitting row with the greatest product of its demands and the
    bin's free room, each as a share of the capacity.  Equal rows are handled as one kind with a count, so a step
    looks at kinds, not rows.  Rows that alone exceed the capacity are an error.
    """
    if not len(demands):
        return []
    if (demands > capacity).any():
        raise ValueError("a row exceeds the capacity of an empty bin")
    kinds, inverse = np.unique(demands, axis=0, return_inverse=True)
    waiting = [[] for _ in kinds]
    for row in range(len(demands) - 1, -1, -1):
        waiting[inverse[row]].append(row)
    shares, left = kinds / capacity, np.array([len(rows) for rows in waiting])
    bins, remaining = [], len(demands)
    while remaining:
        free, members = np.array(capacity, float), []
        while remaining:
            worth = np.where((left > 0) & (kinds <= free).all(1), shares @ (free / capacity), -1.0)
            best = int(worth.argmax())
            if worth[best] < 0:
                break
            members.append(waiting[best].pop())
            left[best] -= 1
            remaining -= 1
            free -= kinds[best]
        bins.append(members)
    return bins


class WordEncoder:
    """Token ids of whole texts through a bounded cache of words.

    For tokenizers that drop white space and never join a letter or digit with the punctuation after it, so a text's
    ids are those of its words and of the punctuation that closes them.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # every task already has a core of its own
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.ids: dict[str, bytes] = {}
        mark, word, stop, both = self._one_by_one([MARK, "word", "...", "word...\n"])
        if len(mark) != 4 or word + stop != both:
            raise ValueError("the tokenizer joins words with white space or punctuation")
        self.mark = np.frombuffer(mark, "<u4")[0]

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        for words, codes, bounds in distinct_words(texts, self._split, SLICE_CHARS):
            known = self._known(words)
            lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
            ends = np.append(0, np.cumsum(lengths[codes]))
            places = np.repeat((np.cumsum(lengths) - lengths)[codes] - ends[:-1], lengths[codes]) + np.arange(ends[-1])
            ids = np.frombuffer(b"".join(known), "<u4")[places]
            yield from (ids[a:b] for a, b in zip(ends[bounds], ends[bounds[1:]]))

    @staticmethod
    def _split(texts: pa.Array) -> pa.Array:
        spaced = pc.replace_substring_regex(texts, r"[\t\n]", " ")
        return pc.split_pattern(pc.replace_substring_regex(spaced, CLOSING, r"\1 \2 "), " ")

    def _known(self, words: list[str]) -> list[bytes]:
        known = self.ids
        if new := [word for word in words if word not in known]:
            known.update(zip(new, self._encode(new)))
        out = list(map(known.__getitem__, words))
        full = len(known) > CACHED_WORDS  # frequent words come early and stay
        for word in new:
            if full or len(word) > LONGEST_CACHED_WORD:
                del known[word]
        return out

    def _encode(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word.  Many words go through the tokenizer as one text, told apart by a mark."""
        groups = [words[at:at + 200] for at in range(0, len(words), 200)]
        for at in range(0, len(groups), 100):
            part = groups[at:at + 100]
            joined = self.tokenizer.encode_batch_fast([f" {MARK} ".join(group) for group in part], add_special_tokens=False)
            for group, encoded in zip(part, joined):
                ids = np.asarray(encoded.ids, "<u4")
                cuts = np.flatnonzero(ids == self.mark)
                if len(cuts) != len(group) - 1:  # a word holds the mark itself
                    yield from self._one_by_one(group)
                    continue
                raw = ids.tobytes()
                yield from (raw[a:b] for a, b in zip([0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), len(raw)]))

    def _one_by_one(self, words: list[str]) -> list[bytes]:
        return [np.asarray(encoded.ids, "<u4").tobytes()
                for encoded in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def _place(lengths: np.ndarray, prompts: np.ndarray, capacity: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Sequences of ``(document, start, length)`` that hold every token of the documents once.

    The first ``prompts`` tokens of a document bear no loss.  Whole sequences are cut off first.  The remainders are
    packed; then the emptiest sequences are dissolved to fill the gaps of the others.  What is left over at the end
    goes into sequences of a power of two.
    """
    size, _, most_loss = map(int, capacity)
    free = prompts.tolist()

    def loss(document: int, start: int, n: int) -> int:
        return max(0, start + n - max(start, free[document]))

    out, rest = [], []
    for document, length in enumerate(lengths.tolist()):
        start = 0
        while start < length:
            n = min(size, length - start, max(0, free[document] - start) + most_loss)
            if n == size:
                out.append([(document, start, n)])
            else:
                rest.append((document, start, n))
            start += n
    demands = np.array([(n, 1, loss(document, start, n)) for document, start, n in rest]).reshape(-1, 3)
    packed = [[rest[m] for m in members] for members in pack_vectors(demands, capacity)]
    packed.sort(key=lambda pieces: -sum(n for _, _, n in pieces))
    first, filler = 0, []
    while first < len(packed):
        pieces = packed[first]
        gap, loss_gap = size - sum(n for _, _, n in pieces), most_loss - sum(loss(*piece) for piece in pieces)
        while gap and len(pieces) < capacity[1] and (filler or len(packed) > first + 1):
            if not filler:
                filler = packed.pop()
            document, start, n = filler.pop()
            part = min(gap, n, max(0, free[document] - start) + loss_gap)
            if part < n:
                filler.append((document, start + part, n - part))
            if not part:
                break
            pieces.append((document, start, part))
            gap -= part
            loss_gap -= loss(document, start, part)
        first += 1
    if filler:
        packed.append(filler)
    for pieces in packed:
        total = sum(n for _, _, n in pieces)
        while pieces:
            room = size if total >= size else 1 << (total.bit_length() - 1)
            total -= room
            own = []
            while room:
                document, start, n = pieces.pop(0)
                own.append((document, start, min(room, n)))
                if n > room:
                    pieces.insert(0, (document, start + room, n - room))
                room -= own[-1][2]
            out.append(own)
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   max_segments: int = MAX_SEGMENTS, max_loss_tokens: int | None = None, prompt: str | None = None) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its training sequence.

    A document is its token ids and the id 1 at its end; a missing text is empty and has that id alone.  Every
    token lies in exactly one piece.  Sequences hold at most ``sequence_tokens`` tokens, ``max_segments`` pieces
    and ``max_loss_tokens`` loss-bearing tokens.  All tokens of plain documents bear loss.  For instruction data
    ``prompt`` names the column of the text before the answer: its tokens come first in the document and bear none.
    Sequences that are not full hold a power of two of tokens, so none needs padding.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    capacity = np.array([sequence_tokens, max_segments, max_loss_tokens or sequence_tokens])

    def packed(names: list, ids: list[np.ndarray], prompts: list[int], partition: int, first: int) -> tuple[pd.DataFrame, int]:
        lengths = np.array([len(x) for x in ids])
        sequences = _place(lengths, np.array(prompts), capacity)
        rows = []
        for number, pieces in enumerate(sequences, first):
            offset = 0
            for document, start, n in pieces:
                crc = zlib.crc32(ids[document][start:start + n])
                rows.append((names[document], start, n, crc, lengths[document], (partition << 33) + number, offset))
                offset += n
        columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"}), first + len(sequences)

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = WordEncoder(tokenizer), np.array([END_ID], "<u4")
        names, ids, prompts, waiting, number, partition = [], [], [], 0, 0, 0
        for batch in batches:
            release_memory()
            before = encode(batch["prompt"].fillna("").tolist()) if prompt else repeat(end[:0])
            for name, asked, found, partition in zip(batch["doc_id"], before, encode(batch["text"].fillna("").tolist()), batch["partition"]):
                names.append(None if pd.isna(name) else int(name))
                ids.append(np.concatenate([asked, found, end]))
                prompts.append(len(asked))
                waiting += len(ids[-1])
                if waiting >= BUFFER_TOKENS:
                    rows, number = packed(names, ids, prompts, int(partition), number)
                    yield rows
                    names, ids, prompts, waiting = [], [], [], 0
        if names:
            yield packed(names, ids, prompts, int(partition), number)[0]

    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    asked = [F.col(prompt).alias("prompt")] if prompt else []
    return (docs.select(F.col("doc_id").cast("long"), "text", *asked, F.spark_partition_id().alias("partition"))
            .mapInPandas(releasing(pack_partition), schema))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Training sequences of every document of the ``documents`` table.

    ``tokenizers`` is the folder of the tokenizer files, by default the one that ``TOKENIZER_DIR`` names.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), file)
