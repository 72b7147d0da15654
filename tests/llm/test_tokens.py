"""Token counts and token alignment against the tokenizers themselves, on small made-up texts."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adfunnel.llm import token_alignment, token_counts
from adfunnel.session import run_dir

BITS = [*"ab1'stldé中 \n\t,.!?()", " ", " ", "  ", " ", "\u0085", "\x00", "￿", "\U00010348", "<|endoftext|>", "<s>", "'ll",
        " the", " The", "▁"]
ODD_ROWS = [(900, None), (901, ""), (902, " \n "), (None, "no id"), (903, "twice over"), (903, "twice over"), (904, "the end " * 3000),
            (905, "x" * 20_000)]


def made_up_texts(n: int) -> list[tuple[int, str]]:
    chance = random.Random(4)
    return [(i, "".join(chance.choice(BITS) for _ in range(chance.randint(0, 30)))) for i in range(n)]


@pytest.fixture(scope="module")
def files():
    return os.environ["TOKENIZER_DIR"]


def test_token_counts_equal_the_tokenizer(spark, files):
    rows = made_up_texts(3000) + ODD_ROWS
    file = os.path.join(files, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    want = sorted(((key or -1, len((text or "").encode()), len(tokenizer.encode(text or "", add_special_tokens=False).ids))
                   for key, text in rows))
    docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, n_tokens int")
    got = token_counts.count_tokens(docs, file).collect()
    assert sorted((row.doc_id or -1, row.n_bytes, row.n_tokens) for row in got) == want
    assert all(row.over_limit == (row.n_tokens > 1024) for row in got)
    assert token_counts.count_tokens(docs.limit(0), file).collect() == []


def brute_alignment(rows, byte_file, piece_file):
    """Every token's bytes laid out and compared pair by pair."""
    a, b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # byte-level names: these bytes as they are, the others from 256 on
    chars = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}
    found, holders = [], Counter()
    for key, text in rows:
        whole = (" " + text).encode() if text else b""
        a_ids, b_ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        a_raw = [bytes(chars[c] for c in a.id_to_token(i)) for i in a_ids]
        names = [b.id_to_piece(i) for i in b_ids]
        b_raw = [bytes([int(x[3:5], 16)]) if b.is_byte(i) else x.replace("▁", " ").encode() for i, x in zip(b_ids, names)]
        if not text or b"".join(a_raw) != whole or b"".join(b_raw) != whole:
            found.append((key, [], [], [], ""))
            continue
        spans = []
        for raw in (a_raw, b_raw):
            ends = [0]
            for x in raw:
                ends.append(ends[-1] + len(x))
            spans.append(ends)
        links = [(x, y) for i, x in enumerate(a_ids) for j, y in enumerate(b_ids)
                 if max(spans[0][i], spans[1][j]) < min(spans[0][i + 1], spans[1][j + 1])]
        cuts = sorted(set(spans[0]) & set(spans[1]))
        groups = ["|".join(",".join(str(token) for token, end in zip(ids, ends[1:]) if low < end <= high)
                           for ids, ends in zip((a_ids, b_ids), spans)) for low, high in zip(cuts, cuts[1:])]
        found.append((key, a_ids, b_ids, links, ";".join(groups)))
        holders.update(set(links))
    best = {}
    for (x, _), n in holders.items():
        best[x] = max(best.get(x, 0), n)
    return sorted((key or -1, len(a_ids), len(b_ids), groups.count("|"), len(links), sum(holders[p] == best[p[0]] for p in links),
                   sum(holders[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                  for key, a_ids, b_ids, links, groups in found)


@pytest.mark.parametrize("common_pairs", [token_alignment.COMMON_PAIRS, 50, 0])
def test_alignment_equals_brute_force(spark, files, common_pairs):
    rows = made_up_texts(1500) + ODD_ROWS[:-2] + [(904, "the end " * 100), (905, "x" * 300)]
    byte_file, piece_file = os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model")
    docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, row int").repartition(3)
    got = token_alignment.align_tokens(docs, byte_file, piece_file, run_dir(spark, "t"), common_pairs).collect()
    assert sorted((row.doc_id or -1, *row[1:]) for row in got) == brute_alignment(rows, byte_file, piece_file)
    assert token_alignment.align_tokens(docs.limit(0), byte_file, piece_file, run_dir(spark, "t")).collect() == []
