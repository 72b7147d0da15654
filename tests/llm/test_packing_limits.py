"""Packing of instruction data, where only answers bear loss."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from adfunnel.llm.packing import _place, pack_documents


def test_all_three_limits_hold_and_every_token_lies_in_one_piece():
    random = np.random.default_rng(5)
    lengths = random.integers(1, 300, 400)
    prompts = (lengths * random.random(400)).astype(int)
    for capacity in ([64, 5, 64], [64, 5, 20], [128, 3, 50], [64, 64, 1]):
        seen = defaultdict(list)
        for pieces in _place(lengths, prompts, np.array(capacity)):
            tokens = sum(n for _, _, n in pieces)
            assert tokens <= capacity[0] and tokens & (tokens - 1) == 0 and len(pieces) <= capacity[1]
            assert sum(max(0, start + n - max(start, prompts[i])) for i, start, n in pieces) <= capacity[2]
            for i, start, n in pieces:
                seen[i] += range(start, start + n)
        assert all(sorted(seen[i]) == list(range(n)) for i, n in enumerate(lengths))


def test_prompts_come_first_and_bear_no_loss(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, "please name a number " * 4, "seven " * (i % 5)) for i in range(40)] + [(40, None, None)]  # made-up exchanges
    docs = spark.createDataFrame(rows, "doc_id long, question string, text string").coalesce(1)
    got = pack_documents(docs, file, 64, 64, 4, prompt="question").collect()
    asked = len(Tokenizer.from_file(file).encode("please name a number " * 4, add_special_tokens=False).ids)
    loss = defaultdict(int)
    for r in got:
        loss[r.sequence_id] += max(0, r.start + r.length - max(r.start, asked if r.doc_id < 40 else 0))
    assert max(loss.values()) <= 4 and sum(loss.values()) == sum(i % 5 + 1 for i in range(40)) + 1
    assert {r.doc_id: r.doc_tokens for r in got}[7] == asked + 3
