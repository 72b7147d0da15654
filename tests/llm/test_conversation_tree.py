"""The tree of conversation prefixes against a plain one, on small made-up chats."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from adfunnel.llm.conversation_tree import SlotTable, prefix_tree
from adfunnel.session import run_dir

SCHEMA = "conv_id long, turn long, role string, text string, words int"


def made_up_chats():
    chance = random.Random(8)
    rows = []
    for conv in [*range(0, 130), *range(145, 160), 400, 777]:  # the first conversation of 145 to 159 is absent
        n = 60 if conv == 90 else chance.randint(1, 5)
        rows += [(conv, turn, chance.choice(["user", None]), chance.choice(["hello there", "hello", "", None, "a  b\nc é"]), 1) for turn in range(n)]
    rows += [(conv, turn, "user", f"same {turn}", 1) for conv in range(200, 260) for turn in range(4)]  # a hot prefix
    rows += [(500, None, "user", "before all", 1), (500, 0, "user", "then", 1), (501, 0, "x", "twice", 1), (501, 0, "x", "twice", 1),
             (None, 0, "user", "no conversation", 1)]
    return rows


def plain_tree(rows):
    chats = {}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            chats.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    chats = {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in chats.items()}
    members, ends = {}, {}
    for conv, turns in chats.items():
        h = zlib.crc32(str(conv).encode()) % 4
        path = tuple(chats.get(conv - conv % 20, [])[:h] + turns[h:])
        ends.setdefault(path, []).append(conv)
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    out = []
    for path, convs in members.items():
        below = [other for other in members if other[:len(path)] == path]
        parents = {other[:-1] for other in members if other}
        out.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                    sum(len(other) == len(path) + 1 for other in below), sum(other not in parents for other in below),
                    sum((len(members[other]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", other[-1][1])) for other in below if other),
                    hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()))
    return sorted(out, key=lambda row: row[:2])


@pytest.mark.parametrize("share", [3, 64, 10_000])
def test_tree_equals_a_plain_one(spark, share):
    rows = made_up_chats()
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), run_dir(spark, "t"), share).collect()
    assert sorted(map(tuple, got), key=lambda row: row[:2]) == plain_tree(rows)


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA), run_dir(spark, "t")).collect() == []


def test_slots_are_minimal_and_verified():
    digests = np.random.default_rng(1).integers(0, 2 ** 63, (5000, 2), np.uint64)
    table = SlotTable(digests[:4000])
    assert sorted(table.slots(digests[:4000])) == list(range(4000))
    assert (table.slots(digests[4000:]) == -1).all()
