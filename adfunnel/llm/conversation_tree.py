"""The tree of conversation prefixes: who shares which first turns, and how many tokens a cache of them would save.

A prefix is known by a digest that chains the digests of its turns.  Prefixes with more conversations than a task's fair
share form the top of the tree, which is small; every subtree below it goes to one task as a whole.  There a minimal
perfect hash gives each prefix a slot, and counts live in flat arrays that are summed up towards the top, deepest first.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.texts import mix, read_table
from adfunnel.session import run_dir

BLOCK = 20  # conversations that may begin with turns of the first among them
LENT_TURNS = 4  # fewer than so many
SMALLEST_SHARE = 64
LARGEST_SHARE = 50_000
TABLE_ROWS = 400_000
IDS_PER_RUN = 1024
ROOT = bytes(16)
NO_IDS = hashlib.sha256(b"").hexdigest()
STEPS = ("top long, own1 long, own2 long, up1 long, up2 long, depth long, words long, conv_id long, ends boolean, above long")
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, above long")


class SlotTable:
    """A minimal perfect hash of distinct 128-bit digests, given as rows of two integers.

    Each level hashes the digests left over; those alone in their place get the next free slots.  The digest in a
    slot is kept, so that looking up an unknown one is noticed.
    """

    def __init__(self, digests: np.ndarray):
        self.levels, rest, first = [], digests, 0
        self.stored = np.empty_like(digests)
        while len(rest):
            places = self._places(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(places, minlength=2 * len(rest)) == 1
            slots = np.where(alone, first + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            found = slots[places]
            self.stored[found[found >= 0]] = rest[found >= 0]
            rest, first = rest[found < 0], first + int(alone.sum())

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(digests[:, 0] ^ mix(digests[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 where the table does not hold it."""
        out, rest = np.full(len(digests), -1), np.arange(len(digests))
        for level, slots in enumerate(self.levels):
            out[rest] = slots[self._places(digests[rest], level, len(slots))]
            rest = rest[out[rest] < 0]
        known = out >= 0
        known[known] = (self.stored[out[known]] == digests[known]).all(1)
        return np.where(known, out, -1)


def sum_upwards(depth: np.ndarray, parent: np.ndarray, *totals: np.ndarray) -> None:
    """Add every node's totals to its parent's, deepest nodes first; ``parent`` is -1 where it lies outside."""
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        for total in totals:
            np.add.at(total, parent[level], total[level])


def _walk(batches: Iterator[pd.DataFrame], heavy: dict[bytes, int]) -> Iterator[pd.DataFrame]:
    """One row per conversation and prefix, the empty one included, from turns sorted by block and conversation.

    With ``heavy``, the numbers of the prefixes at the top of the tree, those give a row only where a conversation
    ends, and all others name the subtree they lie in.  A conversation may run over any number of batches.
    """
    rows, digests = [], []
    block = conv = pending = None
    lent, skip, digest, depth, top = [], 0, ROOT, 0, None

    def step(key: bytes | None, words: int) -> None:
        nonlocal digest, depth, top, pending
        flush(False)
        parent, above = digest, None
        if key is not None:
            digest, depth = hashlib.blake2b(parent + key, digest_size=16).digest(), depth + 1
        if heavy and top is None and digest not in heavy:
            top, above = int.from_bytes(digest[:8], "little", signed=True), heavy[parent]
        pending = (digest, parent, top, depth, words, conv, above)

    def flush(ends: bool) -> None:
        if pending is None:
            return
        own, parent, in_top, *rest, above = pending
        if heavy and in_top is None:
            if not ends:
                return
            above = heavy[own]
        digests.append(own + parent)
        rows.append((in_top, *rest, ends, above))

    def frame() -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["top", "depth", "words", "conv_id", "ends", "above"], dtype=object)
        out[["own1", "own2", "up1", "up2"]] = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 4)
        rows.clear()
        digests.clear()
        return out.astype({"top": "Int64", "above": "Int64", "ends": bool})

    for batch in batches:
        for b, c, key, words in zip(*(batch[name].tolist() for name in ("block", "conv_id", "key", "words"))):
            if c != conv:
                flush(True)
                if b != block:
                    block, lent = b, []
                conv, pending, digest, depth, top = c, None, ROOT, 0, None
                step(None, 0)
                skip = 0 if c == b else zlib.crc32(str(c).encode()) % LENT_TURNS
                for turn in lent[:skip]:
                    step(*turn)
            if c == b and len(lent) < LENT_TURNS - 1:
                lent.append((key, words))
            if skip:
                skip -= 1
            else:
                step(key, words)
        if rows:
            yield frame()
    flush(True)
    if rows:
        yield frame()


def _nodes(steps: pd.DataFrame, smallest_above: np.ndarray) -> pd.DataFrame:
    """The prefixes of whole subtrees, from one row per conversation and prefix."""
    own, up = (np.ascontiguousarray(steps[names].to_numpy(np.int64)).view(np.uint64) for names in (["own1", "own2"], ["up1", "up2"]))
    order = np.lexsort((own[:, 1], own[:, 0]))
    table = SlotTable(own[order[np.append(True, (own[order[1:]] != own[order[:-1]]).any(1))]])
    slots, n = table.slots(own), len(table.stored)
    first = np.empty(n, np.int64)
    first[slots] = np.arange(len(slots))
    depth, words = steps["depth"].to_numpy(np.int64), steps["words"].to_numpy(np.int64)
    if not ((up == up[first][slots]).all() and (depth == depth[first][slots]).all() and (words == words[first][slots]).all()):
        raise ValueError("two different prefixes have the same digest")
    parent, depth, words = table.slots(up[first]), depth[first], words[first]
    conv, members = steps["conv_id"].to_numpy(np.int64), np.bincount(slots, minlength=n)
    smallest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(smallest, slots, conv)
    children = np.bincount(parent[parent >= 0], minlength=n)
    leaves, saved = (children == 0).astype(np.int64), (members - 1) * words
    sum_upwards(depth, parent, leaves, saved)

    digests = np.full(n, NO_IDS, object)
    ends = np.flatnonzero(steps["ends"].to_numpy(bool))
    ends = ends[np.lexsort((conv[ends], slots[ends]))]
    for run in np.split(ends, np.flatnonzero(np.diff(slots[ends])) + 1) if len(ends) else []:
        digests[slots[run[0]]] = hashlib.sha256(",".join(map(str, conv[run].tolist())).encode()).hexdigest()
    above = steps["above"].iloc[first].array
    outside = parent < 0
    parents = smallest[parent]
    parents[outside] = smallest_above[above[outside].to_numpy(np.int64)]
    return pd.DataFrame({"conv_id": smallest, "depth": depth, "parent_conv_id": parents, "n_convs": members, "n_children": children,
                         "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": digests, "above": above})


def _hash_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 of each node's ids, from runs of ids in ascending order, however many there are."""
    node, digest = None, None
    for batch in batches:
        done = []
        for above, ids in zip(batch["above"].tolist(), batch["ids"].tolist()):
            if above == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = above, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["above", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["above", "ends_sha256"])


def prefix_tree(turns: DataFrame, folder: str, smallest_share: int = SMALLEST_SHARE) -> DataFrame:
    """One row per distinct prefix of the rebuilt conversations.

    ``turns`` has ``conv_id, turn, role, text``.  Turns follow each other by ``turn``, a missing one first; turns with the
    same number by the digest of role and text, repeated rows one after the other.  A missing role or text is empty; rows
    without ``conv_id`` are left out.  Conversations are rebuilt before they are compared: conversation ``c`` begins with
    the first ``crc32(c) % 4`` turns of conversation ``c - c % 20`` in place of as many of its own.

    ``conv_id`` and ``depth`` name a prefix: its smallest conversation and its number of turns.  ``saved_tokens`` are the words
    that need no second reading in its subtree if every shared prefix is read once.  An empty table has no prefixes.

    A prefix belongs to the top of the tree if more conversations share it than an even share of them per shuffle
    partition, at least ``smallest_share`` and at most 50,000.  So each depth of the top has fewer prefixes than
    there are partitions or 50,000s of conversations; the top alone passes through the driver.  ``folder`` must not exist yet.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    conv = F.col("conv_id").cast("long")
    (turns.where(conv.isNotNull())
     .select((conv - conv % BLOCK).alias("block"), conv.alias("conv_id"), F.col("turn").cast("long").alias("turn"),
             F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16).alias("key"),
             F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
     .write.parquet(f"{folder}/turns"))
    ordered = (spark.read.parquet(f"{folder}/turns").repartition("block")
               .sortWithinPartitions("block", F.col("conv_id") != F.col("block"), "conv_id", F.col("turn").asc_nulls_first(), "key"))

    node = ["own1", "own2"]
    shared = (ordered.mapInPandas(lambda batches: _walk(batches, {}), STEPS).groupBy(*node)
              .agg(F.count("*").alias("n"), F.min("conv_id").alias("smallest"), F.max("up1").alias("up1"), F.max("up2").alias("up2"),
                   F.max("depth").alias("depth"), F.max("words").alias("words")))
    shared.where((F.col("n") > smallest_share) | (F.col("depth") == 0)).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    total = shared.agg(F.max("n")).first()[0]
    if total is None:
        return spark.createDataFrame([], NODES).drop("above")
    share = max(smallest_share, min(total // int(spark.conf.get("spark.sql.shuffle.partitions")), LARGEST_SHARE))
    top = shared.where((F.col("n") > share) | (F.col("depth") == 0)).toPandas()
    keys = [np.array(pair, "<i8").tobytes() for pair in zip(top["own1"], top["own2"])]
    heavy = {key: number for number, key in enumerate(keys)}
    smallest = top["smallest"].to_numpy(np.int64)

    ordered.mapInPandas(lambda batches: _walk(batches, heavy), STEPS).write.parquet(f"{folder}/steps")
    steps = spark.read.parquet(f"{folder}/steps")

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, enough = [], 0, TABLE_ROWS
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= enough:
                rows = pd.concat(held)
                open_subtree = rows["top"] == rows["top"].iloc[-1]
                if not open_subtree.all():
                    yield _nodes(rows[~open_subtree], smallest)
                held, size = [rows[open_subtree]], int(open_subtree.sum())
                enough = max(TABLE_ROWS, 2 * size)
        if size:
            yield _nodes(pd.concat(held), smallest)

    (steps.where("top IS NOT NULL").repartition("top").sortWithinPartitions("top").mapInPandas(build, NODES)
     .write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")

    # At most one row per prefix of the top in each of these.
    below = (nodes.where("above IS NOT NULL").groupBy("above")
             .agg(F.count("*").alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")).toPandas())
    runs = (steps.where("top IS NULL").groupBy("above", F.floor(F.col("conv_id") / IDS_PER_RUN).alias("run"))
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids")))
    ends = (runs.repartition("above").sortWithinPartitions("above", "run")
            .mapInPandas(_hash_runs, "above long, ends_sha256 string").toPandas())
    parent = np.array([heavy[np.array(pair, "<i8").tobytes()] for pair in zip(top["up1"], top["up2"])])
    depth = top["depth"].to_numpy(np.int64)
    parent[depth == 0] = -1
    children, leaves, saved = (np.zeros(len(top), np.int64) for _ in range(3))
    for array, column in ((children, "n"), (leaves, "leaves"), (saved, "saved")):
        array[below["above"].to_numpy(np.int64)] = below[column]
    children += np.bincount(parent[parent >= 0], minlength=len(top))
    leaves += children == 0
    saved += ((top["n"] - 1) * top["words"]).to_numpy(np.int64)
    sum_upwards(depth, parent, leaves, saved)
    digests = np.full(len(top), NO_IDS, object)
    digests[ends["above"].to_numpy(np.int64)] = ends["ends_sha256"]
    rows = [(conv_id, level, None if up < 0 else int(smallest[up]), *rest) for conv_id, level, up, *rest in zip(
        smallest.tolist(), depth.tolist(), parent.tolist(), top["n"].tolist(), children.tolist(), leaves.tolist(), saved.tolist(),
        digests.tolist())]
    nodes = nodes.drop("above")
    return nodes.unionAll(spark.createDataFrame(rows, nodes.schema))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of the whole ``conversations`` table."""
    return prefix_tree(read_table(spark, folder, "conversations"), run_dir(spark, "conversation-tree"))
