"""Exact similarity join of texts by the Jaccard similarity of their word shingles, with prefix trees.

Texts with equal shingle sets form a class.  Two different sets can only be similar enough if they share a shingle
among the first quarter of each in one global order, rarest first.  That order rests on a bit table over the shingles of
all texts, which tells those that occur once from the others, so unrelated texts hardly ever share one of their quarters
by chance, however many texts there are.  Sets that share one meet in a unit of work.
There a prefix tree over the ordered sets counts overlaps: sets with a common beginning share its count, and a branch
ends as soon as the shingles that remain cannot bring enough overlap.  A first tree holds only the shared shingles
of the quarters, which rules out nearly all texts; the rest meet again with their whole sets.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.components import connected_components
from adfunnel.llm.texts import Powers, distinct, read_table, releasing, window_hashes, word_hashes
from adfunnel.operators.dimensions import broadcast_if_small
from adfunnel.session import run_dir

SHINGLE_WORDS = 5
PERCENT = 75
COMMON_SHINGLES = 200_000
LEAST_FILTER_BITS, MOST_FILTER_BITS = 20, 29
SECOND_SHIFT = 32
SLOT_CHARS = 8  # of text for each bit of the table of repeated shingles, or up to twice as many bits
LEAST_SLOT_BITS, MOST_SLOT_BITS = 16, 30
PART_WORDS = 1 << 17  # of the table in one row
BLOCK_SETS = 2000


def shingles(text: str | None, powers: Powers) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a text of fewer words has all its words as one."""
    words = word_hashes(text, powers)
    return distinct(window_hashes(words, min(SHINGLE_WORDS, max(1, len(words)))))


def class_name(found: np.ndarray) -> str:
    """The same for equal shingle sets; empty for a set without shingles."""
    return xxhash.xxh3_128_hexdigest(found.tobytes()) if len(found) else ""


def similar(overlap, a, b):
    """Whether sets of ``a`` and ``b`` shingles with that overlap are linked."""
    return 100 * overlap >= PERCENT * (a + b - overlap)


def least_share(n):
    """The overlap that any partner of a set of ``n`` shingles needs."""
    return -(-PERCENT * n // 100)


class PrefixTree:
    """Sets as paths of a tree, the most frequent members first, so that similar sets share long beginnings."""

    def __init__(self, sets: list[np.ndarray]):
        members, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(members), np.int32)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(members))
        ends = np.cumsum([len(s) for s in sets])[:-1]
        self.paths = [np.sort(path) for path in np.split(rank[inverse], ends)]
        self.order = sorted(range(len(sets)), key=lambda i: self.paths[i].astype(">i4").tobytes())
        self.shared = [0] * len(sets)  # length of the beginning that a set shares with the one before it
        for k in range(1, len(sets)):
            a, b = self.paths[self.order[k - 1]], self.paths[self.order[k]]
            n = min(len(a), len(b))
            differ = np.flatnonzero(a[:n] != b[:n])
            self.shared[k] = int(differ[0]) if len(differ) else n
        self.size = len(members)

    def overlaps(self, number: int, least: int) -> np.ndarray:
        """Overlap of set ``number`` with every set; 0 where a branch cannot reach ``least``."""
        query = self.paths[number]
        inside = np.zeros(self.size + 1, np.int32)
        inside[query] = 1
        after = len(query) - np.cumsum(inside)  # members of the query that come later than a given one
        out = np.zeros(len(self.paths), np.int64)
        counts, dead = np.zeros(1, np.int64), None
        for k, i in enumerate(self.order):
            shared = self.shared[k]
            if dead is not None and shared >= dead:
                continue  # this set has the whole beginning at which the branch ended
            rest = self.paths[i][shared:]
            counts = np.concatenate([counts[:shared + 1], counts[shared] + np.cumsum(inside[rest])])
            lost = counts[shared + 1:] + after[rest] < least
            if len(lost) and lost[-1]:
                dead = shared + int(lost.argmax()) + 1
                counts = counts[:dead + 1]
            else:
                dead = None
                out[i] = counts[-1]
        return out


def promising(lists: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Which sets may have a partner, judged by the shared shingles of their first quarters.

    Of the two sets, take the one whose quarter ends first in the global order: what it shares beyond its quarter is
    at most ``least_share - 1``, so the quarters must share the rest of the overlap.
    """
    tree, alive = None, np.zeros(len(lists), bool)
    least, lengths = least_share(sizes), np.array([len(keys) for keys in lists])
    for i in range(len(lists)):
        if not alive[i]:
            overlap = -(-PERCENT * (sizes + sizes[i]) // (100 + PERCENT))  # that a link needs
            within = np.maximum(1, overlap - np.maximum(least, least[i]) + 1)  # of it in the quarters
            possible = (overlap <= np.minimum(sizes, sizes[i])) & (within <= np.minimum(lengths, lengths[i]))
            possible[i] = False
            if possible.any():
                tree = tree or PrefixTree(lists)
                found = possible & (tree.overlaps(i, int(within[possible].min())) >= within)
                alive |= found
                alive[i] = found.any()
    return alive


def links_within(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect every two similar sets of a unit, directly or through others.

    A set inside the largest component needs no search of its own: a partner outside it will search.
    """
    tree, sizes = PrefixTree(sets), np.array([len(s) for s in sets])
    component, out = np.arange(len(sets)), []
    searched = np.zeros(len(sets), bool)
    start = int(np.argmax([-path.mean() for path in tree.paths]))  # the set of the most frequent shingles
    while start >= 0:
        searched[start] = True
        overlap = tree.overlaps(start, int(least_share(sizes[start])))
        for other in np.flatnonzero((overlap > 0) & similar(overlap, sizes, sizes[start])):
            if component[other] != component[start]:
                component[component == component[other]] = component[start]
                out.append((start, int(other)))
        waiting = np.flatnonzero(~searched & (component != np.bincount(component).argmax()))
        start = int(waiting[0]) if len(waiting) else -1
    return out


def _by_unit(batches: Iterator[pd.DataFrame], work: Callable[[pd.DataFrame], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply ``work`` to each run of rows with the same ``unit`` of a sorted partition."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        units = batch["unit"].to_numpy()
        cuts = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1), len(units)]
        for a, b in zip(cuts, cuts[1:]):
            if kept and kept[0]["unit"].iloc[0] != units[a]:
                yield work(pd.concat(kept))
                kept = []
            kept.append(batch.iloc[a:b])
    if kept:
        yield work(pd.concat(kept))


def _filter_of(values: DataFrame, column: str) -> np.ndarray:
    """A bit table in which two bits are set for every value of ``column``; ``values`` is read twice.

    It has at least 16 bits a value, so that few others pass, up to 64 MB in all.  Beyond that more values pass, which costs
    time but loses no link.
    """
    bits = min(max(LEAST_FILTER_BITS, (16 * values.count()).bit_length()), MOST_FILTER_BITS)
    mask = (1 << bits) - 1
    slots = values.selectExpr(f"explode(array({column} & {mask}, shiftrightunsigned({column}, {SECOND_SHIFT}) & {mask})) as slot")
    rows = (slots.selectExpr("slot >> 6 as word", "1L << cast(slot & 63 as int) as bit")
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow().to_pandas())
    table = np.zeros(1 << (bits - 6), np.int64)
    table[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def _may_hold(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    mask, found = np.uint64(64 * len(table) - 1), np.ones(len(values), bool)
    for slot in (values & mask, (values >> np.uint64(SECOND_SHIFT)) & mask):
        found &= (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
    return found


class RepeatedSlots:
    """Bit tables of the slots that shingles fall into: those taken at least once, and at least twice."""

    def __init__(self, bits: int):
        self.shift = np.uint64(64 - bits)
        self.once, self.twice = np.zeros((2, 1 << (bits - 6)), np.uint64)

    def add(self, values: np.ndarray) -> None:
        """Take in sorted shingles, in which those of several texts repeat."""
        slots = values >> self.shift
        again = slots[1:][slots[1:] == slots[:-1]]
        words, bits = self._words(again)
        self.twice[words] |= bits
        words, bits = self._words(slots)
        self.twice[words] |= self.once[words] & bits
        self.once[words] |= bits

    @staticmethod
    def _words(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = (slots >> np.uint64(6)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, words[1:] != words[:-1])) if len(words) else words
        bits = np.uint64(1) << (slots & np.uint64(63))
        return words[starts], np.bitwise_or.reduceat(bits, starts) if len(words) else bits

    def parts(self) -> Iterator[dict]:
        for at in range(0, len(self.once), PART_WORDS):
            once, twice = (zlib.compress(table[at:at + PART_WORDS].tobytes(), 1) for table in (self.once, self.twice))
            yield {"part": at // PART_WORDS, "once": once, "twice": twice}


def _merge_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One table of the slots taken twice for each part, from those of the tasks."""
    merged: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for part, *packed in batch[["part", "once", "twice"]].itertuples(index=False):
            once, twice = (np.frombuffer(zlib.decompress(table), np.uint64) for table in packed)
            if part in merged:
                seen = merged[part]
                seen[1] |= twice | (seen[0] & once)
                seen[0] |= once
            else:
                merged[part] = [once.copy(), twice.copy()]
    for part, (_, twice) in merged.items():
        yield pd.DataFrame({"part": [part], "twice": [twice.tobytes()]})


def slot_bits(docs: DataFrame) -> int:
    """Bits of a slot number, so that most shingles that occur once have a slot of their own, up to 128 MB of slots."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return min(max(LEAST_SLOT_BITS, (chars // SLOT_CHARS).bit_length()), MOST_SLOT_BITS)


def _per_class(docs: DataFrame, row: Callable[[np.ndarray, str], tuple | None], schema: str) -> DataFrame:
    """``row`` of the shingles and class of every text; equal texts of a batch give one row."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = Powers()
        for batch in batches:
            seen, out = set(), []
            for text in set(batch["text"].dropna()):
                found = shingles(text, powers)
                name = class_name(found)
                if name and name not in seen:
                    seen.add(name)
                    if (result := row(found, name)) is not None:
                        out.append(result)
            yield pd.DataFrame(out, columns=names, dtype=object)

    return docs.select("text").mapInPandas(releasing(run), schema)


def shingle_classes(docs: DataFrame, bits: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``class`` of every document, and on one row of each batch the shingles that
    several of its texts have, with their counts.

    Each task adds rows without a class that hold its slots, the parts of a table of ``2 ** bits``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers, slots = Powers(), RepeatedSlots(bits)
        for batch in batches:
            sets = [shingles(text, powers) for text in batch["text"]]
            values = np.sort(np.concatenate(sets or [np.empty(0, np.uint64)]))
            slots.add(values)
            values, counts = np.unique(values[2:][values[2:] == values[:-2]], return_counts=True)  # in three texts or more
            common = [None] * len(sets)
            if len(sets):
                common[0] = [{"h": h, "n": n + 2} for h, n in zip(values.view(np.int64).tolist(), counts.tolist())]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                                "class": pd.Series(list(map(class_name, sets)), batch.index, object),
                                "common": pd.Series(common, batch.index, object), "slots": None})
        if slots.once.any():
            for part in slots.parts():
                yield pd.DataFrame({"doc_id": pd.Series([None], dtype="Int64"), "n_shingles": pd.Series([None], dtype="Int64"),
                                    "class": None, "common": None, "slots": [part]})

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(releasing(run), "doc_id long, n_shingles long, class string, common array<struct<h: bigint, n: bigint>>, "
                              "slots struct<part: int, once: binary, twice: binary>"))


def _ordering(common: DataFrame, slots: DataFrame, bits: int) -> Callable[[np.ndarray], np.ndarray]:
    """Sorts shingles into the global order: those alone in their slot first, then others, then common ones by rising count.

    Any order that all texts share gives the same links; this one keeps what unrelated texts share out of the quarters.
    """
    twice = np.zeros(1 << (bits - 6), np.uint64)
    for part, table in slots.repartition("part").mapInPandas(releasing(_merge_slots), "part int, twice binary").toLocalIterator():
        twice[part * PART_WORDS:(part + 1) * PART_WORDS] = np.frombuffer(table, np.uint64)
    rows = (common.groupBy("h").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "h").limit(COMMON_SHINGLES)
            .toArrow().to_pandas().sort_values("h", key=lambda h: h.to_numpy(np.int64).view(np.uint64)))
    known = rows["h"].to_numpy(np.int64).view(np.uint64)
    counts = np.append(rows["n"].to_numpy(np.int64), 0)

    def ordered(found: np.ndarray) -> np.ndarray:
        at = np.searchsorted(known, found)
        hit = at < len(known)
        hit[hit] = known[at[hit]] == found[hit]
        slot = found >> np.uint64(64 - bits)
        repeated = (twice[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1)
        return found[np.argsort(np.where(hit, counts[at] + 1, repeated.view(np.int64)), kind="stable")]

    return ordered


def _in_blocks(members: DataFrame) -> DataFrame:
    """Give each group ``leader`` its units: one, or for a large group one for every two blocks of its members."""
    sizes = members.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("class", F.lit("block")), F.col("blocks")).cast("int")
    return (members.join(sizes, "leader").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("unit", F.concat_ws("/", "leader", F.least("own", "other"), F.greatest("own", "other")))
            .drop("leader", "blocks", "own", "other"))


def _sorted_units(rows: DataFrame) -> DataFrame:
    return rows.repartition("unit").sortWithinPartitions("unit", "class")


def similar_classes(docs: DataFrame, ordered: Callable[[np.ndarray], np.ndarray], work_folder: str) -> DataFrame:
    """Links (``a``, ``b``) between classes; together they connect all classes that similar texts connect.

    ``ordered`` sorts shingles into an order that all texts share.
    """
    spark = docs.sparkSession

    def quarter(found: np.ndarray) -> np.ndarray:
        return ordered(found)[:len(found) - int(least_share(len(found))) + 1]

    quarters = f"{work_folder}/quarters"
    _per_class(docs, lambda found, name: (name, len(found), quarter(found).view(np.int64)),
               "class string, size long, keys array<bigint>").write.parquet(quarters)
    first = spark.read.parquet(quarters).select(F.explode("keys").alias("h"))
    first.groupBy("h").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("h").write.parquet(f"{work_folder}/repeated")
    repeated = _filter_of(spark.read.parquet(f"{work_folder}/repeated"), "h")

    def shared_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys, ends = np.concatenate(batch["keys"].tolist()), np.cumsum(batch["keys"].map(len))[:-1]
                shared = _may_hold(repeated, keys.view(np.uint64))
                batch["keys"] = [part[held] for part, held in zip(np.split(keys, ends), np.split(shared, ends))]
                yield batch[np.logical_or.reduceat(shared, np.append(0, ends))]

    lists = f"{work_folder}/lists"
    (spark.read.parquet(quarters).mapInPandas(releasing(shared_keys), "class string, size long, keys array<bigint>")
     .write.parquet(lists))
    parts = spark.read.parquet(lists).groupBy("class").agg(F.first("size").alias("size"), F.first("keys").alias("keys"))
    keys = parts.select("class", F.explode("keys").alias("h"))
    leaders = keys.groupBy("h").agg(F.min("class").alias("leader"), F.max("class").alias("last")).where("leader != last").drop("last")
    units = f"{work_folder}/units"
    _in_blocks(keys.join(leaders, "h").select("leader", "class").distinct()).write.parquet(units)

    def keep_promising(unit: pd.DataFrame) -> pd.DataFrame:
        alive = promising([np.asarray(k, np.int64) for k in unit["keys"]], unit["size"].to_numpy(np.int64))
        return unit.loc[alive, ["unit", "class"]].astype(object)

    kept = f"{work_folder}/promising"
    (_sorted_units(spark.read.parquet(units).join(parts, "class"))
     .mapInPandas(releasing(lambda batches: _by_unit(batches, keep_promising)), "unit string, class string").write.parquet(kept))
    promising_units = spark.read.parquet(kept)
    wanted = _filter_of(promising_units.select(F.conv(F.substring("class", 17, 16), 16, -10).cast("long").alias("h")), "h")

    def whole(found: np.ndarray, name: str) -> tuple | None:
        return (name, found.tobytes()) if _may_hold(wanted, np.array([int(name[16:], 16)], np.uint64))[0] else None

    def link(unit: pd.DataFrame) -> pd.DataFrame:
        names = unit["class"].tolist()
        found = links_within([np.frombuffer(s, np.uint64) for s in unit["shingles"]])
        return pd.DataFrame([(names[a], names[b]) for a, b in found], columns=["a", "b"], dtype=object)

    sets = _per_class(docs, whole, "class string, shingles binary").join(promising_units.select("class").distinct(), "class", "left_semi")
    sets = sets.groupBy("class").agg(F.first("shingles").alias("shingles"))
    return (_sorted_units(promising_units.join(sets, "class"))
            .mapInPandas(releasing(lambda batches: _by_unit(batches, link)), "a string, b string"))


def near_duplicate_groups(docs: DataFrame, work_folder: str) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least document id reachable over links.

    Texts link when their distinct five-word shingles have a Jaccard similarity of at least 0.75.  Texts without
    words have no shingles and stand alone, as do rows without an id, whose component is missing.
    """
    spark = docs.sparkSession
    bits = slot_bits(docs)
    shingle_classes(docs, bits).write.parquet(f"{work_folder}/classes")
    found = spark.read.parquet(f"{work_folder}/classes")
    classes = found.where("class is not null")
    ordered = _ordering(found.select(F.inline("common")), found.where("slots is not null").select("slots.*"), bits)
    links = similar_classes(docs, ordered, work_folder)
    roots = connected_components(links, f"{work_folder}/components")
    least = (classes.where("class != ''").groupBy("class").agg(F.min("doc_id").alias("least"))
             .join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class")))
    groups = least.groupBy("root").agg(F.min("least").alias("component_id"))
    named = least.join(groups, "root").select("class", "component_id")
    return (classes.join(named, "class", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def one_per_group(docs: DataFrame, work_folder: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the least id; all columns stay.

    Rows without an id or without words are all kept.  Of repeated rows with one id, one stays.  Unless very many ids are
    dropped or repeated, whole documents are not shuffled, apart from those with a repeated id.
    """
    groups = near_duplicate_groups(docs, work_folder).where("doc_id is not null")
    groups.groupBy("doc_id").agg(F.min("component_id").alias("c"), F.count(F.lit(1)).alias("n")).write.parquet(f"{work_folder}/ids")
    ids = docs.sparkSession.read.parquet(f"{work_folder}/ids")
    kept = docs.join(broadcast_if_small(ids.where("c != doc_id").select("doc_id")), "doc_id", "left_anti")
    repeated = broadcast_if_small(ids.where("c = doc_id and n > 1").select("doc_id"))
    once = kept.join(repeated, "doc_id", "left_anti").unionAll(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return once.select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), run_dir(spark, "shingle-join"))
