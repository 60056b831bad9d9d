"""Near copies by exact n-gram Jaccard join.

A document is the set of its word shingles.  Documents with equal sets form a
class at once, so only different sets are compared:

1. *Index lists.* Two sets this similar differ in few shingles.  Shingles are
   dealt by hash to a few more positions than the largest possible difference,
   so similar sets hold the same shingles at one position at least.  A list of
   the index holds the sets that agree at one position.  Very frequent shingles
   are left out of the positions, or passages that many documents share would
   fill the lists; the argument holds without them.
2. *Skipping.* Sets are indexed by size, so lists and blocks of sets whose sizes
   rule out a link are never met.
3. *Signatures.* A set's signature says for a few hundred groups of shingles
   whether it holds an odd number of each.  Two sets differ in as many shingles
   as their signatures differ in bits, at least.  This parts sets that meet by a
   shared passage only, before any text is fetched.
4. *Derived answers.* Sets that may still be linked are compared in blocks.  A block
   keeps the overlaps of the last set with all others.  The next, similar set
   derives its own from them by the shingles in which the two differ.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.common import stored
from tunestar.llm.hashing import mixed, word_hashes
from tunestar.operators.graph import connected_components

# What one comparison block holds at most, on average.
BLOCK_SETS, BLOCK_SHINGLES = 3000, 2_000_000
BLOCK_SIGNATURES = 20_000
REMEMBERED_SETS = 200_000  # digests that a task remembers, to list a repeated text once

# A shingle in more than one of so many documents is left out of the positions.
# There are at most so many times the mean set size of them, whatever the corpus.
FREQUENT = 2000

def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``width`` words; the whole text if it has fewer words."""
    h = word_hashes(text)
    if not len(h):
        return h
    span = min(width, len(h))
    out = np.full(len(h) - span + 1, span, np.uint64)
    for k in range(span):
        out = mixed(out + h[k:len(h) - span + 1 + k])
    out.sort()
    return out[np.append(True, out[1:] != out[:-1])]


class Sizes:
    """Ranges of set sizes such that two linked sets always share a range.

    Range k begins where the part of range k-1 that is its own ends, and reaches
    beyond its own part as far as a set linked with one in it can.
    """

    def __init__(self, percent: int):
        self.percent = percent
        growth = max(1.25, 100 / percent)
        least = 1
        while self.largest(least) == least:  # smaller sets link with equal ones only
            least += 1
        self.starts = [least]
        while self.starts[-1] < 1 << 40:
            self.starts.append(int(self.starts[-1] * growth) + 1)
        self._spare = [self._spare_positions(k) for k in range(len(self.starts) - 1)]

    def largest(self, size: int) -> int:
        """The largest set that a set of ``size`` can link with."""
        return 100 * size // self.percent

    def ranges(self, size: int) -> list[int]:
        k = int(np.searchsorted(self.starts, size, side="right")) - 1
        return [k for k in (k - 1, k) if k >= 0 and size <= self.largest(self.starts[k + 1] - 1)]

    def difference(self, k: int) -> int:
        """The most shingles in which two linked sets of range ``k`` differ."""
        top = self.largest(self.starts[k + 1] - 1)
        return 2 * top * (100 - self.percent) // (100 + self.percent)

    def _spare_positions(self, k: int) -> int:
        """So many positions on top that few sets of range ``k`` leave more of them empty."""
        most = self.difference(k) + 1
        spare = 1
        while spare < most:
            n = most + spare
            empty = n * math.exp(-self.starts[k] / n)
            if spare >= empty + 2 * math.sqrt(empty):
                return spare
            spare += 1 + spare // 16
        return 1

    def positions(self, k: int) -> tuple[int, int]:
        """More positions than two linked sets of range ``k`` can differ in, and how many of them may be empty."""
        return self.difference(k) + 1 + self._spare[k], self._spare[k]

    def signature_bits(self, size: int) -> int:
        """Bits of the signature of a set: a power of two, so that a longer signature can be folded to a shorter one."""
        ranges = self.ranges(size)
        return max(64, 1 << (4 * self.difference(ranges[-1])).bit_length()) if ranges else 0


def list_keys(shingles: np.ndarray, frequent: np.ndarray, sizes: Sizes) -> np.ndarray:
    """Keys of the index lists that a set belongs to."""
    keys = []
    rare = shingles
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        rare = shingles[frequent[at] != shingles]
    for k in sizes.ranges(len(shingles)):
        n, may_be_empty = sizes.positions(k)

        def agreed(members: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
            at = (members % np.uint64(n)).astype(np.int64)
            held = np.zeros(n, np.uint64)
            np.add.at(held, at, mixed(members))
            salt = np.uint64((k * 4 + kind) * 0xD6E8FEB86659FD93 % (1 << 64))
            return mixed(held + mixed(np.arange(n, dtype=np.uint64) + salt)), np.bincount(at, minlength=n) > 0

        key, filled = agreed(rare, 0)
        keys.append(key[filled])
        if n - filled.sum() > may_be_empty:
            # A partner may agree in these empty positions only.  It then has as many
            # of them, so such sets meet by the frequent shingles there as well.
            bare = ~filled
            key, filled = agreed(shingles, 1)
            keys.append(key[bare] if n - filled.sum() > may_be_empty else key[bare & filled])
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def signature(shingles: np.ndarray, bits: int) -> bytes:
    """One bit for each of ``bits`` groups of shingles: whether the set holds an odd number of them."""
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1 == 1).tobytes()


def set_digest(shingles: np.ndarray) -> bytes | None:
    """A digest that equal sets share; null for the empty set."""
    from xxhash import xxh3_128_digest

    return xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def node_of(same: bytes | None) -> int | None:
    """The set's number in the index lists.  Two sets could share one; they are then compared like sets that meet."""
    return int.from_bytes(same[:8], "little", signed=True) if same else None


def digested(docs: DataFrame, width: int, percent: int, one_in: int) -> DataFrame:
    """Two kinds of rows, from one pass over the texts.

    One row per row of ``docs``: doc_id, n_shingles, ``same`` (digest of the
    set), ``node`` (its number) and ``bits`` (its signature).  And counts of frequent shingles: shingle, ``n`` and ``documents``.
    Each task reports the shingles found in one of ``one_in`` of its documents or
    more, as a shingle that is so frequent overall is so in some task, and in the
    row of shingle 0 how many documents it counted.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_shingles", "same", "node", "bits", "shingle", "n", "documents"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges, held, rows, total, id_type = Sizes(percent), [], 0, 0, None

        def report() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            often = (counts > 1) & (counts * one_in > rows)
            shingles = np.append(found[often].view(np.int64), 0)
            none = len(shingles)
            return pa.RecordBatch.from_arrays(
                [pa.nulls(none, id_type), pa.nulls(none, pa.int64()), pa.nulls(none, pa.binary()), pa.nulls(none, pa.int64()),
                 pa.nulls(none, pa.binary()), pa.array(shingles),
                 pa.array(np.append(counts[often], 0)), pa.array(np.append(np.zeros(often.sum(), np.int64), rows))], names)

        for batch in batches:
            id_type, sizes, digests, signatures = batch["doc_id"].type, [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                digests.append(set_digest(shingles))
                bits = ranges.signature_bits(len(shingles))
                signatures.append(signature(shingles, bits) if bits else None)
                held.append(shingles)
                rows, total = rows + 1, total + len(shingles)
                if total > 4_000_000:
                    yield report()
                    held, rows, total = [], 0, 0
            none = pa.nulls(len(sizes), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array([node_of(d) for d in digests], pa.int64()), pa.array(signatures, pa.binary()), none, none, none], names)
        if held:
            yield report()

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles bigint, same binary, node bigint, bits binary, shingle bigint, n bigint, documents bigint")


def frequent_shingles(rows: DataFrame, one_in: int) -> np.ndarray:
    """Shingles that occur in about one of ``one_in`` documents or more, from the result of ``digested``."""
    counts = stored(rows.where("shingle IS NOT NULL").groupBy("shingle")
                    .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "shingle-counts")
    total = counts.agg(F.sum("documents")).first()[0] or 0
    often = counts.where(F.col("n") * one_in > total).select("shingle").toPandas()["shingle"]
    return np.sort(often.to_numpy(np.int64).view(np.uint64))


def index_lists(docs: DataFrame, width: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """(node, key) for every index list that the sets of ``docs`` belong to; few repeats where texts repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, seen = Sizes(percent), set()
        for batch in batches:
            for at in range(0, len(batch), 256):
                nodes, keys = [], []
                for text in batch["text"][at:at + 256]:
                    shingles = shingle_set(text.as_py(), width)
                    same = set_digest(shingles)
                    if same is None or same in seen:
                        continue
                    if len(seen) >= REMEMBERED_SETS:
                        seen.clear()
                    seen.add(same)
                    keys.append(list_keys(shingles, frequent, sizes))
                    nodes.append(np.full(len(keys[-1]), node_of(same)))
                if keys:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes), pa.int64()), pa.array(np.concatenate(keys))], ["node", "key"])

    return docs.select("text").mapInArrow(run, "node bigint, key bigint")


def member_texts(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """A text for every row of ``members`` (same, first_id and more), as column ``text``.

    Where ids repeat there may be other texts too, whose digest is not ``same``.
    """
    named = docs.select(F.col("doc_id").alias("first_id"), "text").join(members, "first_id").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [set_digest(shingle_set(t.as_py(), width)) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), batch["text"]], ["same", "text"])

    unnamed = docs.where("doc_id IS NULL").select("text").mapInArrow(run, "same binary, text string").dropDuplicates(["same"])
    return named.unionByName(unnamed.join(members.where("first_id IS NULL"), "same"))


def links_in_block(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of linked ``sets`` that connect everything the links connect.

    The overlaps of one set with all others come from the set before it in an
    order that puts similar sets side by side, corrected by the shingles in which
    the two differ.  Sets that share too few of their shingles with all others
    together are passed over.
    """
    size = np.array([len(s) for s in sets])
    order = np.lexsort((size, np.array([s.min() for s in sets])))
    every, owner, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    who = np.repeat(np.arange(len(sets)), size)
    open_sets = np.ones(len(sets), bool)
    while True:
        shared = np.bincount(who[holders[owner] > 1], minlength=len(sets))
        closed = open_sets & (100 * shared < percent * size)
        if not closed.any():
            break
        open_sets &= ~closed
        holders = holders - np.bincount(owner[closed[who]], minlength=len(every))
    order = order[open_sets[order]]
    by_shingle = np.argsort(owner, kind="stable")
    lists, bounds = who[by_shingle], np.append(0, np.cumsum(np.bincount(owner, minlength=len(every))))
    members = np.split(owner, np.cumsum(size)[:-1])

    def counted(shingles: np.ndarray) -> np.ndarray:
        if not len(shingles):
            return np.zeros(len(sets), np.int64)
        return np.bincount(np.concatenate([lists[bounds[s]:bounds[s + 1]] for s in shingles]), minlength=len(sets))

    group = np.arange(len(sets))
    edges, last, overlap = [], None, None
    for i in order:
        if last is not None:
            new, gone = np.setdiff1d(members[i], members[last], True), np.setdiff1d(members[last], members[i], True)
        if last is None or len(new) + len(gone) >= len(members[i]):
            overlap = counted(members[i])
        else:
            overlap = overlap + counted(new) - counted(gone)
        last = i
        linked = 100 * overlap >= percent * (size + size[i] - overlap)
        for g in np.unique(group[linked]):
            if g != group[i]:
                edges.append((int(i), int(np.flatnonzero(linked & (group == g))[0])))
                group[group == g] = group[i]
    return edges


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, frequent_one_in: int = FREQUENT) -> DataFrame:
    """Groups of documents connected by links.

    Two rows of ``docs`` (doc_id, text) link when their sets of ``width``-word
    shingles (capitals A-Z made small) have a Jaccard similarity of ``percent``
    or more.  A shorter text is one shingle; texts without words link with
    nothing.  Returns doc_id, n_shingles and component_id, the smallest doc_id
    reachable by links, for every row.  Rows without a doc_id take part and
    get the component of the others; it is null if none has an id.
    """
    digests = stored(digested(docs, width, percent, frequent_one_in), "shingle-rows")
    rows = digests.where("n_shingles IS NOT NULL")
    classes = stored(
        rows.where("same IS NOT NULL").groupBy("same", "node", "n_shingles", "bits").agg(F.min("doc_id").alias("first_id"))
        .withColumn("class", F.monotonically_increasing_id()), "shingle-classes")

    # Whoever meets in a list is joined to its first set, and so lands in one cluster.
    entry = index_lists(docs, width, percent, frequent_shingles(digests, frequent_one_in))
    meeting = entry.select("node", F.min("node").over(Window.partitionBy("key").orderBy("node")).alias("first"))
    met = stored(meeting.where("node != first").distinct(), "shingle-meetings")
    clusters = connected_components(met, "first", "node").select(F.col("id").alias("node"), F.col("component").alias("cluster"))

    met = stored(clusters.join(classes, "node").drop("node"), "shingle-clusters")
    alike = connected_components(stored(_alike(met, percent), "shingle-signatures"), "a", "b")
    members = stored(alike.select(F.col("id").alias("class"), F.col("component").alias("cluster"))
                     .join(met.select("same", "first_id", "class", "n_shingles"), "class"), "shingle-alike")
    links = stored(_links(docs, members, width, percent), "shingle-links")
    groups = connected_components(links, "a", "b").select(F.col("id").alias("class"), "component")
    named = classes.select("same", "first_id", "class").join(groups, "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = stored(named.join(firsts, "component").select("same", "component_id"), "shingle-groups")
    return rows.select("doc_id", "n_shingles", "same").join(found, "same", "left").select(
        "doc_id", "n_shingles", F.when(F.col("same").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def _by_size(members: DataFrame, percent: int) -> DataFrame:
    """``members`` once for each range of ``sizes`` that their sets belong to."""
    sizes = Sizes(percent)
    n = F.col("n_shingles")
    starts = [s for s in sizes.starts if s < 1 << 31]
    own = F.size(F.filter(F.array(*[F.lit(s) for s in starts]), lambda s: s <= n)) - 1
    reach = F.element_at(F.array(*[F.lit(sizes.largest(s - 1)).cast("bigint") for s in starts]), own + 1)
    ranges = F.array_compact(F.array(own, F.when((own > 0) & (n <= reach), own - 1)))
    return members.withColumn("sizes", F.explode(ranges))


def alike_in_block(left: list[tuple[int, bytes]], right: list[tuple[int, bytes]] | None, percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all sets whose signatures leave room for a link.

    Sets are (size, signature).  Every one of ``left`` meets those of ``right``,
    which are numbered after them, or all others of ``left`` if that is None.
    """
    sets = left + (right or [])
    size = np.array([n for n, _ in sets])
    width = min(len(bits) for _, bits in sets)
    words = np.stack([np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, width // 8), axis=0) for _, bits in sets], axis=1)
    others = np.arange(len(left) if right else 0, len(sets))
    others = others[np.argsort(size[others], kind="stable")]
    other_size, other_words = size[others], np.ascontiguousarray(words[:, others])
    group, edges = np.arange(len(sets)), []
    for i in range(len(left)) if right else others:
        # The smaller set of a pair looks for the larger one; between two blocks either can be the smaller.
        least = -(-size[i] * percent // 100) if right else size[i]
        low, high = np.searchsorted(other_size, least), np.searchsorted(other_size, 100 * size[i] // percent, side="right")
        apart = np.bitwise_count(other_words[:, low:high] ^ words[:, i:i + 1]).sum(0, dtype=np.int64)
        near = others[low:high][(100 + percent) * apart <= (100 - percent) * (other_size[low:high] + size[i])]
        near = near[group[near] != group[i]]
        for g, j in zip(*np.unique(group[near], return_index=True), strict=True):
            edges.append((int(i), int(near[j])))
            group[group == g] = group[i]
    return edges


def _alike(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect all classes of a cluster whose signatures leave room for a link."""
    ranged = _by_size(members.where("bits IS NOT NULL").select("cluster", "class", "n_shingles", "bits"), percent)
    blocks = ranged.groupBy("cluster", "sizes").agg(
        F.ceil(F.count("*") / BLOCK_SIGNATURES).cast("int").alias("blocks"), F.count("*").alias("sets")).where("sets > 1")
    mine = F.pmod(F.xxhash64("class"), "blocks").cast("int")
    paired = (ranged.join(blocks, ["cluster", "sizes"]).withColumn("mine", mine)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("cluster", "sizes", F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y"),
                      (F.col("mine") <= F.col("other")).alias("left"), "class", "n_shingles", "bits"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("left", "descending")])
        classes, sets = group["class"].to_pylist(), list(zip(group["n_shingles"].to_pylist(), group["bits"].to_pylist(), strict=True))
        n = sum(group["left"].to_pylist())
        within = group["x"][0] == group["y"][0]
        edges = alike_in_block(sets[:n], None if within else sets[n:], percent) if within or 0 < n < len(sets) else []
        return pa.table({"a": pa.array([classes[i] for i, _ in edges], pa.int64()), "b": pa.array([classes[j] for _, j in edges], pa.int64())})

    return paired.groupBy("cluster", "sizes", "x", "y").applyInArrow(compare, "a bigint, b bigint").distinct()


def _links(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between the classes of each cluster, enough to connect what all links connect.

    A large cluster is dealt to blocks by hash, and every two blocks meet in one
    task, so no task holds more than two.  Texts travel instead of their sets,
    which take twice the space.
    """
    ranged = _by_size(members, percent)
    enough = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    blocks = ranged.groupBy("cluster", "sizes").agg(enough.alias("blocks"), F.count("*").alias("sets")).where("sets > 1")
    dealt = (ranged.join(blocks, ["cluster", "sizes"])
             .select("same", "first_id", "class", F.struct("cluster", "sizes", "blocks", F.pmod(F.xxhash64("class"), "blocks").cast("int").alias("mine")).alias("place")))
    placed = stored(dealt.groupBy("same", "first_id", "class").agg(F.sort_array(F.collect_list("place")).alias("places")), "shingle-blocks")
    paired = (member_texts(docs, placed, width).select("class", "same", "text", F.explode("places").alias("place"))
              .select("class", "same", "text", "place", F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1)).alias("other"))
              .select("place.cluster", "place.sizes", F.least("place.mine", "other").alias("x"), F.greatest("place.mine", "other").alias("y"),
                      "class", "same", "text"))

    def link(group: pa.Table) -> pa.Table:
        classes, sets = [], []
        for number, same, text in zip(group["class"].to_pylist(), group["same"].to_pylist(), group["text"], strict=True):
            shingles = shingle_set(text.as_py(), width)
            if set_digest(shingles) == same:
                classes.append(number)
                sets.append(shingles)
        edges = links_in_block(sets, percent) if len(sets) > 1 else []
        return pa.table({"a": pa.array([classes[i] for i, _ in edges], pa.int64()), "b": pa.array([classes[j] for _, j in edges], pa.int64())})

    return paired.groupBy("cluster", "sizes", "x", "y").applyInArrow(link, "a bigint, b bigint").distinct()
