"""Link documents whose sets of five-word shingles are alike, exactly, and follow the links.

Two sets of sizes m and n have a Jaccard similarity of at least 3/4 only if they share at least
3/7 of m + n shingles. Three facts narrow the search without losing a pair:

1. Order all shingles, those that many documents hold last, the others by hash. Sets that are alike
   share one among the first quarter (plus one) of either, so only documents with such a *key* in
   common are compared. A phrase found in every tenth document hardly ever becomes a key. Equal sets
   are compared once, as one class.
2. Hash the shingles into ``GROUPS`` groups and count. The overlap of two sets is at most the sum
   of the smaller counts. The count vectors of a key's documents form an R-tree, whose boxes
   bound that sum for all documents below, so most pairs are ruled out many at a time.
3. What survives is connected into small blocks. Only there are the shingles themselves compared.

A block or key with very many documents is cut into tiles, and every pair of tiles is a task's
work of its own. No partner or candidate is ever dropped.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.components import components
from fundlens.session import checkpointed, map_batches

SHINGLE = 5
GROUPS = 256
LONG, FINE_GROUPS = 1536, 2048
"""Sets of at least ``LONG`` shingles are counted in more groups: with many shingles to a group, the
counts of unrelated sets look alike. ``FINE_GROUPS`` is a multiple of ``GROUPS``."""
LEAF = 32
TILE = 4096
"""Documents of one key or block that a single task compares with each other."""
COUNTED = 1 << 22
"""Shingles that a task counts at once, those of some thousand documents."""
COMMON = 1 << 17
"""How many of the most common shingles are told apart by their number. Any order finds every link; this
bounds what each task has to know."""


def shingles(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles. Words are told apart by ASCII white space
    and compared without regard to the case of A to Z. Fewer than five words make one shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))], np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    run = h[:len(h) - SHINGLE + 1].copy()
    for k in range(1, SHINGLE):
        run ^= run >> np.uint64(29)
        run *= np.uint64(0xBF58476D1CE4E5B9)
        run += h[k:len(h) - SHINGLE + 1 + k]
    run ^= run >> np.uint64(32)
    run *= np.uint64(0x94D049BB133111EB)
    return np.unique(run ^ run >> np.uint64(29))


def keys(s: np.ndarray, common: np.ndarray, held: np.ndarray) -> np.ndarray:
    """The shingles of which a similar set must share one: all but the last 3/4, plus one. ``common`` are
    shingles, sorted, that come last, in the order of how many documents ``held`` them."""
    if len(common):
        at = np.minimum(np.searchsorted(common, s), len(common) - 1)
        s = s[np.argsort(np.where(common[at] == s, held[at], 0), kind="stable")]
    return s[:len(s) - -(-3 * len(s) // 4) + 1]


def group_counts(s: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    return np.bincount((s % np.uint64(groups)).astype(np.int64), minlength=groups).astype(np.int32)


def packed_counts(s: np.ndarray) -> bytes:
    """The counts, most of them small, compressed: they travel with every key of a document."""
    return zlib.compress(group_counts(s, FINE_GROUPS if len(s) >= LONG else GROUPS).astype("<i4").tobytes(), 1)


def unpacked_counts(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), "<i4")


def enough(overlap: np.ndarray | int, sizes: np.ndarray | int) -> np.ndarray | bool:
    """Whether an overlap makes two sets similar, given the sum of their sizes."""
    return 7 * overlap >= 3 * sizes


class Groups:
    """Which documents of one comparison are connected so far: those with the same label."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def one(self, *members: np.ndarray) -> bool:
        """Whether all given documents are connected with each other."""
        first = self.label[members[0][0]]
        return all((self.label[m] == first).all() for m in members)

    def join(self, i: int, j: int) -> None:
        low, high = sorted((self.label[i], self.label[j]))
        self.label[self.label == high] = low


class RTree:
    """Boxes over count vectors, bulk loaded: documents are halved by size while their sizes are too
    far apart for all to be alike, then along the count that varies most, until ``LEAF`` are left."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, members: np.ndarray):
        self.members = members
        own = counts[members]
        self.high = own.max(0)
        self.least, self.most = int(sizes[members].min()), int(sizes[members].max())
        self.below: tuple[RTree, ...] = ()
        if len(members) > LEAF:
            by = sizes[members] if 3 * self.most > 4 * self.least else own[:, np.argmax(self.high - own.min(0))]
            order = members[np.argsort(by, kind="stable")]
            half = len(order) // 2
            self.below = (RTree(counts, sizes, order[:half]), RTree(counts, sizes, order[half:]))

    def may_match(self, other: RTree) -> bool:
        """Whether any document here could share enough with any document there."""
        sizes = self.least + other.least
        return (enough(min(self.most, other.most), sizes)
                and enough(int(np.minimum(self.high, other.high).sum()), sizes))


def candidate_pairs(counts: np.ndarray, sizes: np.ndarray, groups: Groups,
                    fine: dict[int, np.ndarray] | None = None) -> Iterator[tuple[int, int]]:
    """The pairs whose summed smaller counts reach the overlap they need, also by the ``fine`` counts
    where both have such. Pairs that ``groups`` connects by the time they come up are left out."""
    fine = fine or {}
    root = RTree(counts, sizes, np.arange(len(sizes)))
    waiting = [(root, root)]
    while waiting:
        a, b = waiting.pop()
        if not a.may_match(b) or groups.one(a.members, b.members):
            continue
        if a is b and a.below:  # the halves themselves come first: they may connect all there is
            waiting += [a.below, (a.below[1], a.below[1]), (a.below[0], a.below[0])]
        elif a.below or b.below:
            split, other = (a, b) if len(a.members) >= len(b.members) else (b, a)
            waiting += [(child, other) for child in split.below]
        else:
            bound = np.minimum(counts[a.members][:, None], counts[b.members][None]).sum(2)
            fit = enough(bound, sizes[a.members][:, None] + sizes[b.members][None])
            left, right = np.nonzero(np.triu(fit, 1) if a is b else fit)
            for i, j in zip(a.members[left].tolist(), b.members[right].tolist()):
                if groups.label[i] != groups.label[j] and (i not in fine or j not in fine or enough(
                        int(np.minimum(fine[i], fine[j]).sum()), int(sizes[i] + sizes[j]))):
                    yield i, j


def tiled(rows: DataFrame, group: str, node: str) -> DataFrame:
    """Add ``tile``: rows of a large group are dealt into tiles of about ``TILE`` and repeated for
    every pair of tiles they take part in; a group that fits has the one tile 0."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / TILE).cast("int").alias("_tiles"))
    own = F.pmod(F.xxhash64(node), F.col("_tiles")).cast("int")
    partner = lambda t: F.least(own, t) * F.col("_tiles") + F.greatest(own, t)
    return (rows.join(sizes, group)
            .withColumn("tile", F.explode(F.transform(F.sequence(F.lit(0), F.col("_tiles") - 1), partner)))
            .drop("_tiles"))


def compare_groups(rows: DataFrame, group: list[str], compare: Callable[[list[dict]], Iterator[tuple[int, int]]]) -> DataFrame:
    """``a, b`` for the links that ``compare`` finds among the rows of each group. Groups are read
    one after the other from sorted partitions, so that millions of small ones cost little."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(held: list[dict]) -> pa.RecordBatch:
            pairs = list(compare(held)) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and any(held[0][g] != row[g] for g in group):
                    yield linked(held)
                    held = []
                held.append(row)
        yield linked(held)
    ordered = rows.repartition(*group).sortWithinPartitions(*group)
    return map_batches(ordered, run, "a bigint, b bigint")


def _possible(rows: list[dict]) -> Iterator[tuple[int, int]]:
    """Links that connect what sizes and count vectors can't rule out."""
    rows = sorted(rows, key=lambda r: r["size"])
    sizes = np.array([r["size"] for r in rows])
    near = 3 * sizes[1:] <= 4 * sizes[:-1]
    partnered = np.append(near, False) | np.append(False, near)  # the next smaller or larger is near in size
    rows, sizes = [r for r, p in zip(rows, partnered) if p], sizes[partnered]
    if not rows:
        return
    given = [unpacked_counts(r["counts"]) for r in rows]
    counts = np.stack([c.reshape(-1, GROUPS).sum(0, dtype=np.int32) for c in given])
    groups = Groups(len(rows))
    for i, j in candidate_pairs(counts, sizes, groups, {i: c for i, c in enumerate(given) if len(c) > GROUPS}):
        groups.join(i, j)
        yield rows[i]["node"], rows[j]["node"]


def _similar(rows: list[dict]) -> Iterator[tuple[int, int]]:
    """Links that connect what is similar. Pairs already connected need no comparison."""
    sets = [shingles(r["text"]) for r in rows]
    groups = Groups(len(rows))
    for i, j in candidate_pairs(np.stack([group_counts(s) for s in sets]), np.array([len(s) for s in sets]), groups):
        shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if enough(shared, len(sets[i]) + len(sets[j])):
            groups.join(i, j)
            yield rows[i]["node"], rows[j]["node"]


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles of all texts, sorted, and about how many documents hold each. Every text is
    counted; a shingle found only once to three times among some thousand documents isn't common there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.empty(0, np.uint64), np.empty(0, np.int64))
            return pa.RecordBatch.from_arrays([pa.array(found[n > 3].view(np.int64)), pa.array(n[n > 3])], ["key", "n"])
        sets, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                sets.append(shingles(text.as_py()))
                size += len(sets[-1])
                if size >= COUNTED:
                    yield counted(sets)
                    sets, size = [], 0
        yield counted(sets)
    counts = map_batches(docs.select("text"), run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    most = counts.orderBy(F.desc("n"), "key").limit(COMMON).toArrow()
    common, held = most["key"].to_numpy().view(np.uint64), most["n"].to_numpy()
    order = np.argsort(common)
    return common[order], held[order]


def _summaries(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, keys, counts`` of every row."""
    common, held = common_shingles(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                sets = [shingles(t.as_py()) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([keys(s, common, held).view(np.int64) for s in sets], pa.list_(pa.int64())),
                    pa.array([packed_counts(s) for s in sets], pa.binary())],
                    ["doc_id", "n_shingles", "digest", "keys", "counts"])
    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), run,
                       "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>, counts binary")


def _common_keys(keyed: DataFrame) -> DataFrame:
    """The rows of ``keyed`` (``node, key``) whose key another row has too. Most keys have one
    document and end here, after the only shuffle that all keys take part in."""
    same = Window.partitionBy("key").orderBy("node")
    other = F.coalesce(F.lag("node").over(same), F.lead("node").over(same))
    return keyed.withColumn("_other", other).filter("_other is not null").drop("_other")


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``):
    the component is the smallest ``doc_id`` reachable over links between similar documents.

    A text without words, null included, has no shingles and is linked with nothing. Rows with
    the same id count as one document: what any of them links to, all do. Rows without an id
    get no component.
    """
    every = checkpointed(_summaries(docs).withColumn("row", F.monotonically_increasing_id()))
    filled = every.filter("n_shingles > 0 and doc_id is not null")
    first = F.min(F.struct("doc_id", "row"))
    classes = checkpointed(filled.groupBy("digest").agg(first.alias("_first"))
                           .select("digest", F.col("_first.doc_id").alias("node"), F.col("_first.row").alias("row")))
    nodes = filled.join(classes.drop("digest"), "row")

    common = checkpointed(_common_keys(nodes.select("node", F.explode("keys").alias("key"))))
    # Keys with the same documents behind them are one comparison.
    alike = (common.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high"),
                                       F.bit_xor(F.xxhash64("node")).alias("who"))
             .filter("low < high").groupBy("n", "low", "high", "who").agg(F.min("key").alias("key")).select("key"))
    compared = checkpointed(common.join(alike, "key"))
    counted = nodes.select("node", F.col("n_shingles").alias("size"), "counts")
    shared = tiled(compared, "key", "node").join(counted, "node")
    blocks = components(compare_groups(shared, ["key", "tile"], _possible))

    texts = docs.select(F.col("doc_id").cast("bigint").alias("node"), "text").join(blocks, "node")
    links = compare_groups(tiled(texts, "component", "node"), ["component", "tile"], _similar)
    found = components(links).withColumnRenamed("component", "_least")

    by_class = classes.join(found, "node", "left").select("digest", F.coalesce("_least", "node").alias("component_id"))
    members = filled.select("doc_id", "n_shingles", "digest").join(by_class, "digest").drop("digest")
    return members.unionByName(every.filter("n_shingles = 0 or doc_id is null")
                               .select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def one_per_component(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that a similar one with a smaller id stands for. Rows
    without words or without an id stay."""
    linked = link_documents(docs).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(linked, "doc_id", "left_anti").select(*docs.columns)
