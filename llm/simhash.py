"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

Two fingerprints of 64 bits that differ in three bits or fewer differ in at most one bit of
their upper or of their lower half. So there is a vantage-point tree for either half: each
node splits the fingerprints by their Hamming distance from a vantage point, and a
fingerprint also visits the other branch only where the triangle inequality allows a
neighbour there. The leaves are the shards; they are searched exactly, on all 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.operators.graph import connected_components
from custpulse.sources.tables import read_table
from llm.common import id_key, map_rows, real_id, staged

SEED, SHINGLE, MAX_BITS = 42, 3, 3
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Fingerprints in a shard, and those a task compares with as many others at once.
SHARD = 2_000
SAMPLE = 50_000


def simhash(text: str | None, size: int = SHINGLE) -> int:
    """The fingerprint, unsigned: a bit is 1 if it is in over half of the shingles' hashes."""
    from xxhash import xxh64_intdigest
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()][:max(1, len(words) - size + 1)]
    stops = (ends - 1)[min(size, len(words)) - 1:].tolist()
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, stops)), "<u8", len(starts))
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little")
        total += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


class VantageTree:
    """Splits the numbers ``sample`` by distance from vantage points, so that shards of
    ``population`` such numbers have about ``shard`` each."""

    def __init__(self, sample: np.ndarray, population: int, shard: int = SHARD, reach: int = 1):
        self.reach, self.leaves = reach, 0
        self.rng = np.random.default_rng(5)
        self.least = max(16, shard * len(sample) / max(population, 1))
        self.root = self._split(sample)

    def _split(self, own: np.ndarray):
        best = None
        if len(own) > self.least:
            for vantage in self.rng.choice(own, 8):
                share = np.bincount(np.bitwise_count(own ^ vantage), minlength=66) / len(own)
                inside = np.cumsum(share)
                for radius in np.flatnonzero((inside > 0.3) & (inside < 0.7)):
                    shared = share[max(0, radius - self.reach + 1):radius + self.reach + 1].sum()
                    if shared < 0.5 and (best is None or shared < best[0]):
                        best = shared, vantage, int(radius)
        if best is None:
            self.leaves += 1
            return self.leaves - 1
        near = np.bitwise_count(own ^ best[1]) <= best[2]
        return best[1], best[2], self._split(own[near]), self._split(own[~near])

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(index, leaf, home): the leaf each point belongs to, and those of earlier leaves
        where it may have a neighbour. Of two neighbours in different leaves, the one in
        the later leaf so meets the other."""
        found = []

        def walk(node, index, home):
            if not len(index):
                return
            if not isinstance(node, tuple):
                found.append((index, np.full(len(index), node), home))
                return
            vantage, radius, inner, outer = node
            distance = np.bitwise_count(points[index] ^ vantage).astype(np.int64)
            near = distance <= radius
            for side, branch in ((near, inner), (~near, outer)):
                visit = side | (np.abs(2 * distance - 2 * radius - 1) < 2 * self.reach)
                walk(branch, index[visit], home[visit] & side[visit])

        walk(self.root, np.arange(len(points)), np.ones(len(points), bool))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        index, leaf, home = (np.concatenate(x) for x in zip(*found))
        own = np.zeros(len(points), np.int64)
        own[index[home]] = leaf[home]
        kept = leaf <= own[index]
        return index[kept], leaf[kept], home[kept]


def link_near(points: np.ndarray, left: np.ndarray, right: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each of ``points`` the root of its group, when those at ``left`` are linked to
    those at ``right`` within ``max_bits``. Pairs are joined block by block, never listed."""
    root = np.arange(len(points))
    for i in range(0, len(left), 256):
        rows = left[i:i + 256]
        a, b = np.nonzero(np.bitwise_count(points[rows][:, None] ^ points[right][None, :]) <= max_bits)
        a, b = root[rows[a]], root[right[b]]
        new = a != b
        for x, y in set(zip(np.minimum(a, b)[new].tolist(), np.maximum(a, b)[new].tolist())):
            while root[x] != x:
                x = int(root[x])
            while root[y] != y:
                y = int(root[y])
            root[max(x, y)] = min(x, y)
        while (root[root] != root).any():
            root = root[root]
    return root


def _links(max_bits: int):
    def search(group: pa.Table) -> pa.Table:
        points = group["fp"].to_numpy().view(np.uint64)
        doc, side = group["doc"].to_numpy(), group["side"].to_numpy()
        order = np.argsort(doc, kind="stable")
        points, doc, side = points[order], doc[order], side[order]
        # Sides: 0 lives here, 1 visits; 2 and 3 are two parts of a shard cut into several.
        left = np.flatnonzero(side == (2 if side.max(initial=0) > 1 else 0))
        right = np.flatnonzero(side == 3) if side.max(initial=0) > 1 else np.arange(len(side))
        root = link_near(points, left, right, max_bits)
        child = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"u": doc[child], "v": doc[root[child]]})

    return search


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, shard: int = SHARD) -> DataFrame:
    """(u, v): links between distinct fingerprints (columns fp, doc), enough to connect all
    that are linked by chains of pairs within ``max_bits``, which may be 3 at most."""
    if max_bits > 3:
        raise ValueError("two halves find pairs of up to 3 bits")
    population = prints.count()
    # The sample only places the cuts; every fingerprint is routed and compared.
    sample = np.array([r.fp for r in prints.select("fp").orderBy(F.xxhash64("fp")).limit(SAMPLE).collect()],
                      np.int64).view(np.uint64)
    shifts = (np.uint64(32), np.uint64(0))
    trees = [VantageTree((sample >> s).astype(np.uint32), population, shard) for s in shifts]

    def route(rows: dict) -> dict:
        fp, doc = np.array(rows["fp"], np.int64), np.array(rows["doc"], np.int64)
        out = []
        for t, (tree, s) in enumerate(zip(trees, shifts)):
            index, leaf, home = tree.route((fp.view(np.uint64) >> s).astype(np.uint32))
            out.append((fp[index], doc[index], 2 * leaf + t, np.where(home, 0, 1)))
        return dict(zip(("fp", "doc", "leaf", "side"), map(np.concatenate, zip(*out))))

    routed = staged(map_rows(prints.select("fp", "doc"), "fp long, doc long, leaf long, side int", route), "routed")
    # A shard that the cuts can't make small (a ball of near copies) is cut into parts by
    # hash, and each pair of parts is compared by another task. One row for each leaf.
    parts = (routed.groupBy("leaf").count()
             .select("leaf", F.ceil(F.col("count") / (8 * shard)).cast("int").alias("parts")))
    part = F.pmod(F.hash("fp"), F.col("parts"))
    dealt = (routed.join(F.broadcast(parts), "leaf").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("fp", "doc", "leaf", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                     F.when(F.col("part") == F.col("other"), F.col("side"))
                     .when(F.col("part") < F.col("other"), 2).otherwise(3).cast("int").alias("side")))
    return dealt.groupBy("leaf", "i", "j").applyInArrow(_links(max_bits), "u long, v long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fp, component_id) for each row of ``docs``.

    Words are runs without ASCII white space, A-Z in lower case. Texts within ``max_bits``
    are linked, directly or by chains; ``component_id`` is the smallest id of the group.
    Null, empty and blank texts have fingerprint 0, which links like any other. A null id
    comes before all others; repeated rows are in one group."""
    def prints(rows: dict) -> dict:
        return {"doc": rows["doc"],
                "fp": np.array([simhash(t, shingle) for t in rows["text"]], np.uint64).view(np.int64)}

    made = staged(map_rows(docs.select(id_key(id_col).alias("doc"), F.col(text_col).alias("text")),
                           "doc long, fp long", prints), "fingerprints")
    # Copies share a fingerprint; the smallest id stands for them.
    distinct = staged(made.groupBy("fp").agg(F.min("doc").alias("doc")), "distinct-fingerprints")
    linked = connected_components(staged(near_links(distinct, max_bits), "links"))
    groups = staged(distinct.join(linked, distinct.doc == linked.vertex, "left")
                    .select("fp", F.coalesce("component", "doc").alias("component")), "groups")
    return made.join(groups, "fp").select(real_id("doc").alias("doc_id"), "fp",
                                          real_id("component").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
