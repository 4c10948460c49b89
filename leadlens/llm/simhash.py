"""Near-duplicate documents by SimHash: close fingerprints are found with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.components import connected_components
from leadlens.llm.staging import read_table, staged

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Shingles whose bits are counted at once, which bounds memory for very long texts.
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles.

    Words are separated by ASCII white space and A-Z count as a-z.  A bit is
    set when more than half of the shingles' hashes have it.  A text of fewer
    words is one shingle; no text and a text without words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _SHINGLES_AT_ONCE):
        part = words[at : at + _SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


class BKTree:
    """Fingerprints in a tree: a child hangs on the edge that bears its Hamming distance to the parent."""

    def __init__(self, root: int):
        self.root = root
        self.children: dict[int, dict[int, int]] = {root: {}}

    def add(self, value: int) -> None:
        node = self.root
        while node != value:
            edges, distance = self.children[node], (node ^ value).bit_count()
            if distance not in edges:
                edges[distance] = value
                self.children[value] = {}
                return
            node = edges[distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Fingerprints at most ``radius`` bits from ``value``; only edges that can lead to one are followed."""
        todo = [self.root]
        while todo:
            node = todo.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            edges = self.children[node]
            if edges:
                todo.extend(edges[d] for d in range(distance - radius, distance + radius + 1) if d in edges)


def _joined(members: list[tuple[int, int]], radius: int) -> Iterator[tuple[int, int]]:
    """Links that hold together all members of one shard within ``radius`` bits of each other.

    ``members`` are (fingerprint, id).  Of several links between the same
    texts only those that join two groups are given, so a shard of n
    fingerprints gives fewer than n links.
    """
    leader, ids = {}, dict(members)

    def find(x: int) -> int:
        while leader.setdefault(x, x) != x:
            leader[x] = x = leader[leader[x]]
        return x

    tree = BKTree(members[0][0])
    for value, own in members[1:]:
        for near in tree.within(value, radius):
            a, b = find(value), find(near)
            if a != b:
                leader[a] = b
                yield own, ids[near]
        tree.add(value)


def _search_shards(radius: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for b in batches:
                yield from zip(*(b.column(i).to_pylist() for i in range(3)))

        found: list[tuple[int, int]] = []
        for _, shard in groupby(rows(), key=lambda r: r[0]):
            members = [(value & 0xFFFFFFFFFFFFFFFF, own) for _, value, own in shard]
            if len(members) > 1:
                found.extend(_joined(members, radius))
            if len(found) > 50_000:
                yield _pairs(found)
                found = []
        yield _pairs(found)

    return search


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the ids of all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has one row (value, id) per distinct fingerprint.  The 64 bits
    are cut into ``max_bits`` + 2 blocks: two fingerprints within reach agree on
    at least two whole blocks, so each pair of blocks keys a set of shards, and
    each shard gets its own BK-tree.  Trees of all shards have no size bound
    that would let them be broadcast; fingerprints travel to their shards.
    """
    blocks = max_bits + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(masks, 2))]
    keys = F.array([F.xxhash64(F.lit(i), F.col("value").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    shards = prints.select(F.explode(keys).alias("shard"), "value", "id")
    return shards.repartition("shard").sortWithinPartitions("shard", "value").mapInArrow(
        _search_shards(max_bits), "a long, b long"
    )


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in b.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(values.view(np.int64))], ["doc_id", "value"])

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    the component is the smallest doc_id reachable over links.  Documents
    without words all have fingerprint zero and are linked like any others.
    An empty table gives an empty result; a null doc_id keeps its row and
    never names a component.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = staged(ids.mapInArrow(_fingerprints(shingle_words), "doc_id long, value long"), "fingerprints")
    distinct = prints.groupBy("value").agg(F.min("doc_id").alias("id"))
    joined = connected_components(fingerprint_links(distinct.where("id IS NOT NULL"), max_bits))
    classes = distinct.join(joined, distinct["id"] == joined["node"], "left").select(
        F.col("value").alias("class"), F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(classes, prints["value"] == classes["class"]).select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without the documents that are near-duplicates of one with a smaller doc_id.

    Rows without an id can't be told apart and stay; of rows that share an id
    and a group, all stay.
    """
    later = near_duplicates(docs, shingle_words, max_bits).where("doc_id > component_id").select(F.col("doc_id").alias("_later"))
    return docs.join(later, docs["doc_id"] == later["_later"], "left_anti")


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of every document of the source."""
    return near_duplicates(read_table(spark, source_dir, "documents", "doc_id", "text"))
