"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, and similar texts differ in few of them. Fingerprints are dealt
to shards by parts of their bits, chosen so that two close ones always meet in a shard. Each
shard is a BK-tree: a node's children are keyed by their Hamming distance to it, so a search
follows only the edges within the radius. Searching also skips subtrees that are
already linked to the fingerprint in hand, so a large group of copies costs no more
than as many scattered documents, and only one link per fingerprint leaves a shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionwatch.operators.components import connected_components
from versionwatch.operators.skew import lookup
from versionwatch.session import checkpointed

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 64  # fingerprints that meet in a shard by chance, at most, on average
PAIRS_AT_ONCE = 1_000_000


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text: each bit is the majority among its shingles' hashes.

    A-Z count as lower case. A text shorter than a shingle is one shingle; without words it is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_key, fingerprint`` (a hash of the text and a signed long) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([simhash(t, shingle_words) for t in batch.column(2).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes.view(np.int64))], ["doc_id", "text_key", "fingerprint"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    schema = texts.select("doc_id", "text_key", F.lit(0).cast("long").alias("fingerprint")).schema
    return texts.mapInArrow(run, schema)


class ShardTrees:
    """The BK-trees of many shards, built and searched together as flat arrays."""

    def __init__(self, shard: np.ndarray, codes: np.ndarray):
        self.codes, n = codes, len(codes)
        self.parent = np.full(n, -1)
        self.root = np.empty(n, dtype=np.int64)
        self.levels: list[np.ndarray] = []
        keys = [np.empty(0, dtype=np.int64)]
        nodes = [np.empty(0, dtype=np.int64)]
        rest, group = np.arange(n), np.unique(shard, return_inverse=True)[1].astype(np.int64)
        while len(rest):
            order = np.argsort(group, kind="stable")
            rest, group = rest[order], group[order]
            first = np.r_[True, group[1:] != group[:-1]]
            top = rest[first]  # the first of each group becomes a node, the others go below it
            above = top[np.cumsum(first) - 1]
            if self.levels:
                self.parent[top] = group[first] // 65
                keys.append(group[first])
                nodes.append(top)
            else:
                self.root[rest] = above
            self.levels.append(top)
            rest, above = rest[~first], above[~first]
            group = above * 65 + np.bitwise_count(codes[rest] ^ codes[above])
        keys, nodes = np.concatenate(keys), np.concatenate(nodes)
        order = np.argsort(keys)
        self.child_keys, self.children = keys[order], nodes[order]

    def _uniform(self, label: np.ndarray) -> np.ndarray:
        """For each node the label that its whole subtree has, or -1."""
        low, high = label.copy(), label.copy()
        for nodes in reversed(self.levels[1:]):
            np.minimum.at(low, self.parent[nodes], low[nodes])
            np.maximum.at(high, self.parent[nodes], high[nodes])
        return np.where(low == high, low, -1)

    def components(self, radius: int) -> np.ndarray:
        """For each code the index of its component's first code; links span ``radius`` bits or fewer."""
        label = np.arange(len(self.codes))
        queries = np.random.default_rng(0).permutation(len(self.codes))
        done, size = 0, 64
        while done < len(queries):
            uniform = self._uniform(label)
            now = queries[done : done + size]
            stack = [(now, self.root[now])]
            links = []
            while stack:
                q, node = stack.pop()
                if len(q) > PAIRS_AT_ONCE:
                    stack.append((q[PAIRS_AT_ONCE:], node[PAIRS_AT_ONCE:]))
                    q, node = q[:PAIRS_AT_ONCE], node[:PAIRS_AT_ONCE]
                distance = np.bitwise_count(self.codes[q] ^ self.codes[node]).astype(np.int64)
                near = (distance <= radius) & (label[q] != label[node])
                links.append(np.stack([q[near], node[near]]))
                low = np.searchsorted(self.child_keys, node * 65 + np.maximum(distance - radius, 0))
                count = np.searchsorted(self.child_keys, node * 65 + np.minimum(distance + radius, 64), "right") - low
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                q, node = np.repeat(q, count), self.children[at]
                open_ = uniform[node] != label[q]
                if open_.any():
                    stack.append((q[open_], node[open_]))
            label = merged(label, np.concatenate(links, axis=1))
            done, size = done + size, size * 2
        return label


def merged(label: np.ndarray, links: np.ndarray) -> np.ndarray:
    """``label`` (each component's smallest index) after joining the components of ``links``."""
    while True:
        a, b = label[links[0]], label[links[1]]
        apart = a != b
        if not apart.any():
            return label
        links = links[:, apart]
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(label, label[label]):
            label = label[label]


def _masks(n_codes: int, radius: int) -> list[int]:
    """Bit masks such that codes within ``radius`` bits agree on at least one of them.

    The 64 bits are cut into more parts than ``radius``, so at least the surplus parts are untouched.
    More codes need more parts, which keep more bits in common and so keep shards small.
    """
    parts = radius + 1
    while n_codes > SHARD_SIZE * 2 ** (64 * (parts - radius) // parts) and parts < radius + 4:
        parts += 1
    cuts = [64 * i // parts for i in range(parts + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, parts - radius)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(codes: DataFrame, n_codes: int, radius: int = MAX_DISTANCE) -> DataFrame:
    """``a, b``: links that connect all of the distinct ``fingerprint`` values within ``radius`` bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if len(b)]
        if not parts:
            return
        shard, code = (np.concatenate(column) for column in zip(*parts, strict=True))
        label = ShardTrees(shard, code.view(np.uint64)).components(radius)
        linked = np.flatnonzero(label != np.arange(len(label)))
        yield pa.RecordBatch.from_arrays([pa.array(code[linked]), pa.array(code[label[linked]])], ["a", "b"])

    shards = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(_masks(n_codes, radius))])
    dealt = codes.select(F.explode(shards).alias("shard"), "fingerprint").repartition("shard")
    return dealt.mapInArrow(run, "a long, b long").distinct()


def _groups(found: DataFrame, radius: int) -> tuple[DataFrame, DataFrame]:
    """``(codes, firsts)``: each fingerprint's ``component`` and each component's ``first`` row.

    ``first`` holds ``doc_id`` and ``text_key``. Rows without ``doc_id`` come last, so they
    are first only in components that have no other rows.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    codes = checkpointed(found.groupBy("fingerprint").agg(first, F.count(F.lit(1)).alias("n")))
    groups = connected_components(near_links(codes.select("fingerprint"), codes.count(), radius))
    grouped = codes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = checkpointed(grouped.withColumn("component", F.coalesce("component", "fingerprint")))
    return grouped, checkpointed(grouped.groupBy("component").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("n_codes")))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    Documents whose fingerprints differ in ``radius`` bits or fewer are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts without words
    (NULL, empty) have fingerprint 0 and are linked like any other. Repeated rows share
    their component; a row without ``doc_id`` never names one; an empty table gives an empty one.
    """
    found = checkpointed(fingerprints(docs, shingle_words))
    grouped, firsts = _groups(found, radius)
    firsts = firsts.select("component", F.col("first.doc_id").alias("component_id"), "n_codes")
    named = lookup(grouped.select("component", "fingerprint", "n"), firsts, ["component"], "n_codes", ["fingerprint"])
    return lookup(found.drop("text_key"), checkpointed(named.select("fingerprint", "component_id", "n")), ["fingerprint"], "n", ["doc_id"])


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with only the first document, by ``doc_id``, of each group of near duplicates.

    Every group keeps one row, also one whose rows have no ``doc_id`` or share it with
    other groups: a row is known by its id and its text.
    """
    _, firsts = _groups(checkpointed(fingerprints(docs, shingle_words)), radius)
    keys = ["id_key", "text_key"]  # never NULL, unlike the id
    kept = firsts.select(F.xxhash64("first.doc_id").alias(keys[0]), F.col("first.text_key").alias(keys[1]))
    keyed = docs.select(F.xxhash64("doc_id").alias(keys[0]), F.xxhash64("text").alias(keys[1]), F.struct("*").alias("row"))
    return keyed.join(kept, keys, "left_semi").dropDuplicates(keys).select("row.*")
