"""Document fingerprints made of a text's most improbable passages.

Every window of ``WINDOW`` bytes has an entropy. Windows whose entropy is far from that of
ordinary text are rare, so they say most about where a text comes from. The rarest window of
each neighbourhood is inserted in a Bloom filter, and after ``FEATURES`` insertions the next
filter begins. Two fingerprints are compared by the bits that their filters share beyond chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

WINDOW = 32
TYPICAL_BITS = 3.45  # mean entropy of a window of ordinary prose
LEAST_BITS = 2.0  # windows of one or few repeated characters say nothing
MIN_WINS = 8  # neighbourhoods in which a window has to be the rarest
SHORT_TEXT = 128  # up to so many bytes there are too few windows to choose from
SHORT_RUN = 8
FILTER_BITS = 2048
HASH_BITS = 11
HASHES = 5
FEATURES = 128

BLOCK_BYTES = 1 << 20  # texts are processed together up to about this size

_COUNTS = np.arange(WINDOW + 1)
_SUMS = (_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 1000).round().astype(np.int64)
_STEPS = np.diff(_SUMS)


def _entropy_sums(data: np.ndarray) -> np.ndarray:
    """1000 times the sum of c log2 c over the byte counts c of every window.

    Sliding by one byte changes two counts, so the sums follow from how often each byte occurs
    just before and just after its own position.
    """
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    start = _SUMS[np.bincount(data[:WINDOW])].sum()
    return start + np.r_[0, np.cumsum(_STEPS[before[WINDOW:]] - _STEPS[after[: len(data) - WINDOW]])]


def _selected(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The texts joined, and where the windows begin that are the rarest around them, within one text."""
    joined = b"".join(texts)
    sums = _entropy_sums(np.frombuffer(joined, dtype=np.uint8))
    typical, most = (1000 * WINDOW * (np.log2(WINDOW) - bits) for bits in (TYPICAL_BITS, LEAST_BITS))
    rarity = np.where(sums > most, 0, np.abs(sums - typical)).astype(np.int64)
    key = ((1 << 20) - rarity << 40) | np.arange(len(sums))  # smaller is rarer, then further left
    span = 1
    while span < WINDOW:
        key = np.minimum(key[:-span], key[span:])
        span *= 2
    ends = np.cumsum([len(t) for t in texts])
    across = (ends[:-1, None] - np.arange(1, 2 * WINDOW - 1)).ravel()  # neighbourhoods that reach into the next text
    key[across[across < len(key)]] = -1
    turns = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))  # winners come in order of position
    wins = np.diff(np.append(turns, len(key)))
    winners = key[turns[wins >= MIN_WINS]]
    return joined, winners[winners >= 0] & ((1 << 40) - 1)


def _features(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The selected windows of all texts in order, and how many each text has.

    A short text has all its runs of a few bytes.
    """
    long = [t for t in texts if len(t) > SHORT_TEXT]
    joined, at = _selected(long) if long else (b"", np.empty(0, np.int64))
    counts = iter(np.diff(np.searchsorted(at, np.cumsum([0, *map(len, long)]))).tolist())
    windows = iter([joined[p : p + WINDOW] for p in at.tolist()])
    found, sizes = [], []
    for text in texts:
        if len(text) > SHORT_TEXT:
            # A text that repeats itself all the time has no rare windows; it has few different ones.
            own = list(islice(windows, next(counts))) or sorted({text[p : p + WINDOW] for p in range(len(text) - WINDOW + 1)})
        else:
            own = [text[p : p + SHORT_RUN] for p in range(max(len(text) - SHORT_RUN, 0) + bool(text))]
        found += own
        sizes.append(len(own))
    return found, np.array(sizes, dtype=np.int64)


def fingerprints(texts: list[bytes]) -> list[bytes]:
    """The chained filters of each text, ``FILTER_BITS / 8`` bytes each; empty for an empty text."""
    prints: list[bytes] = []
    for block in _blocks(texts):
        found, sizes = _features(block)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
        chains = -(-sizes // FEATURES)
        first = np.cumsum(chains) - chains
        within = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        row = np.repeat(first, sizes) + within // FEATURES
        filters = np.zeros((chains.sum(), FILTER_BITS), dtype=bool)
        for i in range(HASHES):
            filters[row, (hashes >> np.uint64(i * HASH_BITS)) & np.uint64(FILTER_BITS - 1)] = True
        packed = np.packbits(filters, axis=1)
        prints += [packed[a : a + n].tobytes() for a, n in zip(first, chains, strict=True)]
    return prints


def _blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def likeness(a: bytes, b: bytes) -> float:
    """From 0 to 1: how much of the smaller fingerprint is found in the other; 1 if both are equal.

    Each filter of the smaller one counts with its best partner, by shared bits less those
    expected by chance, as a part of the most that could be shared.
    """
    if a == b or not a or not b:
        return float(a == b)
    few, many = sorted((a, b), key=lambda f: (len(f), f))
    few, many = (np.unpackbits(np.frombuffer(f, np.uint8)).reshape(-1, FILTER_BITS).astype(np.float32) for f in (few, many))
    sizes, weights = many.sum(axis=1), few.sum(axis=1)
    total = 0.0
    for at in range(0, len(few), 64):
        size = weights[at : at + 64, None]
        chance = size * sizes / FILTER_BITS
        best = (few[at : at + 64] @ many.T - chance) / np.maximum(np.minimum(size, sizes) - chance, 1)
        total += float((best.max(axis=1).clip(0, 1) * size[:, 0]).sum())
    return min(1.0, total / float(weights.sum()))


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def with_next(docs: DataFrame, order: str = "doc_id") -> DataFrame:
    """``docs`` (``doc_id, text``) dealt into ranges of descending ``order``, sorted, each range
    ending with the first row of the next one (``ahead`` is true) and the last with the very first.

    Range limits are values of the column itself, found in one pass over that column alone.
    """
    spark = docs.sparkSession
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keyed = docs.withColumn("place", F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 63))))
    limits = keyed.agg(F.percentile_approx("place", [i / n for i in range(1, n)] or [1.0], F.lit(10_000)), F.max("place")).first()
    firsts = np.unique([*(limits[0] or []), *([] if limits[1] is None else [limits[1]])]).astype(np.int64)

    @F.pandas_udf("long")
    def range_of(place: pd.Series) -> pd.Series:
        """Twice the number of the range, plus one for the value that leads it."""
        at = np.searchsorted(firsts, place.to_numpy())
        return pd.Series(2 * at + (firsts[at] == place.to_numpy()))

    n = max(1, len(firsts))
    number = F.shiftright("found", 1).cast("int")
    own = F.struct(number.alias("range"), F.lit(False).alias("ahead"))
    copy = F.when(F.col("found") % 2 == 1, F.struct(((number + 1) % n).alias("range"), F.lit(True).alias("ahead")))
    dealt = keyed.withColumn("found", range_of("place")).withColumn("at", F.explode(F.array_compact(F.array(own, copy))))
    rows = dealt.select("doc_id", "text", "place", "at.range", "at.ahead").repartitionById(n, F.col("range"))
    return rows.sortWithinPartitions("range", "ahead", F.desc("place"), F.xxhash64("text")).select("doc_id", "text", "range", "ahead")


def edit_report(docs: DataFrame) -> DataFrame:
    """How well fingerprints survive an edit, for every document.

    The edit replaces the last third of a text by the beginning of the next document's, in
    descending order of ``doc_id``; after the last comes the first. Returns ``doc_id, n_chars``,
    the ``edited`` text's SHA-256, both fingerprints (hexadecimal) and their likeness
    ``near_edited``, and ``near_next``, the likeness to the next document. NULL is an empty text and
    has an empty fingerprint; rows without ``doc_id`` come last; repeated rows follow each other.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = []  # the row whose next one is still to come
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            texts = [t or "" for t in columns[1]]
            prints = fingerprints([t.encode() for t in texts])
            rows = last + list(zip(columns[0], texts, prints, columns[2], columns[3], strict=True))
            last = rows[-1:]
            pairs = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if a[3] == b[3] and not a[4]]
            changed = [edited(a[1], b[1]).encode() for a, b in pairs]
            out = [
                (a[0], len(a[1]), hashlib.sha256(text).hexdigest(), a[2].hex(), own.hex(), likeness(a[2], own), likeness(a[2], b[2]))
                for (a, b), text, own in zip(pairs, changed, fingerprints(changed), strict=True)
            ]
            values = zip(*out, strict=True) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], names)

    rows = with_next(docs.select("doc_id", "text"))
    empty = {"n_chars": F.lit(0).cast("long"), **{c: F.lit("") for c in names[2:5]}, "near_edited": F.lit(0.0), "near_next": F.lit(0.0)}
    schema = rows.select("doc_id", *[v.alias(k) for k, v in empty.items()]).schema
    types = to_arrow_schema(schema).types
    return rows.mapInArrow(report, schema)
