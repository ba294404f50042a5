"""Removal of passages that also occur in earlier documents, by families of suffix arrays.

A window is the first ``length`` bytes of a suffix. Windows meet in buckets chosen by their
anchor, the 8-byte string in them with the smallest hash: equal windows have equal anchors,
and neighbouring windows mostly share one, so they travel together as one short run of text.
In a bucket, documents arrive in batches by ascending id. Each batch gets a suffix array
(of its windows' 64-bit hashes, so that equal windows are neighbours), is merge-scanned
against the levels of earlier batches and becomes a level itself; levels of like size are merged,
so there are only logarithmically many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 50
ANCHOR = 8
BLOCK_BYTES = 1 << 20
SEND_BYTES = 16 << 20  # text that a task gathers before it sends runs to the buckets
BATCH_WINDOWS = 1 << 19
BUCKETS_PER_PARTITION = 8  # keeps a bucket to a few million windows
MIX = tuple(np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0x9FB21C651E98DF25))


def _words(data: bytes, at: int = 0) -> np.ndarray:
    """The 8 bytes from every position on, as integers; ``data`` needs 8 spare bytes at the end."""
    return np.ndarray((len(data) - 8 - at,), dtype="<u8", buffer=data, offset=at, strides=(1,))


def anchored_runs(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: ``text number, start, end, anchor hash``.

    A run covers the bytes from its first window's start to its last one's end. Every window
    of ``length`` bytes lies in exactly one run, which depends on nothing but its text.
    """
    sizes = np.array([len(t) for t in texts])
    starts, joined = np.cumsum(sizes) - sizes, b"".join([*texts, bytes(8)])
    mixed = _words(joined) * MIX[0]
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX[1]
    least = (mixed & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(mixed), dtype=np.uint64)
    width, span = length - ANCHOR + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - width + span], least[width - span :])[: max(len(joined) - 8 - length + 1, 0)]
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    inside = np.arange(len(least)) + length <= (starts + sizes)[owner]
    turn = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])][: len(least)])
    last = np.r_[turn[1:], len(least)] - 1
    good = inside[turn]
    turn, last = turn[good], last[good]
    anchor = mixed[(least[turn] & np.uint64(0xFFFFFFFF)).astype(np.int64)] * MIX[2]
    number = owner[turn]
    return number, turn - starts[number], last + length - starts[number], anchor >> np.uint64(20)


class SuffixFamily:
    """Suffix arrays of batches that arrive by ascending document, in geometrically growing levels."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Which of the new ``windows`` also occur in an earlier document; ``docs`` must ascend."""
        order = np.argsort(windows)
        ranked = windows[order]
        new = np.r_[True, ranked[1:] != ranked[:-1]][: len(ranked)]
        group = np.cumsum(new) - 1
        distinct = ranked[new]
        known = np.zeros(len(distinct), dtype=bool)
        for level in filter(len, self.levels):
            known |= level[np.minimum(np.searchsorted(level, distinct), len(level) - 1)] == distinct
        owners = docs[order]
        first = np.minimum.reduceat(owners, np.flatnonzero(new)) if len(owners) else owners
        found = np.empty(len(windows), dtype=bool)
        found[order] = known[group] | (owners != first[group])
        self.levels.append(distinct[~known])  # so no window is in two levels
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            self.levels[-2:] = [np.sort(np.concatenate(self.levels[-2:]))]
        return found


def _window_hashes(joined: bytes, at: np.ndarray, length: int) -> np.ndarray:
    mixed = np.full(len(at), length, dtype=np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        mixed = (mixed ^ _words(joined, offset)[at]) * MIX[0]
        mixed ^= mixed >> np.uint64(32)
    return mixed


def _pack(docs: np.ndarray, starts: np.ndarray, runs: list[bytes]) -> bytes:
    """Runs of one bucket, compressed: count, ids and starts (byte by byte, lowest bytes first), sizes, texts."""
    numbers = np.concatenate([[len(runs)], np.diff(docs, prepend=0), starts]).astype("<i8")
    sizes = np.array([len(r) for r in runs], dtype="<u2")
    planes = np.ascontiguousarray(numbers[1:].view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=5).compress(b"".join([numbers[:1].tobytes(), planes.tobytes(), sizes.tobytes(), *runs]))


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    body = zstandard.ZstdDecompressor().decompress(packed)
    n = int(np.frombuffer(body, "<i8", 1)[0])
    planes = np.frombuffer(body, np.uint8, 16 * n, 8).reshape(8, 2 * n)
    docs, starts = np.ascontiguousarray(planes.T).view("<i8").reshape(2, n)
    return np.cumsum(docs), starts, np.frombuffer(body, "<u2", n, 8 + 16 * n).astype(np.int64), body[8 + 18 * n :]


def _send(docs: np.ndarray, starts: np.ndarray, runs: list[bytes], anchors: np.ndarray, buckets: int) -> Iterator[tuple]:
    """``bucket, doc_id, start, end, runs``: packed runs, or a passage already found to be repeated.

    A run that several documents in hand share travels once, for the first of them, so a
    passage in a third of all documents does not fill a bucket.
    """
    order = np.argsort(docs, kind="stable")
    first: dict[bytes, int] = {}
    keep = np.ones(len(order), dtype=bool)
    for i, k in enumerate(order.tolist()):
        if docs[first.setdefault(runs[k], k)] != docs[k]:
            keep[i] = False
    repeated = order[~keep]
    ends = starts[repeated] + np.array([len(runs[k]) for k in repeated.tolist()], dtype=np.int64)
    for doc, start, end in merge_spans(docs[repeated], starts[repeated], ends):
        yield doc % buckets, doc, start, end, None
    order = order[keep]
    bucket = (anchors[order] % np.uint64(buckets)).astype(np.int64)
    by_bucket = np.argsort(bucket, kind="stable")
    order, bucket = order[by_bucket], bucket[by_bucket]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][: len(bucket)])
    for a, b in zip(cuts, np.r_[cuts[1:], len(bucket)], strict=True):
        own = order[a:b]
        yield int(bucket[a]), None, None, None, _pack(docs[own], starts[own], [runs[k] for k in own.tolist()])


def merge_spans(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``doc, start, end`` of the maximal spans, joining those of a document that overlap or touch."""
    current = None
    for doc, start, end in sorted(zip(docs.tolist(), starts.tolist(), ends.tolist(), strict=True)):
        if current and current[0] == doc and start <= current[2]:
            current = (doc, current[1], max(current[2], end))
        else:
            if current:
                yield current
            current = (doc, start, end)
    if current:
        yield current


def _repeats(packed: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """The repeated spans among the runs of one bucket."""
    docs, starts, sizes, texts = zip(*map(_unpack, packed), strict=True)
    docs, starts, sizes = (np.concatenate(x) for x in (docs, starts, sizes))
    joined = b"".join([*texts, bytes(8)])
    places = np.cumsum(sizes) - sizes
    order = np.argsort(docs, kind="stable")
    windows = sizes[order] - length + 1
    limits = np.flatnonzero(np.r_[docs[order][1:] != docs[order][:-1], True]) + 1  # a batch ends with a document
    family, a, upto = SuffixFamily(), 0, np.cumsum(windows)
    while a < len(order):
        b = limits[np.searchsorted(upto[limits - 1], (upto[a - 1] if a else 0) + BATCH_WINDOWS).clip(max=len(limits) - 1)]
        run, count = order[a:b], windows[a:b]
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        own = np.repeat(run, count)
        found = family.add(_window_hashes(joined, places[own] + offset, length), docs[own])
        at = (starts[own] + offset)[found]
        turn = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | (docs[own][found][1:] != docs[own][found][:-1])][: len(at)])
        last = np.r_[turn[1:], len(at)] - 1
        yield from zip(docs[own][found][turn].tolist(), at[turn].tolist(), (at[last[: len(turn)]] + length).tolist(), strict=True)
        a = b


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, start, end``: byte ranges of text that also occur in a document with a smaller id.

    Ranges of one document may overlap. Rows without id or text take no part.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * BUCKETS_PER_PARTITION

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple] = []
        size = 0

        def flush() -> pa.RecordBatch:
            runs = [r for g in gathered for r in g[3]]
            rows = list(_send(*(np.concatenate([g[i] for g in gathered]) for i in range(2)), runs, np.concatenate([g[2] for g in gathered]), buckets))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["bucket", "doc_id", "start", "end", "runs"])

        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            at = 0
            while at < len(texts):
                block, upto = 0, at
                while upto < len(texts) and block < BLOCK_BYTES:
                    block += len(texts[upto])
                    upto += 1
                own = texts[at:upto]
                number, start, end, anchor = anchored_runs(own, length)
                runs = [own[n][a:b] for n, a, b in zip(number.tolist(), start.tolist(), end.tolist(), strict=True)]
                gathered.append((ids[at:upto][number], start, anchor, runs))
                size, at = size + block, upto
                if size >= SEND_BYTES:
                    yield flush()
                    gathered, size = [], 0
        if gathered:
            yield flush()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end"])

        packed = []  # a partition is one bucket
        for batch in batches:
            yield batch.filter(batch.column(4).is_null()).select(["doc_id", "start", "end"])
            packed += batch.column(4).drop_null().to_pylist()
        if packed:
            yield out(list(_repeats(packed, length)))

    texts = docs.filter("doc_id IS NOT NULL AND octet_length(text) > 0").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    dealt = texts.mapInArrow(deal, "bucket int, doc_id long, start long, end long, runs binary")
    return dealt.repartitionById(buckets, F.col("bucket")).mapInArrow(scan, "doc_id long, start long, end long")


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, kept`` (the remaining bytes), ``n_removed, n_spans`` for every row.

    Each byte goes that is covered by a string of ``length`` bytes which also starts in a
    document with a smaller ``doc_id``. What counts is the input, not what is left of it. NULL
    is an empty text. Repeated rows have one id, so they do not affect each other; rows without id
    stay whole. Kept bytes need not be valid UTF-8, since a cut can fall inside a character.
    """
    spans = repeated_passages(docs, length).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    joined = texts.join(spans, "doc_id", "left").select("doc_id", "text", "starts", "ends")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for text, starts, ends in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                gone = list(merge_spans(np.zeros(len(starts), int), np.array(starts), np.array(ends))) if starts else []
                edges = [0, *(edge for _, a, b in gone for edge in (a, b)), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(sum(b - a for _, a, b in gone))
                runs.append(len(gone))
            sizes = [len(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                ["doc_id", "n_bytes", "kept", "n_removed", "n_spans"],
            )

    number = F.lit(0).cast("long")
    schema = docs.select("doc_id", number.alias("n_bytes"), F.lit(b"").alias("kept"), number.alias("n_removed"), number.alias("n_spans")).schema
    return joined.mapInArrow(cut, schema)
