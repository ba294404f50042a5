"""Byte-level BPE encoding and decoding with a given vocabulary of ranked byte strings.

Spark splits the texts into words by a pattern. A corpus repeats its words, so each task folds the
ranked merges over the bytes of its distinct words only, with the ranks as one literal map,
and puts the token ids of all texts together from them. Nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space, letters and numbers are the Unicode classes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
KEPT_WORDS = 500_000  # encoded words that a task remembers at most
ROWS_AT_ONCE = 1000  # token arrays take several times the memory of their texts


def load_ranks(path: str) -> list[bytes]:
    """The byte strings of a vocabulary file in rank order (lines of base64 text and rank)."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return [base64.b64decode(token) for token, _ in sorted(pairs, key=lambda p: int(p[1]))]


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one word: neighbours are joined by lowest rank, the leftmost of equals first.

    Candidates wait in a heap, so even a word of a megabyte takes time in proportion to n log n.
    """
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    end = list(range(1, n + 1))  # of the part that starts at each position, 0 once it is joined
    before = list(range(-1, n))
    heap = [(ranks[pair], at, at + 2) for at in range(n - 1) if (pair := word[at : at + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, at, upto = heapq.heappop(heap)
        middle = end[at]
        if not middle or middle == n or end[middle] != upto:
            continue  # one of the two parts has changed since
        end[at], end[middle] = upto, 0
        before[upto] = at
        if upto < n and (rank := ranks.get(word[at : end[upto]])) is not None:
            heapq.heappush(heap, (rank, at, end[upto]))
        if at and (rank := ranks.get(word[before[at] : upto])) is not None:
            heapq.heappush(heap, (rank, before[at], upto))
    return [ranks[word[at : end[at]]] for at in range(n) if end[at]]


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes ``start .. start + count - 1`` of all spans, one after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def encode(docs: DataFrame, vocabulary: list[bytes], pattern: str = PATTERN) -> DataFrame:
    """``doc_id, ids`` for every row: the token ids as packed little-endian 32-bit integers.

    NULL and empty texts have no ids. Special tokens are not recognised: their strings are text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {token: rank for rank, token in enumerate(vocabulary)}
        kept: dict[str, bytes] = {}
        for batch in _small(batches):
            words = batch.column(1).flatten().dictionary_encode()
            if len(kept) > KEPT_WORDS:
                kept.clear()
            found = []
            for word in words.dictionary.to_pylist():
                ids = kept.get(word)
                if ids is None:
                    ids = kept[word] = np.array(encode_word(word.encode(), ranks), dtype="<u4").tobytes()
                found.append(ids)
            lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
            at = words.indices.to_numpy()
            tokens = np.frombuffer(b"".join(found), dtype="<u4")[_spans((np.cumsum(lengths) - lengths)[at], lengths[at])]
            offsets = batch.column(1).offsets.to_numpy()
            ends = np.concatenate([[0], np.cumsum(lengths[at])])[offsets - offsets[0]]
            packed = [tokens[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "ids"])

    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(pattern), F.lit(0))
    return docs.select("doc_id", words.alias("words")).mapInArrow(run, docs.select("doc_id", F.lit(b"").alias("ids")).schema)


def decode(encoded: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id, ids, decoded``: the concatenated bytes of the tokens of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = np.frombuffer(b"".join(vocabulary), dtype=np.uint8)
        lengths = np.array([len(token) for token in vocabulary], dtype=np.int64)
        starts = np.cumsum(lengths) - lengths
        for batch in _small(batches):
            packed = [np.frombuffer(ids, dtype="<u4") for ids in batch.column(1).to_pylist()]
            texts = [data[_spans(starts[ids], lengths[ids])].tobytes() for ids in packed]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(run, rows.withColumn("decoded", F.lit(b"")).schema)
