"""A text-quality classifier that asks which of two dictionaries compresses a text better.

One zstandard dictionary holds passages of good texts, one of bad texts. A text is
compressed with both, in short pieces so that the dictionaries matter more than the text's own
past, and the difference of the sizes, per byte of text, is turned into a probability by a
logistic curve fitted to labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versionwatch.llm.text import carried

LEVEL = 3
PIECE_BYTES = 512
DICTIONARY_BYTES = 1_000_000  # of a longer dictionary only the end is used
PASSAGE_CHARS = 1000  # of each of these texts
PASSAGES = 950  # labelled texts of each class that give a passage to its dictionary
CALIBRATION_TEXTS = 8000  # labelled texts that the curve is fitted to
THRESHOLD = 0.7


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries (each up to ``DICTIONARY_BYTES``) and the curve."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    intercept: float = 0.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.good, self.bad):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False))
        return made


def size_difference(text: bytes | None, compressors: list) -> float:
    """Bytes that the good dictionary saves over the bad one, per byte of the whole text; 0 if empty."""
    if not text:
        return 0.0
    good, bad = compressors
    pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
    return sum(len(bad.compress(p)) - len(good.compress(p)) for p in pieces) / len(text)


def raw_scores(docs: DataFrame, model: CompressionClassifier, *carry: str) -> DataFrame:
    """``doc_id``, the ``carry`` columns and ``difference`` for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            values = [size_difference(t, compressors) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(values, pa.float64())], [*names, "difference"])

    names = ["doc_id", *carry]
    texts = docs.select(F.col("text").cast("binary").alias("scored"), *names)
    return texts.mapInArrow(run, texts.select(*names, F.lit(0.0).alias("difference")).schema)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve for P(y = 1 | x), by Newton's method."""
    scale = float(np.abs(x).max()) or 1.0
    features = np.stack([x / scale, np.ones(len(x))], axis=1)
    weight = 1 / len(x)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        gradient = features.T @ (weight * (y - p)) - 1e-4 * beta
        hessian = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-4 * np.eye(2)
        beta += np.linalg.solve(hessian, gradient)
    return float(beta[0] / scale), float(beta[1])


def _ranked(labels: DataFrame, part: int) -> DataFrame:
    """One of two disjoint halves of the labels, with a ``rank`` that is the same at every run."""
    return labels.withColumn("rank", F.xxhash64("doc_id")).filter(F.pmod("rank", F.lit(2)) == part)


def joined_passages(passages: list[str]) -> bytes:
    """A dictionary of all ``passages``, cut to an even share each if they are too long together."""
    share = DICTIONARY_BYTES // max(len(passages), 1) - 1
    return b"\n".join(passage.encode()[:share] for passage in passages)


def train(
    docs: DataFrame, labels: DataFrame, passages: int = PASSAGES, calibration_texts: int = CALIBRATION_TEXTS, passage_chars: int = PASSAGE_CHARS
) -> CompressionClassifier:
    """Fit a classifier to ``labels`` (``doc_id, quality`` 0 or 1) of ``docs``.

    Each dictionary has ``passage_chars`` characters, from a place fixed by the id, of up to ``passages``
    texts, and the curve is fitted to up to ``calibration_texts`` others, whatever the corpus size. NULL labels
    are ignored, and a repeated one counts once. Without any labels the score of every text is 0.5.
    """
    known = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    start = F.lit(1) + F.pmod(F.xxhash64("doc_id"), F.greatest(F.char_length("text") - passage_chars, F.lit(1))).cast("int")
    texts = docs.filter("text IS NOT NULL").select("doc_id", "text")
    classes = [_ranked(known, 0).filter(F.col("quality") == q).orderBy("rank").limit(passages) for q in (0, 1)]
    cut = texts.join(F.broadcast(classes[0].unionByName(classes[1])), "doc_id")
    found = sorted(cut.select("quality", "rank", F.substring("text", start, F.lit(passage_chars)).alias("passage")).collect())
    by_class = [[r.passage for r in found if r.quality == q] for q in (1, 0)]
    even = min(map(len, by_class))  # dictionaries of one size, or the larger would win on any text
    good, bad = (joined_passages(p[:even]) for p in by_class)
    model = CompressionClassifier(good or b"\n" * 8, bad or b"\n" * 8)
    rest = texts.join(F.broadcast(_ranked(known, 1).orderBy("rank").limit(calibration_texts)), "doc_id")
    scored = np.array(sorted(raw_scores(rest, model, "quality").select("difference", "quality").collect()), dtype=float).reshape(-1, 2)
    if len(np.unique(scored[:, 1])) < 2:
        return model
    return CompressionClassifier(model.good, model.bad, *_fit_curve(scored[:, 0], scored[:, 1]))


def score(docs: DataFrame, model: CompressionClassifier, *carry: str) -> DataFrame:
    """``doc_id``, the ``carry`` columns and ``score``, from 0 (bad) to 1 (good), for every row.

    NULL and empty texts get the score at which both dictionaries do equally well. Repeated rows are scored
    each, and an empty table gives an empty one.
    """
    value: Column = 1 / (1 + F.exp(-(F.col("difference") * model.slope + model.intercept)))
    return raw_scores(docs, model, *carry).select("doc_id", *carry, value.alias("score"))


def filter_texts(docs: DataFrame, model: CompressionClassifier, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, text, rest, score`` of the documents that score at least ``threshold``."""
    whole = docs.select("doc_id", "text", carried(docs, "doc_id", "text"))
    return score(whole, model, "text", "rest").filter(F.col("score") >= threshold)
