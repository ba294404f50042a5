"""Preparation of a text corpus for training, stage by stage.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and returns a DataFrame,
which the caller stores and hands to the next one; ``run`` does that. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionwatch.llm import bpe, lines, mixing, quality, simhash
from versionwatch.llm.queries import RANK_FILE, read
from versionwatch.llm.text import restored
from versionwatch.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train(docs, read(spark, sf_dir, "labels"))
    return restored(quality.filter_texts(docs, model), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share."""
    return _measured(restored(lines.drop_shared_lines(docs), docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take as much text of each source as its weight asks for; repeated text comes in rows of its own."""
    return _measured(restored(mixing.mixed_documents(docs), docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (packed 32-bit integers) of every text."""
    vocabulary = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return bpe.encode(docs, vocabulary)


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` counted anew after their texts changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; what each returns is stored in the shared folder."""
    docs = read(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
