"""The corpus operators applied to stored tables, each as one query.

Every query takes ``(spark, data_dir)``, reads whole tables and returns one row per document or
page. Long results such as texts and token ids are returned as SHA-256 digests; the operators
themselves return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionwatch.llm import bpe, centroids, digests, lines, mixing, passages, pieces, quality, rules, simhash, urls, whitening
from versionwatch.sources.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
# Block and allow rules for page addresses: host, start of the path, verdict.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how well they recognise an edited copy."""
    return digests.edit_report(read(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    vocabulary = bpe.load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    decoded = bpe.decode(bpe.encode(read(spark, data_dir, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because other documents have them too."""
    kept = lines.drop_shared_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, from a classifier that never saw a fixed quarter of the labels."""
    docs = read(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = quality.train(docs, read(spark, data_dir, "labels").filter(~held_out))
    scored = quality.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes each document loses because an earlier document has the same passage."""
    kept = passages.drop_repeated_passages(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture by source weights takes."""
    return mixing.taken_words(read(spark, data_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass quality rules with a controlled share of false rejections."""
    return rules.apply_quality_rules(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    rows = F.array(*[F.struct(*[F.lit(v).alias(c) for v, c in zip(r, ("host", "path", "verdict"), strict=True)]) for r in URL_RULES])
    return urls.judge_urls(read(spark, data_dir, "pages"), spark.range(1).select(F.inline(rows)))


def piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts of SentencePiece ids of all documents, with digests of the ids and of the text decoded from them."""
    model = pieces.read_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    decoded = pieces.decode(pieces.encode(read(spark, data_dir, "documents"), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_differing",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen leading whitened components of every embedding, far from the origin to show that no digits are lost."""
    return whitening.whiten(read(spark, data_dir, "embeddings"), components=16, scale=64, offset=1_000_000)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding after three rounds of sixteen moving centroids."""
    found = centroids.cluster_vectors(read(spark, data_dir, "embeddings"), dimensions=64, clusters=16, rounds=3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
