"""Removal of lines that many documents share, such as menus and legal notices.

Lines are compared by a 128-bit hash of their key: the line without outer white space,
A-Z lower-cased. Only hashes travel to be counted; the text moves once, to meet the
positions of the lines it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versionwatch.operators.skew import lookup
from versionwatch.llm.text import BLANKS, carried, lower_ascii
from versionwatch.session import checkpointed


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hashed(keys: DataFrame, min_chars: int) -> DataFrame:
    """Replace ``key`` by two independent 64-bit hashes, for keys that are long enough."""
    long_enough = keys.filter(F.char_length("key") >= min_chars)
    return long_enough.withColumns({"h1": F.xxhash64("key"), "h2": F.xxhash64(F.lit(1), "key")}).drop("key")


def shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """One row per line key found in ``min_docs`` documents: ``h1, h2, n_docs, last_doc``.

    Keys are made distinct within each document first, so counting rows counts documents
    and the sum starts before the shuffle. A repeated row counts as another document.
    """
    trimmed = F.transform(_lines(lower_ascii(F.col("text"))), lambda line: F.btrim(line, F.lit(BLANKS)))
    keys = docs.select("doc_id", F.explode(F.array_distinct(trimmed)).alias("key"))
    counted = _hashed(keys, min_chars).groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
    return counted.filter(F.col("n_docs") >= min_docs)


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id``, ``text`` without shared lines, ``rest``, ``n_lines`` (before), ``n_dropped``.

    A line whose key has at least ``min_chars`` code points and occurs in at least
    ``min_docs`` documents stays only in the document with the largest ``doc_id`` that
    holds it. NULL or empty text is one empty line and comes back empty; a row without
    ``doc_id`` counts but keeps all its lines; an empty table gives an empty one.
    """
    shared = checkpointed(shared_lines(docs, min_chars, min_docs))
    text_key = F.xxhash64("text").alias("text_key")
    at = docs.select("doc_id", text_key, F.posexplode(_lines(lower_ascii(F.col("text")))).alias("pos", "line"))
    at = _hashed(at.withColumn("key", F.btrim("line", F.lit(BLANKS))).drop("line"), min_chars)
    lost = lookup(at, shared, ["h1", "h2"], "n_docs", ["doc_id", "pos"]).filter(F.col("doc_id") < F.col("last_doc"))
    lost = lost.groupBy("doc_id", "text_key").agg(F.collect_set("pos").alias("lost"))
    whole = docs.select("doc_id", "text", carried(docs, "doc_id", "text"), text_key)
    joined = whole.join(lost, ["doc_id", "text_key"], "left").withColumn("lines", _lines(F.col("text")))
    n_lines = F.size("lines")
    stay = F.array_except(F.sequence(F.lit(0), n_lines - 1), "lost")
    kept = F.when(F.col("lost").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    )
    return joined.select(
        "doc_id",
        kept.alias("text"),
        "rest",
        n_lines.cast("long").alias("n_lines"),
        F.when(F.col("lost").isNull(), 0).otherwise(F.size("lost")).cast("long").alias("n_dropped"),
    )
