"""Mixing of text sources to target shares, in fixed-length blocks of words.

The words of each source form one stream, cut into blocks of equal length. Output shards
draw how many blocks they take from each source; the slots of a source run through a
pseudorandom permutation of its block numbers, once per pass, so that no block is taken
again before all others were, and a join by block number finds the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versionwatch.llm.text import WORD, carried, word_count
from versionwatch.session import checkpointed

WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 64
MAX_PASSES = 3
SHARD_BLOCKS = 65_536
STREAM_SPLITS = 1024
GOLDEN = 0.6180339887498949  # its multiples spread evenly over the unit interval
STRIDES = (67_108_859, 33_554_393)  # primes: stepping by one visits every block number of a source


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source: ``stream``, ``source_size`` and its ``target``, in words.

    Sources in code-point order, NULL last, take the ``weights`` in turn and share the
    size of the whole corpus. A target stops at ``max_passes`` times its source's size and
    the excess is shared by weight again. Sorted by the share at which each source
    is full, that is one running sum instead of repeated rounds.
    """
    per_source = sizes.groupBy("stream", "source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights)))
    weighted = per_source.withColumn("w", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    weighted = weighted.withColumn("full", max_passes * F.col("source_size").cast("double"))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("full") / F.col("w"), "stream").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    open_weight = F.sum("w").over(everything) - F.coalesce(F.sum("w").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / open_weight)
    level = F.max(F.when(F.col("level") * F.col("w") < F.col("full"), F.col("level"))).over(everything)
    target = F.least("full", F.coalesce(level * F.col("w"), "full"))
    return levels.select("stream", "source_size", target.alias("target"))


def _streams(docs: DataFrame) -> DataFrame:
    """Each document's place in its source's word stream: ``start``, with ``size`` words.

    A source can hold a third of all rows, so its running sum is taken in many splits,
    which are then shifted by the sum of the splits before them.
    """
    stream = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sizes = docs.select("doc_id", "source", stream.alias("stream"), F.xxhash64("text").alias("text_key"), word_count(F.col("text")).alias("size"))
    sizes = checkpointed(sizes.withColumn("split", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(STREAM_SPLITS))))
    within = Window.partitionBy("stream", "split").orderBy("doc_id", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("stream").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    totals = sizes.groupBy("stream", "split").agg(F.sum("size").alias("total"))
    shifts = totals.select("stream", "split", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shift"))
    placed = sizes.withColumn("end", F.sum("size").over(within)).join(shifts, ["stream", "split"])
    return placed.withColumn("start", F.col("shift") + F.col("end") - F.col("size")).drop("split", "shift", "end")


def draw_blocks(sources: DataFrame, block_words: int, shard_blocks: int, max_passes: int) -> DataFrame:
    """The slots of all output shards: ``stream, block, pass, shard``.

    A shard's counts are drawn jointly: one random offset is laid over the running sum of
    the expected counts. Each count then has the mean of a multinomial draw but strays from
    it by less than one block, so every source comes near its target.
    """
    ordered = Window.orderBy("stream").rowsBetween(Window.unboundedPreceding, 0)
    filled = sources.filter("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / block_words))
    filled = filled.withColumn("expected", F.col("target") * F.col("blocks") / F.col("source_size"))
    shards = F.greatest(F.lit(1), F.ceil(F.sum("expected").over(Window.partitionBy()) / shard_blocks))
    filled = filled.withColumn("shards", shards).withColumn("share", F.col("expected") / F.col("shards"))
    filled = filled.withColumn("upto", F.sum("share").over(ordered))
    drawn = filled.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    offset = F.pmod((F.col("shard") + 1) * F.lit(GOLDEN), F.lit(1.0))
    count = F.floor(F.col("upto") + offset) - F.floor(F.col("upto") - F.col("share") + offset)
    by_shard = Window.partitionBy("stream").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    drawn = drawn.withColumn("count", count).withColumn("last", F.sum("count").over(by_shard)).filter("count > 0")
    # A shard's row becomes thousands of slots, so the rows are dealt out first.
    drawn = drawn.repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "stream", "shard")
    slots = drawn.select("stream", "blocks", "shard", F.explode(F.sequence(F.col("last") - F.col("count"), F.col("last") - 1)).alias("slot"))
    slots = slots.withColumn("pass", F.floor(F.col("slot") / F.col("blocks"))).filter(F.col("pass") < max_passes)
    stride = F.when(F.col("blocks") % STRIDES[0] == 0, STRIDES[1]).otherwise(STRIDES[0])
    step = F.pmod(F.col("slot"), F.col("blocks")) * stride + F.pmod(F.xxhash64("stream", "pass"), F.col("blocks"))
    return slots.select("stream", F.pmod(step, F.col("blocks")).alias("block"), "pass", "shard")


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, weights: tuple = WEIGHTS, max_passes: int = MAX_PASSES, shard_blocks: int = SHARD_BLOCKS) -> tuple[DataFrame, DataFrame]:
    """``(documents, pieces)``: every document's place and target, and what the mix takes.

    ``documents``: ``doc_id, text_key, stream, start, size, source_size, target``.
    ``pieces``: ``stream, start, pass, shard, from_word, to_word``, word numbers within the
    document that starts there. Within a pass each word is taken at most once. Documents
    without words (NULL, empty) have size 0 and no pieces; a repeated row is a document of
    its own; NULL is a source of its own; an empty table gives two empty ones.
    """
    streams = _streams(docs)
    sources = checkpointed(source_targets(streams, weights, max_passes))
    placed = checkpointed(streams.drop("source").join(sources, "stream"))
    full = placed.filter("size > 0").withColumn("end", F.col("start") + F.col("size"))
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)
    parts = full.select("stream", "start", "end", F.explode(F.sequence(first, last)).alias("block"))
    from_word = F.greatest(F.col("block") * block_words, F.col("start")) - F.col("start")
    to_word = F.least((F.col("block") + 1) * block_words, F.col("end")) - F.col("start")
    parts = parts.select("stream", "block", "start", from_word.alias("from_word"), to_word.alias("to_word"))
    drawn = draw_blocks(sources, block_words, shard_blocks, max_passes)
    # Slots grow with the corpus but compress well, so Spark would take them for small enough to broadcast.
    return placed, parts.join(drawn.hint("merge"), ["stream", "block"]).drop("block")


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken`` (words, repeats counted)."""
    placed, pieces = mix_sources(docs, **options)
    taken = pieces.groupBy("stream", "start").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    taken = taken.withColumn("has_words", F.lit(True))
    joined = placed.withColumn("has_words", F.col("size") > 0).join(taken, ["stream", "start", "has_words"], "left")
    return joined.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def _cut(text: str, pieces: list) -> str:
    """The words of ``text`` in the ranges ``pieces``, with the white space between them."""
    spans = [m.span() for m in re.finditer(WORD, text)]
    out, upto = [], None
    for piece in sorted(pieces, key=lambda p: p["from_word"]):
        a, b = int(piece["from_word"]), int(piece["to_word"])
        if upto is not None:
            out.append(text[spans[upto - 1][1] : spans[a][0]] if upto == a else "\n")
        out.append(text[spans[a][0] : spans[b - 1][1]])
        upto = b
    return "".join(out)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, text, rest, pass``: for each pass, the part of each document that the mix takes.

    A document of an up-weighted source comes once per pass. Parts of a document that are
    not adjacent are joined by a line break.
    """
    placed, pieces = mix_sources(docs, **options)
    ranges = pieces.groupBy("stream", "start", "pass").agg(F.collect_list(F.struct("from_word", "to_word")).alias("pieces"))
    keys = ["id_key", "text_key"]  # the id itself can be NULL, which a join would drop
    named = placed.filter("size > 0").select("stream", "start", F.xxhash64("doc_id").alias("id_key"), "text_key")
    ranges = ranges.join(named, ["stream", "start"])
    whole = docs.select("doc_id", "text", carried(docs, "doc_id", "text"), F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key"))
    # Copies of a row are alike, so the first one stands for all and each keeps its own pieces.
    whole = whole.dropDuplicates(keys)
    joined = whole.join(ranges, keys).select("doc_id", "text", "rest", "pass", "pieces")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["text"] = [_cut(t, p) for t, p in zip(rows["text"], rows["pieces"], strict=True)]
            yield rows.drop(columns="pieces")

    return joined.mapInPandas(cut, joined.drop("pieces").schema)
