"""Licences of files, found by comparing their lines with licence notices or inherited by path.

Lines and notices are sparse TF-IDF vectors; a line close enough to a notice names the
licence. A file without a notice of its own takes the licence of the nearest licence file in
its directory or one above.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versionwatch.operators.skew import lookup
from versionwatch.session import checkpointed

# Sentences by which widely used licences are announced in headers and licence files.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)
SPLIT = "[^a-z0-9]+"
LICENSE_FILE = r"(?i)^(un)?(licen[cs]e|copying|notice)([.\-_].*)?$"
MIN_SIMILARITY = 0.7


def _terms(text: str) -> list[str]:
    return sorted(set(re.split(SPLIT, text.lower())) - {""})


def _line_terms(text: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(F.lower(text), SPLIT)), "")


def term_weights(files: DataFrame, notices: tuple = NOTICES) -> tuple[dict[str, float], float]:
    """The inverse document frequency of each notice term over all ``files``, and of unseen terms."""
    terms = sorted({t for _, notice in notices for t in _terms(notice)})
    own = F.array_intersect(_line_terms(F.coalesce("text", F.lit(""))), F.array(*map(F.lit, terms)))
    counts = dict(files.select(F.explode(own).alias("term")).groupBy("term").count().collect())
    most = math.log(1 + files.count()) + 1
    return {t: most - math.log(1 + counts.get(t, 0)) for t in terms}, most


def _required_terms(notices: tuple, idf: dict[str, float], least: float) -> list[str]:
    """Terms of which a line needs at least one to come within ``least`` of any notice.

    A similarity cannot exceed the length of the notice's part that the line shares, so for
    each notice its heaviest terms are taken until the others together stay below.
    """
    needed = set()
    for _, notice in notices:
        squares = sorted(((idf[t] ** 2, t) for t in _terms(notice)), reverse=True)
        total = sum(w for w, _ in squares)
        rest = total
        for weight, term in squares:
            if rest < least**2 * total:
                break
            needed.add(term)
            rest -= weight
    return sorted(needed)


def notice_matches(files: DataFrame, notices: tuple = NOTICES, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id, path, license, similarity`` of each file's line closest to a notice, NULL if none is close."""
    idf, unseen = term_weights(files, notices)
    needed = F.array(*map(F.lit, _required_terms(notices, idf, min_similarity)))
    weight = lambda term, known: F.coalesce(F.try_element_at(known, term), F.lit(unseen))
    table = lambda terms: F.create_map(*[F.lit(x) for t in terms for x in (t, idf[t])])
    square_sum = lambda terms, of: F.aggregate(terms, F.lit(0.0), lambda total, t: total + of(t) * of(t))

    def closest(line: Column) -> Column:
        length = F.sqrt(square_sum(line, lambda t: weight(t, table(idf))))
        scored = []
        for name, notice in notices:
            own = _terms(notice)
            shared = square_sum(F.array_intersect(line, F.array(*map(F.lit, own))), lambda t: weight(t, table(idf)))
            similarity = shared / (length * math.sqrt(sum(idf[t] ** 2 for t in own)))
            scored.append(F.struct(similarity.alias("similarity"), F.lit(name).alias("license")))
        return F.array_max(F.array(*scored))

    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), _line_terms)
    likely = F.filter(lines, lambda line: F.arrays_overlap(line, needed))
    best = files.select("doc_id", "path", F.array_max(F.transform(likely, closest)).alias("best"))
    close = F.col("best.similarity") >= min_similarity
    return best.select("doc_id", "path", F.when(close, F.col("best.license")).alias("license"), F.when(close, F.col("best.similarity")).alias("similarity"))


def file_licenses(files: DataFrame, notices: tuple = NOTICES, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id, path, license, similarity, inherited_from`` for every file (``doc_id, path, text``).

    ``inherited_from`` is the directory whose licence file decided, NULL for a licence of the
    file's own; ``license`` is NULL where neither is found. If a directory has several licence
    files, the clearest notice counts. NULL texts and paths match nothing; repeated rows get equal answers.
    """
    found = checkpointed(notice_matches(files, notices, min_similarity).withColumn("folder", F.regexp_extract(F.coalesce("path", F.lit("")), "^(.*)/", 1)))
    is_license = F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENSE_FILE)
    granted = found.filter(is_license & F.col("license").isNotNull()).groupBy("folder")
    granted = granted.agg(F.max(F.struct("similarity", "license"))["license"].alias("license")).withColumnRenamed("folder", "ancestor")
    folders = found.filter("path IS NOT NULL AND license IS NULL").groupBy("folder").agg(F.count(F.lit(1)).alias("n"))
    steps = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.array_join(F.slice(steps, F.lit(1), i), "/"))
    tried = folders.select("folder", "n", F.explode(F.array_distinct(ancestors)).alias("ancestor"))
    nearest = tried.join(granted, "ancestor").groupBy("folder", "n").agg(F.max(F.struct(F.length("ancestor").alias("depth"), "ancestor", "license")).alias("near"))
    nearest = checkpointed(nearest.select(F.xxhash64("folder").alias("k"), "folder", "n", F.col("near.ancestor").alias("inherited_from"), F.col("near.license").alias("inherited")))
    answered = lookup(found.withColumn("k", F.xxhash64("folder")), nearest, ["k", "folder"], "n", ["doc_id"])
    own = F.col("license").isNotNull() | F.col("path").isNull()
    return answered.select(
        "doc_id", "path", F.when(own, F.col("license")).otherwise(F.col("inherited")).alias("license"),
        "similarity", F.when(~own, F.col("inherited_from")).alias("inherited_from"),
    )
