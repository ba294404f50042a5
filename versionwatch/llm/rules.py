"""Quality rules whose cutoffs keep the false rejection of good documents under control.

Each rule compares one text statistic with a cutoff. Cutoffs are not chosen by hand: for
every stratum (language), documents labelled as good are the holdout, and all rules together
are tightened step by step for as long as an exact binomial test shows that they reject few
enough of them. As each sequence of steps is fixed beforehand and ends at the first step
without a proof, the test level is shared by strata and sequences only, not by steps, and a
few hundred labels are enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versionwatch.operators.skew import lookup
from versionwatch.llm.text import BLANKS, bind, words
from versionwatch.session import checkpointed

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
FALSE_REJECTION = 0.02
ERROR_PROBABILITY = 0.05
# Candidate cutoffs of each rule, from strict to lenient; a document above one is rejected.
CUTOFFS = {
    "symbols_per_word": (0.05, 0.1, 0.2, 0.3, 0.5, 0.8),
    "repeated_share": (0.02, 0.05, 0.1, 0.15, 0.2, 0.25),
    "duplicate_lines_per_word": (0.002, 0.005, 0.01, 0.02, 0.05, 0.1),
    "chars_per_word": (7.0, 8.0, 9.0, 10.0, 12.0, 15.0),
}
# Orders of tightening: one group after the other, the rules of a group in turn. Several of
# them, so that a rule which good texts of a language often break does not hold up the others.
SEQUENCES = (
    (("symbols_per_word",), ("chars_per_word",), ("duplicate_lines_per_word", "repeated_share")),
    (("duplicate_lines_per_word", "repeated_share"), ("chars_per_word",), ("symbols_per_word",)),
    (("symbols_per_word", "chars_per_word", "duplicate_lines_per_word", "repeated_share"),),
)


def repeated_words(tokens: Column, window: int = WINDOW_WORDS) -> Column:
    """How many words lie in a run of ``window`` words that occurs twice or more in the text.

    The runs are compared by 64-bit hashes. Few texts repeat a run, so only those pay for
    sorting the hashes with their positions and adding up the stretches they cover.
    """
    run_hash = lambda i: F.xxhash64(F.slice(tokens, i, window))
    hashes = F.transform(F.sequence(F.lit(1), F.size(tokens) - (window - 1)), run_hash)

    def covered(ordered: Column) -> Column:
        same = lambda p, i: F.coalesce(p["h"] == F.get(ordered, i)["h"], F.lit(False))
        repeated = F.filter(ordered, lambda p, i: same(p, i + 1) | ((i > 0) & same(p, i - 1)))
        starts = F.sort_array(F.transform(repeated, lambda p: p["i"]))
        none = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        add = lambda a, s: F.struct((a["total"] + s + window - F.greatest(s, a["end"])).alias("total"), (s + window).alias("end"))
        return F.aggregate(starts, none, add, lambda a: a["total"])

    def count(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(bind(placed, covered))

    return F.when(F.size(tokens) <= window, 0).otherwise(bind(hashes, count)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang`` and the counts that the rules need; all zero for NULL or empty text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    split = docs.select("doc_id", lang.alias("lang"), text.alias("text"), words(text).alias("tokens"))
    full_lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    duplicates = bind(full_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
    return split.select(
        "doc_id",
        "lang",
        F.size("tokens").cast("long").alias("n_words"),
        F.char_length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        duplicates.cast("long").alias("n_dup_lines"),
        repeated_words(F.col("tokens")).alias("n_repeat_words"),
    )


def _rule_values() -> dict[str, Column]:
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": per_word("n_symbols"),
        "repeated_share": per_word("n_repeat_words"),
        "duplicate_lines_per_word": per_word("n_dup_lines"),
        "chars_per_word": per_word("word_chars"),
    }


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), exactly, where k / n is below p; 1 elsewhere.

    The terms are added as logarithms, so a large ``n`` does not underflow.
    """
    odds = F.log(F.lit(p / (1 - p)))
    first = n * F.log(F.lit(1 - p))
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(acc: Column, j: Column) -> Column:
        term = acc["term"] + F.log((n - j + 1) / j) + odds
        high, low = F.greatest(term, acc["total"]), F.least(term, acc["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k >= n * p, 1.0).otherwise(F.aggregate(steps, start, add, lambda a: F.exp(a["total"])))


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _steps(sequence: tuple) -> list[tuple[str, float]]:
    """The rule that each step of a sequence tightens, and its new cutoff."""
    return [(rule, level) for group in sequence for levels in zip(*(CUTOFFS[r][::-1] for r in group), strict=True) for rule, level in zip(group, levels, strict=True)]


def learn_cutoffs(statistics: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION, error: float = ERROR_PROBABILITY) -> DataFrame:
    """One row per stratum: ``stratum, n_docs, cutoffs`` (a map from rule to cutoff).

    With probability ``1 - error`` the cutoffs together reject at most ``false_rejection`` of
    the good documents that pass the base rules, in all strata at once. Of the sequences'
    last proven steps, the one that rejects most documents labelled as bad counts. A
    stratum with too few labels for a proof gets no cutoff.
    """
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality IS NOT NULL")
    held_out = statistics.filter(~_base_failed()).join(known, "doc_id")
    values, tried, reached = _rule_values(), [], []
    for number, sequence in enumerate(SEQUENCES):
        steps = _steps(sequence)
        # Steps only ever tighten, so a document stays rejected from the first step that rejects it.
        first = F.least(*[F.when(values[rule] > cutoff, i) for i, (rule, cutoff) in enumerate(steps)])
        tried.append(F.struct(F.lit(number).alias("sequence"), F.coalesce(first, F.lit(len(steps))).alias("first")))
        reached.append(F.array(*[F.create_map(*[F.lit(x) for rule in dict(steps[: i + 1]).items() for x in rule]) for i in range(len(steps))]))
    firsts = held_out.select("stratum", "quality", F.explode(F.array(*tried)).alias("t")).groupBy("stratum", "t.sequence", "t.first").agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")
    )
    steps = firsts.select("stratum", "sequence", "good", "bad", "first", F.explode(F.sequence(F.lit(0), F.lit(sum(map(len, CUTOFFS.values())) - 1))).alias("step"))
    upto = lambda c: F.sum(F.when(F.col("first") <= F.col("step"), F.col(c)).otherwise(0))
    counts = steps.groupBy("stratum", "sequence", "step").agg(F.sum("good").alias("n"), upto("good").alias("k"), upto("bad").alias("caught")).filter("n > 0")
    # Each stratum has one first step per sequence.
    tests = F.count_if(F.col("step") == 0).over(Window.partitionBy())
    tested = counts.withColumn("proven", binomial_tail(F.col("n"), F.col("k"), false_rejection) <= error / tests)
    so_far = Window.partitionBy("stratum", "sequence").orderBy("step")
    proven = tested.withColumn("proven", F.bool_and("proven").over(so_far)).filter("proven")
    best = proven.groupBy("stratum").agg(F.max("n").alias("n_docs"), F.max(F.struct("caught", "step", "sequence")).alias("best"))
    return best.select("stratum", "n_docs", F.get(F.get(F.array(*reached), F.col("best.sequence")), F.col("best.step")).alias("cutoffs"))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``doc_id``, the text statistics, ``base_failed`` and ``kept`` for every document.

    The base rules reject texts of fewer than ``MIN_WORDS`` words and texts of which more
    than ``MAX_REPEATED_PERCENT`` percent are repeated runs; the learned cutoffs judge the
    rest. NULL and empty texts fail the base rules. Documents without a language form a stratum.
    A repeated row is judged like any other; an empty table gives an empty one.
    """
    statistics = checkpointed(text_statistics(docs).withColumn("stratum", F.xxhash64("lang")))
    cutoffs = checkpointed(learn_cutoffs(statistics, labels, **options))
    judged = lookup(statistics, cutoffs, ["stratum"], "n_docs", ["doc_id"])
    above = [F.coalesce(value > F.try_element_at("cutoffs", F.lit(rule)), F.lit(False)) for rule, value in _rule_values().items()]
    rejected = above[0] | above[1] | above[2] | above[3]
    judged = judged.withColumn("base_failed", _base_failed())
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"),
    )
