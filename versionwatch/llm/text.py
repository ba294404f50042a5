"""Text expressions the corpus operators share.

Words are runs of characters other than the six ASCII white-space characters, and
lower-casing touches A-Z only, so results do not depend on a locale or Unicode version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased; pure ASCII text takes the much faster built-in."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), "")


def word_count(text: Column) -> Column:
    """How many words ``text`` has, without building them; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def carried(docs: DataFrame, *used: str) -> Column:
    """The columns of ``docs`` beside ``used``, as one struct named ``rest``.

    Operators that return whole documents carry the other columns this way, so a column
    of the input can never clash with one that the operator adds.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return (F.struct(*others) if others else F.lit(None).cast("string")).alias("rest")


def restored(result: DataFrame, docs: DataFrame) -> DataFrame:
    """``result`` with the columns of ``docs`` only, in their order, ``rest`` unpacked."""
    own = set(result.columns) - {"rest"}
    return result.select(
        [F.col(c) if c in own and c in ("doc_id", "text") else F.col(f"rest.`{c}`").alias(c) for c in docs.columns]
    )
