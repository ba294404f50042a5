"""SentencePiece encoding and decoding of whole texts, for vocabularies made by merges.

Spark cuts the texts into words where no piece of the vocabulary can span the cut. In an agenda of
neighbouring symbols of a word the pair with the best score is joined first, until no pair is a piece.
A corpus repeats its words, so each task does this once per distinct word of its own. The sentencepiece
library encodes the same words beside it, and its ids count should the two ever differ. Nothing is shuffled.
"""

from __future__ import annotations

import codecs
import heapq
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space inside pieces
LETTERS = r"\p{L}\p{M}"
WHOLE = "(?s).+"
KEPT_WORDS = 300_000  # encoded words that a task remembers at most
LONG_WORD = 100  # words up to this length are encoded together, step by step
ROWS_AT_ONCE = 500


def read_model(path: str) -> bytes:
    """The content of a model file; tasks get it with their code, so only the driver needs the file."""
    with open(path, "rb") as file:
        return file.read()


class PieceVocabulary:
    """A model with byte fallback that keeps texts as they are but for a space put in front."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if self.library.normalize("ﬁ  ½ ") != f"{SPACE}ﬁ{SPACE}{SPACE}½{SPACE}":
            raise ValueError("the model rewrites texts before encoding them")
        ids = range(self.library.vocab_size())
        self.names = self.library.id_to_piece(list(ids))
        self.bytes = {int(self.names[i][1:-1], 16): i for i in ids if self.library.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte fallback")
        self.controls = {i for i in ids if self.library.is_control(i)}
        special = {*self.bytes.values(), *self.controls, self.library.unk_id()}
        self.ids = {self.names[i]: i for i in ids if i not in special}
        self.costs = {name: -self.library.get_score(i) for name, i in self.ids.items()}

    @cached_property
    def word_pattern(self) -> str:
        """What a word is, so that no piece lies in two of them: spaces, then letters only or no letters at all."""
        if any(regex.search(f"[^{SPACE}]{SPACE}", name) for name in self.ids):
            return WHOLE
        if any(regex.search(f"[{LETTERS}][^{LETTERS}]|[^{SPACE}{LETTERS}][{LETTERS}]", name) for name in self.ids):
            return f"{SPACE}*+[^{SPACE}]++|{SPACE}++"
        return f"{SPACE}*+(?:[{LETTERS}]++|[^{SPACE}{LETTERS}]++)|{SPACE}++"

    @cached_property
    def joins(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pairs of symbols that are a piece together, as sorted keys, with their costs and the piece."""
        number = self.ids.get
        rows = []
        for name, i in self.ids.items():
            for at in range(1, len(name)):
                left, right = ((number(s) if s in self.ids else self.unnamed(s)) for s in (name[:at], name[at:]))
                if left is not None and right is not None:
                    rows.append((left << 32 | right, self.costs[name], i))
        keys, costs, pieces = zip(*sorted(rows), strict=True) if rows else ((0,), (np.inf,), (0,))
        return np.array(keys), np.array(costs, dtype=float), np.array(pieces)

    def unnamed(self, symbol: str) -> int | None:
        """The number of a character that is no piece by itself, above all ids."""
        return len(self.names) + ord(symbol) if len(symbol) == 1 else None

    @cached_property
    def characters(self) -> np.ndarray:
        """The number of every character, by code point."""
        numbers = np.arange(0x110000) + len(self.names)
        for name, i in self.ids.items():
            if len(name) == 1:
                numbers[ord(name)] = i
        return numbers

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, costs, pieces = self.joins
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, costs[at], np.inf), pieces[at]

    def encode_short(self, words: list[str]) -> list[list[int]]:
        """The ids of many words at once.

        In each step every word joins the best-scored pair of its agenda, the leftmost of equals.
        """
        owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
        symbols = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")]
        cost, joined = self._pairs(symbols, np.append(symbols[1:], 0))
        cost[np.append(owner[1:] != owner[:-1], True)] = np.inf
        done = []
        while len(owner):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(cost, starts), np.diff(np.append(starts, len(owner))))
            active = best < np.inf
            done.append((owner[~active], symbols[~active]))
            owner, symbols, cost, joined, best = (x[active] for x in (owner, symbols, cost, joined, best))
            at = np.flatnonzero(cost == best)
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])[: len(at)]]
            symbols[at] = joined[at]
            last = np.append(owner[1:] != owner[:-1], True)[: len(owner)]
            cost[at[last[at + 1]]] = np.inf
            rest = np.ones(len(owner), dtype=bool)
            rest[at + 1] = False
            ends = last[at + 1]
            owner, symbols, cost, joined = (x[rest] for x in (owner, symbols, cost, joined))
            at -= np.arange(len(at))  # every earlier word has lost one symbol
            before = at[at > 0] - 1
            for pair in (at[~ends], before[owner[before] == owner[before + 1]]):
                cost[pair], joined[pair] = self._pairs(symbols[pair], symbols[pair + 1])
        owner, symbols = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (np.array([], dtype=int),) * 2
        flat = symbols[np.argsort(owner, kind="stable")].tolist()
        ends = np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        return [self._with_bytes(flat[a:b]) for a, b in zip([0, *ends], ends, strict=False)]

    def _with_bytes(self, symbols: list[int]) -> list[int]:
        """``symbols`` with the byte ids of every character that is no piece."""
        top = len(self.names)
        if not symbols or max(symbols) < top:
            return symbols
        return [i for s in symbols for i in ([s] if s < top else [self.bytes[b] for b in chr(s - top).encode()])]

    def encode_long(self, word: str) -> list[int]:
        """The ids of one word, with its agenda as a heap: a word of a megabyte takes n log n steps."""
        n = len(word)
        following = list(range(1, n + 1))  # start of the next symbol, by the start of each; 0 once joined
        previous = list(range(-1, n))
        agenda = [(cost, at, at + 2) for at in range(n - 1) if (cost := self.costs.get(word[at : at + 2])) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, left, stop = heapq.heappop(agenda)
            middle = following[left]
            if middle in (0, n) or following[middle] != stop:
                continue  # one of the two symbols has been joined to another since
            following[left], following[middle], previous[stop] = stop, 0, left
            for start in (left, previous[left]):
                if start >= 0 and (right := following[start]) < n:
                    if (cost := self.costs.get(word[start : following[right]])) is not None:
                        heapq.heappush(agenda, (cost, start, following[right]))
        symbols = [word[at : following[at]] for at in range(n) if following[at]]
        return self._with_bytes([self.ids.get(symbol, len(self.names) + ord(symbol[0])) for symbol in symbols])

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""
        short = iter(self.encode_short([word for word in words if len(word) < LONG_WORD]))
        return [next(short) if len(word) < LONG_WORD else self.encode_long(word) for word in words]

    def library_ids(self, words: list[str]) -> list[list[int]]:
        """The library's ids of ``words``. It puts a space before a text, so each word follows another one there."""
        if self.word_pattern == WHOLE:
            return self.library.encode([word[1:].replace(SPACE, " ") for word in words], num_threads=1)
        letter = regex.compile(f"[{LETTERS}]")
        leads = ["." if letter.match(word) else "a" for word in words]
        found = self.library.encode([lead + word.replace(SPACE, " ") for lead, word in zip(leads, words, strict=True)], num_threads=1)
        skipped = {lead: len(self.library.encode(lead)) for lead in "a."}
        return [ids[skipped[lead] :] for lead, ids in zip(leads, found, strict=True)]

    @cached_property
    def surfaces(self) -> list[bytes]:
        """The bytes that each id stands for."""
        out = [name.replace(SPACE, " ").encode() for name in self.names]
        for value, i in self.bytes.items():
            out[i] = bytes([value])
        unknown = self.library.unk_id()
        out[unknown] = self.library.decode([unknown]).encode()
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: the space that encoding put in front is dropped, broken bytes become U+FFFD."""
        cuts = [at for at, i in enumerate(ids) if i in self.controls]  # no character spans one
        runs = [ids[a + 1 : b] for a, b in zip([-1, *cuts], [*cuts, len(ids)], strict=True) if b > a + 1]
        text = "".join([b"".join([self.surfaces[i] for i in run]).decode(errors="replace_each_byte") for run in runs])
        return text[1:] if runs and self.names[runs[0][0]].startswith(SPACE) else text


codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


@lru_cache(maxsize=2)
def vocabulary_of(model: bytes) -> PieceVocabulary:
    """The vocabulary of a model, made once per worker process, which runs many tasks."""
    return PieceVocabulary(model)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, n_differing`` for every row of ``docs`` (``doc_id, text``, others ignored).

    ``ids`` is an array of integers, closed by the end id. NULL and empty texts have that id only,
    repeated rows are encoded each, and an empty table gives an empty one. ``n_differing`` counts the
    words for which the library's ids had to replace those of the agenda.
    """
    end = ""  # the word that closes every text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(model)
        kept: dict[str, bytes] = {}
        differing: set[str] = set()
        for batch in _small(batches):
            words = batch.column(1).flatten().dictionary_encode()
            distinct = words.dictionary.to_pylist()
            if len(kept) > KEPT_WORDS:
                kept, differing = {}, set()
            kept[end] = np.array([vocabulary.library.eos_id()], dtype=np.int32).tobytes()
            new = [word for word in distinct if word not in kept]
            for word, ours, theirs in zip(new, vocabulary.encode_words(new), vocabulary.library_ids(new), strict=True):
                kept[word] = np.array(theirs, dtype=np.int32).tobytes()
                if ours != theirs:
                    differing.add(word)
            found = [kept[word] for word in distinct]
            ends = pa.array(np.cumsum([0, *map(len, found)]) // 4, pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(found), dtype=np.int32))).take(words.indices)
            wrong = np.array([word in differing for word in distinct], dtype=bool)[words.indices.to_numpy()]
            texts = batch.column(1).offsets.to_numpy()
            texts = texts - texts[0]
            ids = pa.ListArray.from_arrays(pa.array(lists.offsets.to_numpy()[texts]), lists.flatten())
            counts = np.concatenate([[0], np.cumsum(wrong)])[texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(np.diff(counts))], ["doc_id", "ids", "n_differing"])

    spaced = F.replace(F.concat(F.lit(" "), F.nullif("text", F.lit(""))), F.lit(" "), F.lit(SPACE))
    found = F.regexp_extract_all(F.coalesce(spaced, F.lit("")), F.lit(vocabulary_of(model).word_pattern), F.lit(0))
    rows = docs.select("doc_id", F.array_append(found, F.lit(end)).alias("words"))
    schema = docs.select("doc_id", F.array().cast("array<int>").alias("ids"), F.lit(0).cast("long").alias("n_differing")).schema
    return rows.mapInArrow(run, schema)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (with an array column ``ids``) and the text of each row's ids as ``decoded``.

    NULL or no ids give an empty text; repeated rows are decoded each, an empty table gives an empty one.
    """

    columns = [*encoded.columns, "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(model)
        for batch in _small(batches):
            texts = [vocabulary.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], columns)

    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit("")).schema)
