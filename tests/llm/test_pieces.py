"""SentencePiece encoding and decoding against the library, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece

from versionwatch.llm import pieces, queries


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _texts() -> list[str | None]:
    rnd = random.Random(3)
    signs = " ▁aeinrst\n\t<>0x1éß中\U0001f600́.”«»—ﬁ½"
    mixed = ["".join(rnd.choices(signs, k=rnd.randint(1, 40))) for _ in range(1500)]
    odd = [None, "", " ", "   ", " a", "a ", "▁", "a\x00b", "﻿a�", "<s></s><unk><0x0A>", "한국 हिन्दी ไทย", "🙂" * 30]
    long = ["a" * 5000, " " * 300 + "x", "ab" * 400 + ". " + "$" * 900, "naïve words " * 3000, "".join(rnd.choices("etaoin", k=3000))]
    return [*odd, *odd[:3], *long, *mixed]


def test_ids_and_texts_equal_the_library(spark, model, library):
    texts = _texts()
    rows = [(i, text, [7], "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids array<int>, decoded string").repartition(3)
    found = pieces.decode(pieces.encode(docs, model), model).collect()
    assert len(found) == len(texts)
    for row in found:
        expected = [*library.encode(texts[row.doc_id] or ""), library.eos_id()]
        assert (row.ids, row.decoded, row.n_differing) == (expected, library.decode(expected), 0), texts[row.doc_id]


def test_any_ids_decode_as_in_the_library(model, library):
    """Ids in an order that no text has, such as half a character between control ids."""
    vocabulary, rnd = pieces.PieceVocabulary(model), random.Random(5)
    byte = vocabulary.bytes
    some = [0, 1, 2, *(byte[b] for b in (0x20, 0x41, 0xE2, 0x96, 0x81, 0xED, 0xA0, 0xF0)), *library.encode(" a  the ▁")]
    for _ in range(5000):
        ids = rnd.choices(some, k=rnd.randint(0, 9))
        assert vocabulary.decode(ids) == library.decode(ids), ids


def test_empty_tables(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.decode(pieces.encode(docs, model), model).collect() == []


def test_digests_of_stored_documents(spark, data_dir, library):
    texts = {r.doc_id: r.text or "" for r in queries.read(spark, data_dir, "documents").collect()}
    found = queries.piece_digests(spark, data_dir).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in found:
        ids = [*library.encode(texts[row.doc_id]), library.eos_id()]
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))
