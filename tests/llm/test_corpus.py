"""The corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import comb

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from versionwatch.llm import bpe, digests, licenses, lines, mixing, passages, quality, rules, simhash, urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, rest string, lines int"
WORD = r"[^\x20\x09-\x0D]+"


def _texts() -> dict[int, str | None]:
    """Made-up prose with shared lines, copies, an edited copy, and odd texts."""
    rnd = random.Random(7)
    vocabulary = ["".join(rnd.choices("aeionrstlé", k=rnd.randint(2, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rnd.choices(vocabulary, k=n)).capitalize() + "."
    texts: dict[int, str | None] = {i: "\n".join(prose(rnd.randint(4, 40)) for _ in range(4)) for i in range(40)}
    for i in range(0, 12, 3):
        texts[i] += "\n  All rights are Reserved by the owner\t"
    texts[40], texts[41] = texts[5], texts[5].replace("a", "á", 1)
    texts |= {42: None, 43: "", 44: " \n\t\n", 45: "x", 46: "ab " * 4000, 47: prose(9000), 48: "🙂" * 40, 49: "don't  stop\r\n\n 12345 !?"}
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", "c", None)[i % 4], None, "1", "2", 3) for i, t in _texts().items()]
    return spark.createDataFrame([*rows, rows[5], rows[42]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_shared_lines_leave_all_but_the_last_document(docs):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    holders = Counter(k for _, t in rows for k in {key(x) for x in t.split("\n")} if len(k) >= 20)
    last = {k: max(i for i, t in rows if k in {key(x) for x in t.split("\n")}) for k, n in holders.items() if n >= 3}
    expected = Counter((i, "\n".join(x for x in t.split("\n") if last.get(key(x), i) == i)) for i, t in rows)
    found = lines.drop_shared_lines(docs).collect()
    assert Counter((r.doc_id, r.text) for r in found) == expected
    assert sum(r.n_dropped for r in found) > 0


def test_near_duplicates_match_all_pairs(docs):
    def code(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = {r.doc_id: code(r.text) for r in docs.collect()}
    group = {i: i for i in codes}
    for _ in codes:
        group = {i: min(group[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 3) for i in codes}
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (codes[i], group[i]) for i in codes}


def test_rows_without_id_or_with_a_shared_one_are_kept(spark):
    """Made-up texts: one copy, two texts without id, two different texts under one id."""
    prose = [" ".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=60)) for i in range(5)]
    rows = [(1, prose[0]), (2, prose[0]), (None, prose[0]), (None, prose[1]), (None, prose[1]), (None, prose[2]), (3, prose[3]), (3, prose[4])]
    texts = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id int, text string, source string")
    expected = Counter([(1, prose[0]), (None, prose[1]), (None, prose[2]), (3, prose[3]), (3, prose[4])])
    kept = simhash.one_per_group(texts)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == expected
    mixed = mixing.mixed_documents(kept, block_words=60).collect()
    assert Counter((r.doc_id, r.text) for r in mixed) == expected


def test_dense_group_of_fingerprints_is_one_component():
    """Thousands of codes around one centre, and a chain whose ends are far apart."""
    import numpy as np

    rnd = random.Random(1)
    near = {sum(1 << b for b in rnd.sample(range(16, 64), 2)) for _ in range(1100)} | {0}
    chain = {(1 << k) - 1 << 16 for k in range(3, 40, 3)}
    codes = np.array(sorted(near | chain), dtype=np.uint64)
    label = simhash.ShardTrees(np.zeros(len(codes), dtype=np.int64), codes).components(3)
    assert set(label.tolist()) == {0}


def test_repeated_passages_match_brute_force(docs):
    first: dict[bytes, int] = {}
    expected = {}
    for r in sorted(docs.distinct().collect(), key=lambda r: r.doc_id):
        data = (r.text or "").encode()
        gone = set()
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], r.doc_id) < r.doc_id:
                gone |= set(range(at, at + 50))
        spans = sum(1 for at in gone if at - 1 not in gone)
        expected[r.doc_id] = (len(data), len(gone), spans, bytes(b for at, b in enumerate(data) if at not in gone))
    found = passages.drop_repeated_passages(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert expected[40][1] == expected[40][0]


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, vocabulary):
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect():
        ids = [int.from_bytes(r.ids[i : i + 4], "little") for i in range(0, len(r.ids), 4)]
        assert ids == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded).decode() == texts[r.doc_id]


def test_long_word_is_encoded_exactly(vocabulary):
    library = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={})
    ranks = {t: i for i, t in enumerate(vocabulary)}
    for word in ("=" * 999, "".join(random.Random(2).choices("etaoinshrdé", k=3000))):
        assert bpe.encode_word(word.encode(), ranks) == library.encode_ordinary(word)


def test_mixture_comes_near_its_targets(docs):
    found = mixing.taken_words(docs, block_words=8).collect()
    assert len(found) == docs.count()
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.taken_words(docs.repartition(7), block_words=8).collect()))
    by_source = defaultdict(list)
    for r in found:
        assert r.taken <= 3 * r.size
        by_source[r.source_size, r.target].append(r.taken)
    assert sum(t for _, t in by_source) == pytest.approx(sum(r.size for r in found))
    for (size, target), taken in by_source.items():
        assert target <= 3 * size
        assert sum(taken) == pytest.approx(target, rel=0.05, abs=24)


def test_text_statistics_match_brute_force(docs):
    def expected(text):
        words, repeats = re.findall(WORD, text), defaultdict(list)
        for i in range(len(words) - 7):
            repeats[tuple(words[i : i + 8])].append(i)
        covered = {i + k for at in repeats.values() if len(at) > 1 for i in at for k in range(8)}
        full = [x for x in text.split("\n") if re.search(WORD, x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(covered)

    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in rules.text_statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(texts[r.doc_id])


def test_binomial_tail_is_exact(spark):
    for n, k, p in ((400, 3, 0.02), (2000, 0, 0.005), (5000, 12, 0.005)):
        share = Fraction(p)
        exact = sum(comb(n, j) * share**j * (1 - share) ** (n - j) for j in range(k + 1))
        found = spark.range(1).select(rules.binomial_tail(F.lit(n).cast("long"), F.lit(k).cast("long"), p)).first()[0]
        assert found == pytest.approx(float(exact), rel=1e-9)


def test_learned_cutoffs_reject_symbol_noise_and_spare_good_texts(spark):
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.concat(F.substring(F.sha2((F.col("id") * 41 + i).cast("string"), 256), 1, 6), F.when(F.col("id") % 10 == 0, "***").otherwise(""))), " ")
    texts = spark.range(20_000).select(F.col("id").alias("doc_id"), words.alias("text"), F.lit("en").alias("lang"))
    labels = texts.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    judged = rules.apply_quality_rules(texts, labels).groupBy((F.col("doc_id") % 10 == 0).alias("noise")).agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    assert {r.noise: r.kept for r in judged.collect()} == {True: 0.0, False: 1.0}


def test_a_few_hundred_labels_are_enough_to_learn_cutoffs(spark):
    """Made-up texts; some good ones repeat a line, which must not hold up the rule for symbols."""
    words = lambda i, end: " ".join(f"w{i * 40 + k}{end}" for k in range(40))
    rows = [(i, words(i, "" if i % 10 else "***") + ("\nsame\nsame" if i % 100 == 1 else ""), ("de", "fr")[i % 20 > 9], int(i % 10 > 0)) for i in range(700)]
    texts = spark.createDataFrame(rows, "doc_id int, text string, lang string, quality int")
    kept = {r.doc_id: r.kept for r in rules.apply_quality_rules(texts.drop("quality"), texts.select("doc_id", "quality")).collect()}
    assert not any(kept[i] for i in range(0, 700, 10))
    assert sum(kept.values()) >= 0.98 * 630


def test_classifier_is_right_on_held_out_texts(spark, data_dir):
    root = os.path.dirname(data_dir)
    texts, labels = (spark.read.parquet(f"{root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 1
    model = quality.train(texts, labels.filter(~held_out))
    scored = quality.score(texts.join(labels.filter(held_out).filter("quality IS NOT NULL"), "doc_id"), model, "quality").toPandas()
    kept = scored.groupby("quality").score.apply(lambda s: (s >= quality.THRESHOLD).mean())
    assert kept[1] > 0.95 and kept[0] < 0.3


def test_fingerprints_recognise_edited_texts(docs):
    found = digests.edit_report(docs).collect()
    assert len(found) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {}
    for r in found:
        assert prints.setdefault(texts[r.doc_id] or "", r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if r.doc_id < 40 and r.doc_id != 5:  # the next document of a repeated row is its copy
            assert r.near_edited > 0.4 > r.near_next


def test_redirects_carry_blocks_unless_a_name_is_allowed(spark):
    """Made-up pages: a chain to a blocked host, and one that also has an allowed name."""
    canonical = '<link href="https://bad.net/x" rel="canonical">'
    pages = spark.createDataFrame(
        [(1, "http://a.org/1", canonical), (2, "http://b.org/2#top", None), (3, "http://c.org/3", "<p>"), (4, None, canonical), (5, "no address", ""), (6, "http://B.ORG", ""), (7, "https://sub.bad.net/en/?q=://", "")],
        "page_id int, url string, html string",
    )
    redirects = spark.createDataFrame([("https://b.org/2", "http://a.org/1"), ("http://c.org/3", "http://good.net/en/1"), ("http://c.org/3", "http://x.net/")], "url string, target string")
    known = spark.createDataFrame([("net", "/", "block"), ("good.net", "/en/", "allow"), ("bad.net", "/en", "allow")], "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, known, redirects).collect()}
    assert found == {
        1: ("a.org", "/1", None, "block"), 2: ("b.org", "/2", None, "block"), 3: ("c.org", "/3", None, "allow"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("b.org", "", None, "allow"), 7: ("sub.bad.net", "/en/", "bad.net/en", "allow"),
    }


def test_relative_links_stay_on_their_site(spark):
    cases = {
        "index.html": "http://a.org/x/index.html", "?page=1": "http://a.org/x/y?page=1", "../z/./w?q=../1#top": "http://a.org/z/w?q=../1", "..": "http://a.org/",
        "/r/../s/": "http://a.org/s/", "//b.org/t": "http://b.org/t", "https://b.org/../t": "https://b.org/../t", "#": None, "mailto:me": None,
    }
    rows = spark.createDataFrame([("http://a.org/x/y?q=/1/2", t) for t in cases], "url string, target string")
    assert {r.target: r.found for r in rows.withColumn("found", urls.resolved(F.col("url"), F.col("target"))).collect()} == cases
    canonical = '<link rel="canonical" href="index.html">'
    pages = spark.createDataFrame([(1, "http://a.org/1", canonical), (2, "http://b.net/2", canonical), (3, "http://b.org", canonical), (4, "http://b.org/index.html", "")], "page_id int, url string, html string")
    known = spark.createDataFrame([("net", "/", "block"), ("b.org", "/index", "block")], "host string, path string, verdict string")
    assert {r.page_id: r.verdict for r in urls.judge_urls(pages, known).collect()} == {1: "allow", 2: "block", 3: "block", 4: "block"}


def test_aliases_are_found_however_their_address_is_spelt(spark):
    """Made-up links whose targets differ in the host's case, in ``&amp;`` and in an empty path."""
    link = lambda target: f'<link rel="canonical" href="{target}">'
    pages = [(1, "http://a.org/1", link("http://Bad.ORG/x")), (2, "http://a.org/2", link("http://bad.org/x?a=1&amp;b=2")), (3, "http://a.org/3", link("http://BAD.com"))]
    others = [(4, "http://bad.org/x", ""), (5, "http://bad.org/x?a=1&b=2", ""), (6, "http://bad.com/", ""), (7, "http://a.org/4", link("http://a.org/X")), (8, "http://a.org/x", "")]
    known = spark.createDataFrame([("bad.org", "/x", "block"), ("bad.com", "/", "block")], "host string, path string, verdict string")
    found = urls.judge_urls(spark.createDataFrame(pages + others, "page_id int, url string, html string"), known).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {1, 2, 3, 4, 5, 6}


def test_chains_of_aliases_match_a_search(spark):
    """Made-up pages in rings, chains and one hub; each takes the verdict of whatever it is linked to."""
    rnd = random.Random(11)
    names = [f"http://h{i}.{'bad' if i % 37 == 0 else 'good' if i % 41 == 0 else 'org'}/{i}" for i in range(400)]
    pairs = [(i, i + 1) for i in range(100)] + [(200, i) for i in range(201, 260)] + [(rnd.randrange(260, 400), rnd.randrange(260, 400)) for _ in range(90)]
    rows = [(i, name, "") for i, name in enumerate(names)]
    redirects = spark.createDataFrame([(names[a], names[b]) for a, b in pairs], "url string, target string")
    known = spark.createDataFrame([("bad", "/", "block"), ("good", "/", "allow")], "host string, path string, verdict string")
    group = list(range(400))
    for _ in range(400):
        before = list(group)
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    kinds = defaultdict(set)
    for i, name in enumerate(names):
        kinds[group[i]].add(name.split("/")[2].split(".")[1])
    verdict = lambda i, name: "block" if ".bad/" in name or (".org/" in name and "bad" in kinds[group[i]] and "good" not in kinds[group[i]]) else "allow"
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string"), known, redirects).collect()
    assert {r.page_id: r.verdict for r in found} == {i: verdict(i, name) for i, name in enumerate(names)}


def test_every_passage_of_a_dictionary_counts():
    """Random passages, so that each is only compressible with its own copy in the dictionary."""
    rnd = random.Random(2)
    passages = ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=quality.PASSAGE_CHARS)) for _ in range(quality.PASSAGES)]
    model = quality.CompressionClassifier(quality.joined_passages(passages), b"\n" * 8)
    good, _ = model.compressors()
    assert all(len(good.compress(p[100:600].encode())) < 100 for p in passages)
    assert len(quality.joined_passages(["é" * 5000] * 300)) <= quality.DICTIONARY_BYTES


def test_repetitive_texts_differ():
    one, other, none = digests.fingerprints([b"ab " * 500, b"xyz, " * 300, b""])
    assert one and other and one != other and not none
    assert digests.fingerprints([b"ab " * 500]) == [one]


def test_counts_do_not_depend_on_the_ansi_mode(spark, docs):
    found = lambda: Counter((r.doc_id, r.n_dropped) for r in lines.drop_shared_lines(docs).collect())
    expected, before = found(), spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert found() == expected
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_files_inherit_the_nearest_licence(spark):
    files = [(1, "LICENSE", "Released under the MIT License."), (2, "a/x.py", "import os"), (3, "b/COPYING.txt", "x\nLicensed under the Apache License, Version 2.0"), (4, "b/c/d.py", None), (5, "b/e.py", "# Licensed under CC BY-NC 4.0."), (6, None, "text")]
    found = {r.doc_id: (r.license, r.inherited_from) for r in licenses.file_licenses(spark.createDataFrame(files, "doc_id int, path string, text string")).collect()}
    assert found == {1: ("MIT", None), 2: ("MIT", ""), 3: ("Apache-2.0", None), 4: ("Apache-2.0", "b"), 5: ("CC-BY-NC-4.0", None), 6: (None, None)}


def test_empty_tables_give_empty_results(spark, docs, vocabulary):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    results = [
        lines.drop_shared_lines(none), simhash.near_duplicates(none), passages.drop_repeated_passages(none), bpe.encode(none, vocabulary),
        mixing.taken_words(none), rules.apply_quality_rules(none, labels), quality.score(none, quality.train(none, labels)), digests.edit_report(none),
        licenses.file_licenses(none.withColumn("path", F.lit("a"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_stages_keep_the_columns_of_the_documents(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, data_dir)
        assert after.schema.names == docs.schema.names
        assert after.count() > 0
