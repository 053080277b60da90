"""Operators on documents, held against plain Python versions over small made-up rows."""

import base64
import random
import tracemalloc
from collections import Counter

import by_hand
import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from fleetwatch.llm import byte_bpe, decontamination, license_scan, line_quality, passage_dedup, personal_data, simhash, suffix_dedup
from fleetwatch.llm.components import connected_components
from fleetwatch.llm.jobs import read_vocabulary


def test_quality_counts(docs, texts):
    rows = line_quality.judge_documents(docs).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert got == {i: by_hand.quality(t) for i, t in enumerate(texts)}


def test_boilerplate_goes_and_copies_stay(spark):
    menu = "Home | About | Contact | Imprint and everything else that a menu may hold on a page of this one host"
    rng = random.Random(1)

    def body(lines: int) -> str:
        return "\n".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(lines))

    pages = [(i, f"{menu}\n{body(6)}", "a") for i in range(30)]
    thin = [(100 + i, f"{menu}\npage {i}", "a") for i in range(3)]
    copied = body(5)
    copies = [(200 + i, copied, "a") for i in range(40)]
    kept = {r.doc_id: r.text for r in line_quality.clean_documents(spark.createDataFrame(pages + thin + copies, "doc_id long, text string, source string")).collect()}
    assert kept.keys() == {i for i, *_ in pages + copies}
    assert all(menu not in text for text in kept.values())
    assert kept[200] == copied


@pytest.mark.parametrize("menu_lines, own_lines", [(1, 1), (10, 5), (20, 20)])
def test_menus_of_several_lines_are_found_on_every_host(spark, menu_lines, own_lines):
    rng = random.Random(menu_lines)
    line = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(5))
    menus = {host: [line() for _ in range(menu_lines)] for host in "abcde"}
    copied = [line() for _ in range(8)]
    rows = [(host, "\n".join(menu + [line() for _ in range(own_lines)])) for host, menu in menus.items() for _ in range(60)]
    rows += [("copies", "\n".join([*copied[:7], line()])) for _ in range(60)]
    docs = spark.createDataFrame([(i, text, host) for i, (host, text) in enumerate(rows)], "doc_id long, text string, source string")
    frequent = line_quality.frequent_lines(line_quality.text_statistics(docs)).groupBy("host").count().collect()
    assert {r.host: r["count"] for r in frequent} == dict.fromkeys("abcde", menu_lines)


def test_simhash_groups(docs, texts):
    prints = {i: by_hand.simhash(t) for i, t in enumerate(texts)}
    groups = by_hand.components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_fingerprints_up_to_three_bits_apart_are_linked(spark):
    rng = np.random.default_rng(3)
    base = [int(x) for x in rng.integers(0, 2**63, 20)]
    prints = {b ^ sum(1 << int(i) for i in rng.choice(63, n, replace=False)) for b in base for n in range(6)}
    rows = list(enumerate(sorted(prints)))
    links = simhash.fingerprint_links(spark.createDataFrame([(p, i) for i, p in rows], "fp long, node long")).collect()
    expected = {frozenset((i, j)) for i, p in rows for j, q in rows if i < j and (p ^ q).bit_count() <= 3}
    assert {frozenset((r.a, r.b)) for r in links} == expected


def test_components_of_a_long_path_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(50, 50), (60, 61), (61, 60), (None, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(41), 0) | {60: 60, 61: 60}


@pytest.mark.parametrize("items", [[], [(7, None), (8, "")], "passages"])
def test_contamination(spark, docs, texts, items):
    if items == "passages":
        words = texts[3].split()
        items = [(1, " ".join(words[5:30]).upper()), ("2", texts[16][:200]), (3, "two words"), (4, "one"), (None, "σ’S ÉTÉ"), (5, " ".join(words[40:49]))]
    rows = spark.createDataFrame([(str(i), t) for i, t in items], "item_id string, text string")
    got = {r.doc_id: (r.n_words, len(r.hits), len(r["items"])) for r in decontamination.benchmark_hits(docs, rows).collect()}
    assert got == {i: by_hand.contamination(t, items)[:3] for i, t in enumerate(texts)}


def test_personal_data_by_form(docs, texts):
    got = {r.doc_id: [tuple(s) for s in r.base] for r in personal_data.personal_data(docs).collect()}
    assert got == {i: by_hand.personal_spans(t) for i, t in enumerate(texts)}


def test_contexts_reveal_unknown_identifiers(spark):
    # Made-up numbers; the last has no country code, so that no form describes it.
    rows = [(i, f"please write or telephone: +49 30 1234{i:03d}0 today, thank you") for i in range(12)] + [(99, "telephone: 030/1234567, or come by on day 12345 now")]
    rows = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data(rows).collect()}
    assert found[99].base == [] and [tuple(s) for s in found[99].spans] == [(11, 3, 22)]
    clean = {r.doc_id: r.text for r in personal_data.redact(rows).collect()}
    assert clean[99] == "telephone: [PHONE], or come by on day 12345 now"
    assert clean[3] == "please write or telephone: [PHONE] today, thank you"


def test_contexts_are_learned_although_many_numbers_are_unknown(spark):
    # Made-up numbers; those without a country code are known from their context alone.
    rows = [(i, f"telephone: +49 30 1234{i:03d}0 today") for i in range(12)]
    rows += [(100 + i, f"telephone: {area} 12345{i:02d}, or come by") for i, area in enumerate(["030", "(030)"] * 5)]
    clean = {r.doc_id: r.text for r in personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean == {i: "telephone: [PHONE] today" if i < 100 else "telephone: [PHONE], or come by" for i, _ in rows}


@pytest.mark.parametrize("before, number, known", [
    ("invoice", lambda rng: f"{rng.randrange(10**12, 10**13)}", []),
    ("part number", lambda rng: f"{rng.randrange(10**7, 10**8)}", [f"+49 30 1234{i}67" for i in range(6)]),
])
def test_chance_matches_teach_no_context(spark, before, number, known):
    # Made-up numbers. Some long ones pass the check of card numbers by chance.
    rng = random.Random(2)
    values = [*known, *(number(rng) for _ in range(300))]
    rows = spark.createDataFrame([(i, f"{before} {value} was paid") for i, value in enumerate(values)], "doc_id long, text string")
    assert all(r.spans == r.base for r in personal_data.personal_data(rows).collect())


def test_tokens_equal_the_reference_library_and_decode(docs, texts):
    vocabulary = read_vocabulary()
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, vocabulary.splitlines())}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.tokenize(docs, vocabulary).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id] or "")
        assert row.decoded == (texts[row.doc_id] or "").encode()


def test_long_repeats_are_removed(docs, texts):
    got = {r.doc_id: (r.n_bytes, r.n_bytes - len(r.kept), r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert got == by_hand.without_repeats(dict(enumerate(texts)))


def test_strings_of_one_hash_are_parted_until_a_task_can_hold_them(docs, texts, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SORT_BYTES", 1)
    got = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert got == {i: x[3] for i, x in by_hand.without_repeats(dict(enumerate(texts))).items()}


def test_sorted_suffixes_equal_counted_strings():
    rng = random.Random(4)
    for letters in (b"a", b"ab", b"abcdefgh") * 50:
        parts = [bytes(rng.choices(letters, k=rng.randint(1, 120))) for _ in range(3)]
        runs = [b"".join(rng.choices(parts, k=rng.randint(1, 4))) + b"-" * 40 for _ in range(rng.randint(1, 5))]
        counts = Counter(run[i : i + 40] for run in runs for i in range(len(run) - 39))
        expected = [[i for i in range(len(run) - 39) if counts[run[i : i + 40]] > 1] for run in runs]
        assert [found.tolist() for found in suffix_dedup.repeated_starts(runs, 40)] == expected


def test_repetitive_texts_need_little_memory():
    size = 1 << 20
    tracemalloc.start()
    (starts,) = suffix_dedup.repeated_starts([b"x" * size])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(starts) == size - suffix_dedup.MIN_BYTES + 1
    assert peak < 100 * size


def test_shared_passages(docs):
    found = {(r.doc_id, r.other) for r in passage_dedup.repeated_passages(docs).collect()}
    # Copies, a near copy, and a passage inside two texts; the odd texts repeat only themselves.
    assert {(12, 0), (13, 0), (14, 0), (15, 3), (16, 4), (16, 15)} <= found
    assert all(a <= 16 or a == 28 for a, _ in found)


def test_all_passages_of_a_pair_are_found(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    one, two, three = prose(60), prose(70), prose(80)
    rows = [(1, f"{one} {prose(90)} {two} {prose(90)} {three}"), (2, f"{prose(40)} {one} {prose(100)} {two} {prose(100)} {three}")]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    ranges = sorted((r.first_word, r.last_word) for r in found)
    assert len(ranges) == 3
    assert all(a <= first and last <= b for (a, b), (first, last) in zip(ranges, [(40, 100), (200, 270), (370, 450)]))


def test_passages_are_found_behind_documents_that_share_phrases(spark):
    rng = random.Random(3)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = prose(50)
    # Earlier documents hold every phrase of the passage, but never the whole.
    phrases = [passage[at : at + 10] for at in range(0, 41, 5)] * 6
    rows = [(i, " ".join(prose(70) + phrase + prose(70))) for i, phrase in enumerate(phrases)]
    rows += [(i, " ".join(prose(60) + passage + prose(60))) for i in (100, 101)]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.other) for r in found] == [(101, 100)]


def test_passages_found_against_comparing_all_pairs(spark):
    rng = random.Random(5)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts = []
    for number in range(200):
        passage = prose(rng.randint(50, 100))
        edited = list(passage)
        for at in rng.sample(range(len(passage)), number % 4):
            edited[at] = "edited"
        texts += [" ".join(prose(rng.randint(0, 90)) + words + prose(rng.randint(0, 90))) for words in (passage, edited)]
    found = passage_dedup.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    shingles = [passage_dedup.shingles_of(text.encode()) for text in texts]
    expected = {(i, j) for i in range(len(texts)) for j in range(i) if passage_dedup.similar_ranges(shingles[i], shingles[j])}
    got = {(r.doc_id, r.other) for r in found}
    assert len(expected) > 100 and got <= expected
    assert len(got) >= 0.95 * len(expected)


def test_comparisons_grow_with_the_texts_that_share_a_phrase(spark, monkeypatch):
    rng = random.Random(6)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    phrase, compared = prose(35), []
    with_shingles = passage_dedup._with_shingles
    monkeypatch.setattr(passage_dedup, "_with_shingles", lambda scratch, pairs, shingles: compared.append(pairs.count()) or with_shingles(scratch, pairs, shingles))
    totals = []
    for size in (200, 400):
        compared.clear()
        rows = [(i, " ".join(prose(40) + phrase + prose(40))) for i in range(size)]
        assert passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
        totals.append(sum(compared))
    assert totals[1] < 3 * totals[0] and totals[1] < 10 * 400


def test_license_notices(spark):
    long_notice = "This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License"
    rows = [(1, "a b c. RELEASED under the MIT License! d"), (2, "the MIT License was released"), (3, f"x {long_notice} y"), (4, None), (5, "")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), license_scan.notice_table(spark))
    assert {(r.doc_id, r.license, r.first_word) for r in found.collect() if r.containment == 1} == {(1, "MIT", 3), (3, "CC-BY-SA-4.0", 1)}


def test_whole_licence_texts_and_file_headers(spark):
    rows = [(r.license, r.text) for r in license_scan.notice_table(spark).collect() if len(r.text.split()) > 50]
    docs = [(i, f"Copyright (c) 2020 Somebody\n\n{text}\nimport os") for i, (_, text) in enumerate(rows)]
    found = license_scan.scan_licenses(spark.createDataFrame(docs, "doc_id long, text string"), license_scan.notice_table(spark)).collect()
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "GPL-2.0", "Apache-2.0"} <= {name for name, _ in rows}
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(rows)]


def test_rows_without_an_id_are_treated_like_others(spark, texts):
    def table(missing):
        menu = "Home and contact and imprint"
        pages = [(i, f"{menu}\n{i} {texts[i % 12]} {i}\n{texts[(i + 5) % 12]} {i}") for i in range(1, 26)]
        return spark.createDataFrame([(missing, f"{menu}\n{texts[3]}\n{texts[4]}"), *((i, t) for i, t in pages)], "doc_id long, text string").withColumn("source", F.lit("a"))

    benchmark = spark.createDataFrame([("1", " ".join(texts[3].split()[:20]))], "item_id string, text string")
    for operator, value in [
        (lambda d: decontamination.benchmark_hits(d, benchmark), "hits"), (line_quality.judge_documents, "removed_chars"), (suffix_dedup.remove_repeats, "kept"),
    ]:
        with_id, without = ({r.doc_id or 0: r[value] for r in operator(table(missing)).collect()} for missing in (0, None))
        assert with_id[0] and without == with_id


OPERATORS = {
    "quality": line_quality.judge_documents,
    "cleaning": line_quality.clean_documents,
    "simhash": simhash.near_duplicates,
    "simhash filter": simhash.drop_near_duplicates,
    "personal data": personal_data.personal_data,
    "redaction": personal_data.redact,
    "suffixes": suffix_dedup.remove_repeats,
    "passages": passage_dedup.repeated_passages,
    "decontamination": lambda docs: decontamination.drop_contaminated(docs, docs.select(F.col("doc_id").alias("item_id"), "text").filter("doc_id = 99")),
    "licences": lambda docs: license_scan.scan_licenses(docs, license_scan.notice_table(docs.sparkSession)),
}
#: Rows that each operator returns for the five of ``repeated_rows``.
ROWS = {"quality": 5, "cleaning": 4, "simhash": 5, "simhash filter": 3, "personal data": 5, "redaction": 5, "suffixes": 5, "passages": 0, "decontamination": 5, "licences": 0}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_repeated_rows(no_docs, repeated_rows, name):
    assert OPERATORS[name](no_docs).count() == 0
    assert OPERATORS[name](repeated_rows).count() == ROWS[name]
