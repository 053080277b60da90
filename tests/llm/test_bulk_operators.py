"""Ranked search, collocations and packing against plain versions that compare or count everything."""

import math
import os
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from fleetwatch.llm import collocations, jobs, packing, ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def best_documents(docs, queries, limit):
    terms = lambda text: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    counted = [(i, Counter(terms(text))) for i, text in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n, total = sum(size > 0 for size in sizes), sum(sizes)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in queries:
        scores = []
        for (doc, c), size in zip(counted, sizes):
            if size:
                m = 75 + 25 * size * n // total
                score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
                scores.append((-score, doc))
        best = sorted(s for s in scores if s[0] < 0)[:limit]
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("limit", [3, 20])
def test_search_equals_scoring_every_document(spark, docs, texts, limit):
    queries = [(i, t) for i, t in enumerate([texts[0][:300], texts[3][100:200], "same same words", None, "", "...", "menu É ß", "menu É ß"])]
    asked = spark.createDataFrame(queries, "item_id int, text string")
    assert rows(ranked_search.search(docs, asked, limit=limit)) == best_documents(enumerate(texts), queries, limit)


def test_search_in_small_blocks_of_documents_and_queries(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 500)
    queries = [(i, t) for i, t in enumerate(texts[:6])]
    asked = spark.createDataFrame(queries, "item_id int, text string")
    assert rows(ranked_search.search(docs.repartition(5), asked)) == best_documents(enumerate(texts), queries, 20)


def test_later_blocks_need_the_scores_already_found():
    best = ranked_search.BestDocuments(2)
    lists = [([0, 1, 2, 3], [5, 1, 1, 9]), ([1], [3])]
    lists = [(ranked_search.np.array(p), ranked_search.np.array(s)) for p, s in lists]
    best.add(*ranked_search.search_block(lists, 4, best.needed()))
    assert (best.ids.tolist(), best.scores.tolist(), best.needed()) == ([3, 0], [9, 5], 5)
    places, scores = ranked_search.search_block(lists, 4, 5)
    assert dict(zip(places.tolist(), scores.tolist())) == {0: 5, 3: 9}


def test_search_without_documents_or_queries(spark, docs, no_docs):
    asked = spark.createDataFrame([(1, "same words")], "item_id int, text string")
    assert ranked_search.search(no_docs, asked).collect() == []
    assert ranked_search.search(docs, asked.limit(0)).collect() == []
    assert ranked_search.search(docs.withColumn("text", docs.id.substr(9, 1)), asked).collect() == []


def phrases(docs, min_count, limit):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= min_count]
        inside = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and f[p[i:j]] <= f[p]}
        scored = []
        for p in set(frequent) - inside:
            score, cut = min((1000 * f[p] * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, l, r, words[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("min_count, limit", [(2, 2000), (3, 5)])
def test_collocations_equal_counting_every_phrase(spark, docs, texts, min_count, limit):
    langs = [None if i % 5 == 0 else "s" for i in range(len(texts))]
    extra = ["a b c d e f", "a b c d e f. a b c", "x a b", "x\ta  b\x0bc", "ü Ü,a"] * 2
    more = spark.createDataFrame([(t, "s") for t in extra], "text string, lang string")
    all_docs = docs.selectExpr("text", "source AS lang").unionAll(more)
    expected = phrases([*zip(texts, langs), *((t, "s") for t in extra)], min_count, limit)
    assert rows(collocations.collocations(all_docs, min_count=min_count, limit=limit)) == expected
    assert len(expected) >= min(limit, 10)


def test_full_filter_changes_no_phrase(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(collocations, "FILTER_BITS", 9)
    langs = [None if i % 5 == 0 else "s" for i in range(len(texts))]
    assert rows(collocations.collocations(docs, lang_col="source", min_count=2)) == phrases(zip(texts, langs), 2, 2000)


def test_no_collocations_without_documents(spark, no_docs):
    assert collocations.collocations(no_docs, lang_col="source").collect() == []


@pytest.mark.parametrize("capacity", [16, 1024])
def test_packed_pieces_give_back_every_document_without_padding(spark, docs, texts, capacity):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    found = packing.pack_documents(docs.repartition(3), jobs.read_vocabulary(), capacity=capacity).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        documents[r.doc_id].append((r.start, r.length, bytes(r.token_ids), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted(documents.pop(i))
        assert b"".join(p[2] for p in pieces) == b"".join(n.to_bytes(4, "little") for n in ids)
        assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:k]) for k in range(len(pieces))]
        assert {p[3] for p in pieces} == {len(ids)}
    assert not documents
    for pieces in sequences.values():
        pieces.sort()
        size = sum(length for _, length in pieces)
        assert [at for at, _ in pieces] == [sum(length for _, length in pieces[:k]) for k in range(len(pieces))]
        assert size <= capacity and size.bit_count() == 1
    assert sum(sum(n for _, n in p) < capacity for p in sequences.values()) <= 3 * 11 * 10


def test_packing_repeated_rows_and_none(spark, repeated_rows, no_docs):
    vocabulary = jobs.read_vocabulary()
    assert packing.pack_documents(no_docs, vocabulary).collect() == []
    firsts = packing.pack_documents(repeated_rows, vocabulary).filter("start = 0")
    assert sorted((r.doc_id or 0) for r in firsts.collect()) == [0, 1, 1, 2, 2]
    with pytest.raises(ValueError):
        packing.pack_documents(no_docs, vocabulary, capacity=1000)
