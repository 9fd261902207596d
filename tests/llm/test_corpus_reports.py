"""Ranked search, source divergence and benchmark leaks against plain versions.

All texts are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from barlake.llm import contamination, divergence, ranked_search

LOWER = {k: k + 32 for k in range(65, 91)}
DOCS = "doc_id long, text string, lang string, source string, rank int, term string"
ODD_TEXTS = [None, "", " \n\t", "a", "Don't  STOP\r\nit's 7up", "É É ÉTÉ été", "日本語 text 日本語", "W" * 5000, "-" * 40, "a b c " * 400, "x\x00y\x7fz"]


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source); two more columns bear names that the results use."""
    return spark.createDataFrame([(*row, 1, "t") for row in rows], DOCS)


def invented(rng, n, letters="abcde"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 3))) for _ in range(n))


def best_by_hand(docs, items, top):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(doc_id, Counter(term.findall((text or "").translate(LOWER)))) for doc_id, text, *_ in docs]
    n, words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc_id, c in counts:
            length = 50 + 50 * c.total() * n // max(words, 1)
            score = 0
            for t in set(term.findall((text or "").translate(LOWER))):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * length))
            if score:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return found


@pytest.mark.parametrize(("postings", "block"), [(2_000_000, 500_000), (300, 10)])
def test_ranking_matches_brute_force(spark, monkeypatch, postings, block):
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", block)
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", postings)
    rng = random.Random(1)
    texts = [*ODD_TEXTS, *(invented(rng, rng.choice((3, 20, 60))) for _ in range(300)), *["ab cd ea"] * 20]
    docs = [(k, text, "en", "s") for k, text in enumerate(texts)]
    items = [(0, "ab cd"), (1, None), (2, "zzz"), (3, invented(rng, 12)), (4, "été TEXT a"), (5, invented(rng, 40)), (6, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.rank_documents(documents(spark, docs).repartition(3), table, top=10)
    assert sorted(map(tuple, found.collect())) == best_by_hand(docs, items, 10)


def divergence_by_hand(docs, least, top):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in docs:
        words = Counter(term.findall((text or "").translate(LOWER)))
        counts[lang or "", source or ""] += words
        holders[lang or ""].update(words.keys())
    found = []
    for lang, held in holders.items():
        terms = [t for t, n in held.items() if n >= least]
        groups = {source: [c[t] for t in terms] for (at, source), c in counts.items() if at == lang}
        groups_and_all = {**groups, None: [sum(n) for n in zip(*groups.values(), strict=True)]}
        share = {s: [1 + 1_000_000_000 * (n + 5) // (sum(ns) + 5 * len(terms)) for n in ns] for s, ns in groups_and_all.items()}
        for source, ns in groups.items():
            pairs = [(-sum(abs(a - b) for a, b in zip(share[source], share[s], strict=True)), s.encode()) for s in groups if s != source]
            more = [(q - p, t.encode()) for t, n, p, q in zip(terms, ns, share[source], share[None], strict=True) if n and p > q]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(rows, 1)]
    return sorted(found)


@pytest.mark.parametrize(("chunk", "block"), [(8_000_000, 1 << 20), (2000, 50)])
def test_divergence_matches_brute_force(spark, monkeypatch, chunk, block):
    monkeypatch.setattr(divergence, "CHUNK", chunk)
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", block)
    rng = random.Random(2)
    longer = ["abcdefgh", "abcdefghi", "abcdefghijklmnop", "abcdefghijklmnopq", "é" * 20, "é" * 40]
    docs = [(k, text, ("en", None)[k % 2], "s") for k, text in enumerate(ODD_TEXTS)]
    docs += [(100 + k, invented(rng, 30) + " " + " ".join(rng.choices(longer, k=4)), rng.choice(("en", "de")), rng.choice(("s", "t", None, "ü"))) for k in range(300)]
    docs += [(900, "rare words only", "fr", "s"), (901, None, "fr", "t")]
    found = divergence.source_divergence(documents(spark, docs).repartition(3), min_documents=20, top_terms=7)
    assert sorted(map(tuple, found.collect())) == divergence_by_hand(docs, 20, 7)


def test_shares_of_huge_counts_are_exact():
    import numpy as np

    counts, total = [0, 10**12 + 7, 3 * 10**14], 5 * 10**14
    expected = [1 + 10**9 * (n + 5) // (total + 5 * 1000) for n in counts]
    assert divergence.shares(np.array(counts), total, 1000).tolist() == expected


def passages_by_hand(docs, items):
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    found = []
    for doc_id, text, *_ in docs:
        words, spans, held = words_of(text), set(), set()
        for item, passage in items:
            wanted = words_of(passage)
            for k in range(max(1, len(wanted) - 9) if wanted else 0):
                window = wanted[k : k + 10]
                places = {(at, at + len(window)) for at in range(len(words) - len(window) + 1) if words[at : at + len(window)] == window}
                spans |= places
                held |= {str(item)} if places and item is not None else set()
        found.append((doc_id, len(words), len({at for span in spans for at in range(*span)}), sorted(held), sorted(spans)))
    return found


def test_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(contamination, "SENT_WINDOWS", 3)
    rng = random.Random(3)
    items = [(k, invented(rng, n, "abcdefgh")) for k, n in enumerate((9, 10, 11, 40, 60, 25, 25, 3))]
    items += [(20, items[3][1]), (21, None), (22, ""), (23, "one TWO"), (24, "Été"), (25, items[3][1][:30]), (None, "no id"), (26, "again " * 14)]
    docs = [(k, text, "en", "s") for k, text in enumerate([*ODD_TEXTS, "one two", "x One-two!", "no id two one", "again " * 12, "ab " * 30])]
    for k in range(60):
        words = invented(rng, 30, "abcdefgh").split()
        passage = rng.choice(items[:8])[1].split()
        first = rng.randrange(len(passage))
        words[k % 30 : k % 30] = passage[first : first + rng.choice((9, 10, 12, 60))] * rng.choice((1, 1, 2))
        docs.append((100 + k, " ".join(words).upper() if k % 2 else ", ".join(words), "en", "s"))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_passages(documents(spark, docs).repartition(3), table).orderBy("doc_id").collect()
    assert [(*row[:4], [tuple(span) for span in row.spans]) for row in found] == passages_by_hand(docs, items)
    unmatched = contamination.find_passages(documents(spark, docs[:3]), table.limit(0)).collect()
    assert [tuple(row) for row in unmatched] == [(k, 0, 0, [], []) for k in range(3)]


def test_long_texts_are_searched_in_blocks(spark):
    words = [f"w{k}" for k in range(1000)]
    texts = spark.createDataFrame([(1, words), (2, [])], "row long, all array<string>")
    places = contamination._places(texts, 10).orderBy("row", "at").collect()
    assert [(x.row, x.at, x.n_words) for x in places] == [*((1, k, 1000) for k in range(1000)), (2, 0, 0)]
    for x in places[:-1]:
        assert len(x.around) <= contamination.BLOCK + 20
        assert x.around[max(x.at - 9, 0) - x.first : x.at + 11 - x.first] == words[max(x.at - 9, 0) : x.at + 11]


def test_reports_of_empty_tables_are_empty(spark):
    docs, items = documents(spark, [(1, "a", "en", "s")]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    none = docs.where("doc_id < 0")
    assert divergence.source_divergence(none).count() == 0
    assert contamination.find_passages(none, items).count() == 0
    assert ranked_search.rank_documents(none, items).count() == ranked_search.rank_documents(docs, items.limit(0)).count() == 0
