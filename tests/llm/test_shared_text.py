"""Search, repeated passages and conversation prefixes against plain Python versions.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from punctuality.llm import lexical_search, passage_dedup, prefix_trie, queries

DOCS = "doc_id long, text string, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def brute_search(docs, items, k):
    counts = {i: Counter(TERM.findall(_lower(t or ""))) for i, t in docs}
    sizes = {i: sum(c.values()) for i, c in counts.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    found = []
    for item_id, text in items:
        scores = []
        for i, c in counts.items():
            score = 0
            for term in TERM.findall(_lower(text or "")):
                df = sum(term in other for other in counts.values())
                if tf := c[term]:
                    m = 75 + 25 * sizes[i] * n // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score:
                scores.append((-score, i))
        found += [(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("index_terms", [1_000_000, 5])
def test_search_equals_brute_force(spark, monkeypatch, index_terms):
    monkeypatch.setattr(lexical_search, "INDEX_TERMS", index_terms)
    rng = random.Random(3)
    words = ["Alpha", "beta", "ÉTÉ", "été", "x_1", "1", "don't", "gamma-ray", "İ", "the"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 60])))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "..."), (203, docs[5][1]), (204, docs[5][1]), (205, "alpha " * 5000)]
    items = [(7, "alpha alpha beta"), (8, None), (9, "unknown"), (10, "É x 1 İ"), (11, "the don't"), (12, "")]
    got = lexical_search.search(
        spark.createDataFrame([(*d, 0.5) for d in docs], DOCS).repartition(5),
        spark.createDataFrame(items, "item_id long, text string"),
        4,
    )
    assert sorted(map(tuple, got.collect())) == brute_search(docs, items, 4)


def test_search_without_documents(spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(spark.createDataFrame([], DOCS), items, 3).count() == 0


def brute_passages(docs, length):
    split = [(i, WORD.findall(t or "")) for i, t in docs]
    first = {}
    for i, words in split:
        for at in range(len(words) - length + 1):
            window = tuple(words[at : at + length])
            first[window] = min(i, first.get(window, i))
    rows = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - length + 1):
            if first[tuple(words[at : at + length])] < i:
                gone.update(range(at, at + length))
        rows.append((i, " ".join(w for at, w in enumerate(words) if at not in gone), len(words), len(gone)))
    return sorted(rows)


@pytest.mark.parametrize("sizes", [{}, {"chunk_bytes": 400, "bucket_bytes": 700}])
def test_repeated_passages_equal_brute_force(spark, sizes):
    rng = random.Random(4)
    passages = [[f"w{rng.randrange(300)}" for _ in range(n)] for n in (5, 6, 7, 9, 15, 40)]
    docs = []
    for i in range(150):
        words = []
        for _ in range(rng.randrange(5)):
            words += [f"v{rng.randrange(9)}" for _ in range(rng.randrange(8))] + rng.choice(passages)[rng.randrange(3) :]
        docs.append((i * 3 % 151, rng.choice([" ", "\n", "\t \r"]).join(words)))
    docs += [(500, None), (501, ""), (502, " \x0b "), (503, "a " * 300), (504, "a " * 100), (505, "a b " * 7)]
    got = passage_dedup.without_repeated_passages(
        spark.createDataFrame([(*d, 0.5) for d in docs], DOCS).repartition(4), passage=6, **sizes
    )
    assert sorted(map(tuple, got.collect())) == brute_passages(docs, 6)


def test_repeated_passages_without_ids_or_rows(spark):
    text = " ".join(map(str, range(60)))
    rows = [(None, text, 0.0), (None, text, 0.0), (4, text, 0.0), (4, text, 0.0)]
    got = passage_dedup.without_repeated_passages(spark.createDataFrame(rows, DOCS))
    assert sorted((str(r.doc_id), r.n_removed) for r in got.collect()) == [("4", 60), ("4", 60), ("None", 0), ("None", 0)]
    assert passage_dedup.without_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def brute_trie(rows):
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members = defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 6
        turns = own.get(c - c % 100, [])[:h] + own[c][h:]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((c, d == len(turns)))
    found = []
    for node, convs in members.items():
        below = [o for o in members if o[: len(node)] == node]
        children = [o for o in below if len(o) == len(node) + 1]
        leaves = [o for o in below if not any(len(p) == len(o) + 1 and p[:-1] == o for p in below)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o)
        ends = ",".join(str(c) for c, last in convs if last)
        parent = members[node[:-1]][0][0] if node else None
        found.append((convs[0][0], len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("limits", [{}, {"segment": 3, "shard_turns": 40}])
def test_prefix_trie_equals_brute_force(spark, limits):
    rng = random.Random(6)
    rows = []
    for c in [*range(30), 100, 101, 150, 250, 251, 252]:
        rows += [(c, t, "user", rng.choice(["hi", "Größe 🙂", ""])) for t in range(rng.choice([1, 2, 4, 12]))]
    rows += [(7, None, None, None), (7, 2, "user", "hi"), (7, 2, "user", "hi"), (8, 1, None, "again")]
    schema = "conv_id long, turn long, role string, text string"
    turns = prefix_trie.in_order(spark.createDataFrame(rows, schema).repartition(3))
    got = prefix_trie.prefix_nodes(*prefix_trie.with_shared_openings(turns, 100, 5), **limits)
    assert sorted(map(tuple, got.collect()), key=str) == brute_trie(rows)


def test_prefix_trie_without_conversations(spark):
    turns = prefix_trie.in_order(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert prefix_trie.prefix_nodes(*prefix_trie.with_shared_openings(turns, 100, 5)).count() == 0


def test_slot_table_is_minimal_and_perfect():
    first, second = np.random.default_rng(1).integers(0, 1 << 63, (2, 5000), np.uint64)
    table = prefix_trie.SlotTable(first, second)
    assert sorted(table.slots(first, second)) == list(range(5000))
    assert (table.slots(second, first) == -1).all()


def test_registered_queries_keep_their_columns(spark, scratch):
    text = " ".join(f"word{i}" for i in range(60))
    spark.createDataFrame([(1, text), (2, f"More {text}"), (3, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(5, "word7 MORE")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = [tuple(r) for r in queries.ranked_documents(spark, scratch).orderBy("rank").collect()]
    assert [(r[0], r[1], r[2]) for r in found] == [(5, 1, 2), (5, 2, 1)]
    cut = {r.doc_id: r for r in queries.documents_without_shared_passages(spark, scratch).collect()}
    assert cut[2].kept_sha256 == hashlib.sha256(b"More").hexdigest() and (cut[2].n_words, cut[2].n_removed) == (61, 60)
    assert cut[3].kept_sha256 == hashlib.sha256(b"").hexdigest() and cut[1].n_removed == 0
