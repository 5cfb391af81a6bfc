"""The corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import glob
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from punctuality.llm import (
    decontaminate,
    html_text,
    language,
    line_dedup,
    mixing,
    simhash,
    token_counts,
    token_files,
    toxicity,
    vector_search,
)
from punctuality.llm.components import smallest_reachable

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return path, Tokenizer.from_file(path)


def odd_documents(spark):
    rng = random.Random(5)
    words = "the of Überraschung, don't café ñandú x2 a\tb -- İstanbul".split(" ")
    texts = [" ".join(rng.choices(words, k=k)) for k in (1, 3, 40, 900)]
    texts += [None, "", " \n\t ", "same text here", "same text here", "<|endoftext|>", "z" * 5000]
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", None]), 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA)


def test_token_files_round_trip(spark, scratch, tokenizer):
    path, whole = tokenizer
    docs = odd_documents(spark)
    token_files.write_token_files(docs, f"{scratch}/t", path, 2, by_word=True, shard_text_bytes=3000)
    got = sorted(map(tuple, token_files.read_token_files(spark, f"{scratch}/t").collect()), key=lambda r: r[1])
    start = 0
    for row, (doc_id, text) in zip(got, sorted((r[0], r[1] or "") for r in docs.collect()), strict=True):
        ids = [*whole.encode(text, add_special_tokens=False).ids, 2]
        assert row == (doc_id, start, len(ids), bytearray(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_token_files_of_nothing(spark, scratch, tokenizer):
    token_files.write_token_files(odd_documents(spark).limit(0), f"{scratch}/t", tokenizer[0], 2)
    assert token_files.read_token_files(spark, f"{scratch}/t").count() == 0


def test_histogram_answers_every_limit(spark, tokenizer):
    path, whole = tokenizer
    docs = odd_documents(spark)
    lengths = [len(whole.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]
    histogram = token_counts.length_histogram(token_counts.token_lengths(docs, path, by_word=True), block=4).cache()
    limits = [0, 1, 2, 7, 50, 10**6]
    asked = spark.createDataFrame([(x,) for x in limits], "context_limit long")
    got = dict(map(tuple, token_counts.truncated_totals(histogram, asked).collect()))
    assert got == {x: sum(min(x, n) for n in lengths) for x in limits}
    assert token_counts.length_quantile(histogram, 0.5) == sorted(lengths)[(len(lengths) - 1) // 2]


def test_benchmark_overlaps_tolerate_replaced_words(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate((13, 15, 40, 3))] + [(9, None)]
    texts = {0: None, 1: "", 2: " ".join(word() for _ in range(500)), 3: "only three"}
    hit = {}
    for item, changed in ((0, 2), (1, 3), (2, 5)):
        for _ in range(10):
            words = items[item][1].split()
            for at in rng.sample(range(1, len(words) - 1), changed):
                words[at] = "zzz"
            hit[len(texts)] = item
            texts[len(texts)] = f"{word()} {word()}, {' '.join(words).upper()}! {word()}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = decontaminate.benchmark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string"))
    rows = found.select("doc.doc_id", F.explode("overlaps").alias("o")).select("doc_id", "o.*").collect()
    assert {r.doc_id: r.item_id for r in rows} == hit


def test_benchmark_overlaps_match_brute_force(spark):
    rng = random.Random(5)
    words = lambda n: [rng.choice("abcdefghijkl") * 2 for _ in range(n)]
    items = [(i, words(n)) for i, n in enumerate((6, 8, 13, 20, 45))] + [(7, words(2))]
    texts = [words(rng.randrange(60)) for _ in range(40)]
    for i, (_, item) in enumerate(items * 6):
        copy = [*item]
        if len(item) >= 13:
            for at in rng.sample(range(len(item)), 2):
                copy[at] = "zz"
        texts[i][5:5] = copy[rng.randrange(3) if len(item) > 20 else 0 :]
    rows = [(i, " ".join(t), "x") for i, t in enumerate(texts)]
    rows += [(None, rows[2][1], None), (None, rows[2][1], None), (99, None, "x"), (98, "", "x")]
    # Extra columns may have the names that the join uses.
    docs = spark.createDataFrame(rows, "doc_id long, text string, row1 string").withColumn("overlaps", F.lit(1))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] * 2 + [(8, None), (None, "")], "item_id long, text string")
    found = decontaminate.benchmark_overlaps(docs, benchmark).collect()
    assert sorted(map(str, (r.doc for r in found))) == sorted(map(str, docs.collect()))

    by_id = dict(items)
    for row in found:
        own = (row.doc.text or "").split()
        for o in row.overlaps:
            n = o.last_word - o.first_word + 1
            assert n >= min(13, len(by_id[o.item_id])) and o.n_same >= 0.8 * n
        close = set()
        for item_id, item in items:
            n = min(13, len(item))
            allowed = 2 if n == 13 else 0
            for a in range(len(item) - n + 1):
                for b in range(len(own) - n + 1):
                    same = [x == y for x, y in zip(item[a : a + n], own[b : b + n], strict=True)]
                    # An overlap begins and ends with equal words.
                    if len(item) >= 5 and same[0] and same[-1] and same.count(False) <= allowed:
                        close.add(item_id)
        assert close <= {o.item_id for o in row.overlaps}


def test_benchmark_overlaps_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert decontaminate.benchmark_overlaps(docs.limit(0), items).count() == 0
    assert [r.overlaps for r in decontaminate.benchmark_overlaps(docs, items.limit(0)).collect()] == [[]]
    assert [len(r.overlaps) for r in decontaminate.benchmark_overlaps(docs, items).collect()] == [1]


def test_texts_without_benchmark_passages_stay_in_their_partitions(spark):
    item = "one two three four five six"
    text = F.when(F.col("id") % 50 == 7, F.lit(f"so {item}")).otherwise(F.concat(F.lit("clean text "), "id"))
    docs = spark.range(0, 400, 1, 4).select(F.col("id").alias("doc_id"), text.alias("text"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = decontaminate.benchmark_overlaps(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
        rows = found.select("doc.doc_id", F.size("overlaps").alias("n"), F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert sorted(r.doc_id for r in rows) == list(range(400))
    assert {r.doc_id for r in rows if r.n} == set(range(7, 400, 50))
    assert all(r.part == r.doc_id // 100 for r in rows if not r.n)


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8)) * rng.lognormal(size=(300, 1))
    vectors[50:90] = vectors[50]  # many copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (320, [float("nan")] * 8), (321, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>").select(
        "vec_id", vector_search.quantised("v", 64).alias("vector")
    )
    got = vector_search.top_products(table, table.where("vec_id % 20 = 0"), 7).collect()
    whole = np.floor(64 * vectors)
    expected = set()
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:7]
        expected |= {(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)}
    assert set(map(tuple, got)) == expected and len(got) == len(expected)


def test_vectors_are_dealt_evenly_and_meet_only_their_dimension(spark):
    for partitions, buckets in ((6, 5), (3, 20), (40, 1), (1, 100)):
        parts = spark.range(partitions * buckets, numPartitions=partitions).selectExpr(f"cast(id % {buckets} as int) as part")
        n_rows = [r["count"] for r in vector_search._dealt(parts, 12).groupBy("place").count().collect()]
        assert len(n_rows) == 12 and max(n_rows) <= 2 * partitions * buckets / 12
    rows = [(i, [1.0 * i] * (i % 3)) for i in range(12)] + [(None, [1.0]), (12, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = vector_search.top_products(table, table.where("vec_id in (0, 4, 5, 12) or vec_id is null"), 2)
    # Each task gets its own rows, and the join does not move them again.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("shufflepartitionidpassthrough") == 2 and "hashpartitioning(place" not in plan
    assert sorted(tuple(r) for r in found.collect()) == [
        (0, 1, 3, 0), (0, 2, 6, 0), (4, 1, 10, 40), (4, 2, 7, 28), (5, 1, 11, 110), (5, 2, 8, 80)
    ]


def test_vectors_that_only_length_rules_out_are_multiplied_in_place(monkeypatch):
    rng = np.random.default_rng(2)
    rows = np.floor(rng.normal(size=(60, 4)) * 50)
    rows[20:40] = rows[20]  # many copies: ties go to the smaller id
    rows = rows[np.argsort(-np.linalg.norm(rows, axis=1), kind="stable")]
    bucket = vector_search._Block(np.arange(60), np.linalg.norm(rows, axis=1), rows)
    asked = np.vstack([rows[:5], np.zeros(4)])
    queries = vector_search._Block(np.array([0, 1, 2, 3, 4, 99]), np.linalg.norm(asked, axis=1), asked)
    products, in_place = vector_search._products, []

    def noted(some, *rest):
        in_place.append(np.shares_memory(some, rows))
        return products(some, *rest)

    monkeypatch.setattr(vector_search, "_products", noted)
    for share in (0, 0.3):
        least = share * queries.lengths * bucket.lengths.max() if share else np.full(6, -1e18)
        found = {place: (ids.tolist(), scores.tolist()) for place, ids, scores in vector_search._search(bucket, queries, least, 3)}
        for place, query in enumerate(asked):
            scores = rows @ query
            best = sorted((i for i in range(60) if i != queries.ids[place] and scores[i] >= least[place]), key=lambda i: (-scores[i], i))[:3]
            assert found.get(place, ([], [])) == (best, scores[best].tolist())
    assert all(in_place)


def test_texts_are_searched_for_seeds_together(monkeypatch):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("a b c d e f g".split(), k=k)) for k in (40, 3, 0, 7, 8, 300, 1)]
    texts += [None, " \n", "same text here " * 4, "same text here " * 4]
    masks = [*decontaminate.SEEDS, (0, 1, 2, 3, 4)]
    # A table that lets about half of all seeds through.
    occurring = np.random.default_rng(4).integers(0, 256, (1 << decontaminate.FILTER_BITS) // 8).astype(np.uint8)
    alone = [decontaminate._occurring_seeds(pa.array([t], pa.string()), occurring, masks).to_pylist()[0] for t in texts]
    hashes, calls = decontaminate._seed_hashes, []

    def noted(words, places):
        calls.append(places)
        return hashes(words, places)

    monkeypatch.setattr(decontaminate, "_seed_hashes", noted)
    assert decontaminate._occurring_seeds(pa.array(texts), occurring, masks).to_pylist() == alone
    assert calls == masks and any(alone) and alone[9] == alone[10]
    for text, found in zip(texts, alone, strict=True):
        n_words = len(decontaminate.words_of(text))
        assert all(0 <= seed["place"] <= n_words - 5 for seed in found)
    assert decontaminate._occurring_seeds(pa.array([], pa.string()), occurring, masks).to_pylist() == []


def test_toxicity_on_held_out_texts():
    rng = random.Random(3)
    common = ["".join(rng.choices("aeioustrn", k=rng.randint(2, 8))) for _ in range(400)]
    insults = ["zugbad", "blorkface", "wexnit"]

    def text(toxic):
        words = rng.choices(common, k=rng.randint(20, 200))
        for _ in range(2 + len(words) // 40 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        return " ".join(words)

    labels = [i % 5 == 0 for i in range(400)]
    model = toxicity.fit([text(y) for y in labels], list(map(int, labels)))
    scores = model.scores(text(y) for y in labels)
    assert ((scores >= 0.7) == np.array(labels)).mean() > 0.97
    assert (model.scores([None, "", "12 !"]) < 0.7).all()
    assert toxicity.fit([], []).scores(["a"])[0] < 0.7


def test_toxicity_of_phrases_made_of_ordinary_words():
    rng = random.Random(1)
    words = ["".join(rng.choices("aeioustrn", k=6)) for _ in range(400)]
    phrases = [rng.choices(words, k=8) for _ in range(50)]

    def text(toxic):
        parts = (rng.choice(phrases) if toxic and rng.random() < 0.5 else rng.choices(words, k=8) for _ in range(10))
        return " ".join(word for part in parts for word in part)

    labels = [i % 3 == 0 for i in range(900)]
    texts = [text(y) for y in labels]
    toxic = toxicity.fit(texts[:600], list(map(int, labels[:600]))).scores(texts[600:]) >= 0.7
    assert toxic[::3].mean() > 0.9 and toxic[1::3].mean() < 0.1


def test_language_on_held_out_texts(spark):
    rng = random.Random(4)
    parts = {"aa": "tha wen ing or".split(), "bb": "ção não que os".split(), "cc": "sch ung ver ß".split()}
    text = lambda k: " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(rng.randint(2, 30)))
    docs = spark.createDataFrame([(i, text(k), k) for i, k in enumerate([*parts] * 60)], "doc_id long, text string, lang string")
    model = language.train(docs, per_language=40)
    asked = [(text(k), k) for k in [*parts] * 30]
    names, scores = model.predict([t for t, _ in asked], model.lookup())
    assert names == [k for _, k in asked] and scores.min() >= 0 and scores.max() <= 1
    assert model.predict([None, "", "12 !?"], model.lookup())[0] == ["und"] * 3
    none = language.train(docs.limit(0))
    assert none.predict(["abc"], none.lookup())[0] == ["und"]


def test_fingerprint_definition():
    text = "The quick\tbrown fox  jumps over\nthe lazy dog"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 4) % 2**64 == expected
    assert simhash.fingerprint("One two", 4) % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(" \n", 4) == simhash.fingerprint(None, 4) == 0


def test_links_and_components_match_brute_force(spark):
    rng = random.Random(1)
    values = set()
    for size in [3] * 40 + [200]:
        at = rng.getrandbits(64)
        for _ in range(size):
            values.add(at ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    values = np.array(sorted(values), np.uint64)
    root = {int(x): int(x) for x in values.view(np.int64)}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in values:
        for b in values[np.bitwise_count(values ^ a) <= 4]:
            x, y = sorted((top(int(a.view(np.int64))), top(int(b.view(np.int64)))))
            root[y] = x
    links = simhash.linked_fingerprints(spark.createDataFrame([(x,) for x in root], "fingerprint long"), 4)
    got = {r.node: r.root for r in smallest_reachable(links).collect()}
    assert {x: got.get(x, x) for x in root} == {x: top(x) for x in root}


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice("aaab") if i % 50 else None) for i in range(600)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id", "source"]).collect()
    size = {s: sum(r.size for r in mixed if r.doc.source == s) for s in ("a", "b", None)}
    # Null holds too few words for its weight of 1 or b for 2: both are checked against filling up by hand.
    weights, free, left, target = {"a": 5, "b": 2, None: 1}, {"a", "b", None}, sum(size.values()), {}
    while full := [s for s in free if left * weights[s] / sum(weights[x] for x in free) > 3 * size[s]]:
        for s in full:
            target[s] = 3 * size[s]
        free -= set(full)
        left = sum(size.values()) - sum(target.values())
    target |= {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
    for s, wanted in target.items():
        own = [r for r in mixed if r.doc.source == s]
        assert all(r.target == pytest.approx(wanted) and r.source_size == size[s] for r in own)
        assert sum(r.taken for r in own) == pytest.approx(wanted, abs=1)
    assert all(r.taken <= 3 * r.size and all(0 <= p <= 1 for p in r.positions) for r in mixed)


def test_main_text():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="ad">Buy, buy, buy</div><article><h1>Head &amp; line</h1><p><b>One,
    two<br><p>Three</article><div id="comments"><p>First, of all, no</p></div><footer>&copy;</footer>"""
    assert html_text.main_text(page) == "Head & line\n\nOne, two\n\nThree"
    assert html_text.main_text(None) == html_text.main_text("<!-- open") == ""


def test_main_text_of_nested_articles():
    long = "<p>" + "Many words, in a long part, with commas. " * 30 + "</p>"
    page = f"""<body><div class="no-sidebar"><article><header><h1>Headline</h1></header><div><p>Lead.</p></div>
    <section>{long * 4}</section><section><h2 id="search-results">Results</h2><div><p class="notice">End.</p></div></section>
    <div class="share_buttons">Share</div></article><div class="related-posts"><p>Other</p></div></div></body>"""
    for html in (page, page.replace("article>", "main>")):
        blocks = html_text.main_text(html).split("\n\n")
        assert [b for b in blocks if len(b) < 20] == ["Headline", "Lead.", "Results", "End."] and len(blocks) == 8


LONG = "<p>" + "Many words, in a long part, with commas. " * 30 + "</p>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f'<article><h1>Short</h1><p>News.</p></article><div class="thread">{LONG * 9}</div>', "Short|News."),
        (f'<div class="post"><p>News.</p></div><div class="user-comments">{LONG * 9}</div>', "News."),
        ("<main><header><h1>Head</h1></header><p>News.</p></main><header>Site</header>", "Head|News."),
        ('<article><p>News of today.</p></article><article class="teaser"><p>Another article, longer than it.</p></article><p>© 2024 Us.</p>', "News of today."),
        (f'<div id="page"><div><p>The lead.</p></div><div>{LONG}</div><p>(c) Us.</p><div><a href="/">More.</a></div></div>', f"The lead.|{LONG[3:-5]}"),
        ('<article class="no-comments"><div class="with-sidebar"><p>News.</p></div><div class="page-sidebar-inner">x</div></article>', "News."),
        ("a < b <!-- c --> d <e", "a < b d <e"),
    ],
)
def test_main_text_of_page_shapes(page, text):
    assert html_text.main_text(page).split("\n\n") == text.strip().split("|")


@pytest.mark.parametrize("part", ["<div>", "<span>", "<a ", "<div>x.", "<p>x.</p>", "<li>x<div>", "<a href='>", "<!-", "<ul><li>"])
def test_main_text_takes_time_in_proportion_to_the_page(part):
    start = time.process_time()
    html_text.main_text(part * 100_000)
    assert time.process_time() - start < 10


def test_repeated_lines(spark):
    texts = {1: "a\nb\nc\nd", 2: "x\na\n\n b\nc\nd\ny", 3: "a\nb", 4: None, 5: "r\nr\nr\nr\nr", 6: "b\nc\nq"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeats(docs).collect()}
    assert got == {1: "a\nb\nc\nd", 2: "x\n\ny", 3: "a\nb", 4: "", 5: "r\nr\nr", 6: "b\nc\nq"}


def test_repeated_sentences_within_lines(spark):
    texts = {
        1: "One is here. Two follows! Is three? Four ends.",
        2: "Own start. One is here.  Two follows! Is three? Own end.\nLast line.",
        3: "Short text. All of it.",
        4: "Short text. All of it.",
        5: "word",
        6: " word\n",
        7: "一。二。三。四",
        8: "零。一。二。三。五",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.without_repeats(docs).collect()}
    changed = {2: ("Own start. Own end.\nLast line.", 2, 1), 4: ("", 1, 1), 6: ("", 2, 1), 8: ("零。五", 1, 1)}
    assert got == {i: (t, 1, 0) for i, t in texts.items()} | changed


def test_mapped_shards_hold_the_same_tokens(spark, scratch, tokenizer):
    path, whole = tokenizer
    docs = odd_documents(spark)
    token_files.write_token_files(docs, f"{scratch}/t", path, 2, by_word=True, shard_text_bytes=3000)
    files = sorted(glob.glob(f"{scratch}/t/files/shard=*/part-*"), key=lambda f: int(f.split("shard=")[1].split("/")[0]))
    shards = [token_files.MappedShard(f) for f in files]
    got = [(int(s.doc_ids[i]), s[i].tolist()) for s in shards for i in range(len(s))]
    expected = sorted((r[0], r[1] or "") for r in docs.collect())
    assert len(shards) > 1 and got == [(i, [*whole.encode(t, add_special_tokens=False).ids, 2]) for i, t in expected]


def test_only_letters_have_a_language():
    assert [language.has_letter(t) for t in ("12 ½", "² ①", "_", "", None, "½ ñ", "語")] == [False] * 5 + [True] * 2


def test_token_files_keep_training_order(spark, scratch):
    rows = [(i, f"{'word ' * (i % 7 + 1)}{i}", "en", "ab"[i % 2], 1) for i in range(300)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), scratch).cache()
    expected = [r.doc_id for r in mixed.orderBy("training_position", "doc_id").collect()]
    found = corpus_pipeline.write_tokens(spark, mixed.repartition(5), scratch).orderBy("start").collect()
    assert [r.doc_id for r in found] == expected != sorted(expected)


def test_unlabelled_documents_stay(spark, scratch):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !?", None), (3, None, None), (4, "ñ", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, scratch).collect()} == {1, 4}


def test_near_duplicates_with_shared_and_missing_ids(spark, scratch):
    one, two, three = ("".join(f"{w}{i} " for i in range(40)) for w in ("red", "sea", "owl"))
    rows = [(1, one), (1, two), (1, two), (2, one), (None, two), (None, three), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (1, two), (None, three)], key=str)


@pytest.mark.parametrize("rows", [0, 12])
def test_pipeline_stages_take_odd_rows(spark, scratch, rows):
    spark.createDataFrame([(1, "one two three")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    odd_documents(spark).limit(rows).write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == ["doc_id", "start", "n_tokens"]
    assert (found.count() > 0) == (rows > 0)
