"""Ranked search, passages of test items and the filter audit on small made-up documents, compared with brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from marketmart.llm import benchmark_matches, filter_audit, queries, ranked_search, shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score long, word string, shard long, item long, page int, failed int"


def documents(spark, texts, ids=None, langs=None):
    """Documents with columns whose names the operators use themselves."""
    ids, langs = ids or range(len(texts)), langs or [None] * len(texts)
    return spark.createDataFrame([(k, t, a, "web", len(t or ""), 1, "x", 1, 1, 1, 1) for k, t, a in zip(ids, texts, langs)], SCHEMA)


def items(spark, texts, ids=None):
    return spark.createDataFrame(list(zip(ids or range(len(texts)), texts)), "item_id long, text string")


def prose(draw, count, most=120):
    vocabulary = ["the", "The", "épée", "文字", "x1", "end.\n", "a-b", "7"] + [f"w{k}" for k in range(60)]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    return [" ".join(draw.choices(vocabulary, weights, k=draw.randint(0, most))) for _ in range(count)]


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.fixture(scope="module")
def texts():
    """Nulls, empty, repeated and very long texts, and texts without a word."""
    draw = random.Random(3)
    found = prose(draw, 60)
    return [None, "", " ?! ", *found, found[0], found[0], found[1] + " tail", " ".join(prose(draw, 400)), " ", "Ünï\tcode"]


def test_packed_numbers_come_back():
    draw = random.Random(1)
    values = np.array([draw.getrandbits(draw.randint(0, 40)) for _ in range(3000)])
    data, ends = shards.packed(values)
    assert shards.unpacked(data.tobytes()).tolist() == values.tolist()
    assert shards.unpacked(data[ends[99] : ends[199]].tobytes()).tolist() == values[100:200].tolist()
    assert len(shards.packed(np.array([], int))[0]) == 0


# ---------------------------------------------------------------------------------------------- ranked search


def ranked_by_brute_force(texts, ids, query, most):
    found = [plain_words(t) for t in texts]
    documents, total = sum(map(bool, found)), sum(map(len, found))
    having = Counter(w for f in found for w in set(f))
    scored = []
    for key, own in zip(ids, found):
        counts, score = Counter(own), 0
        for word in set(plain_words(query)) & set(own):
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * having[word] + 1)))
            score += weight * (10**9 * counts[word] // (1000 * counts[word] + 20 * (50 + 50 * len(own) * documents // total)))
        if score:
            scored.append((-score, key is None, key or 0))
    return [(k + 1, None if none else key, -score) for k, (score, none, key) in enumerate(sorted(scored)[:most])]


@pytest.mark.parametrize("block", [4, 1024])
def test_search_equals_scoring_every_document(spark, texts, block):
    ids = [None, 900, 901, *range(len(texts) - 3)]
    asked = ["w1 w2 w30 The the", None, "", "nowhere", texts[3], texts[-3], "文字 x1 W5", "w1 w2 w30 The the"]
    index = ranked_search.build_index(documents(spark, texts, ids), block=block)
    found = ranked_search.search(index, items(spark, asked, [5, 1, 2, None, 3, 4, 6, 5]), 7)
    expected = Counter()
    for item, query in zip([5, 1, 2, None, 3, 4, 6, 5], asked):
        expected.update((item, *row) for row in ranked_by_brute_force(texts, ids, query, 7))
    assert Counter(map(tuple, found.collect())) == expected


def test_many_shards_and_ties(spark):
    draw = random.Random(8)
    texts = prose(draw, 300, 12)
    ids = draw.sample(range(1000), 300)
    index = ranked_search.build_index(documents(spark, texts, ids).repartition(7))
    found = ranked_search.search(index, items(spark, ["w3 w4", "the x1 7 w40"]), 50).collect()
    for item, query in enumerate(["w3 w4", "the x1 7 w40"]):
        assert sorted(tuple(r)[1:] for r in found if r["item_id"] == item) == ranked_by_brute_force(texts, ids, query, 50)


def test_hopeless_blocks_stay_packed():
    """One document has both rare words; the blocks of the frequent word are not needed to see that it is best."""
    held = {(0, b): shards.packed(np.array([0, 5]))[0].tobytes() for b in range(8)}
    held |= {(1, 2): shards.packed(np.array([0, 50]))[0].tobytes()}
    bounds = np.zeros((2, 8), int)
    bounds[0], bounds[1, 2] = 5, 50
    shard = ranked_search.ShardSearch(bounds, np.array([1, 1]), held)
    docs, scores = shard.best(np.array([0, 1]), 1)
    assert (docs.tolist(), scores.tolist()) == ([2 * ranked_search.BLOCK], [55])
    assert set(shard._open) == {(0, 2), (1, 2)}


# ----------------------------------------------------------------------------------------- passages of test items


def passages_by_brute_force(text, item, length=10):
    """Which words of the text are hit, and whether the item occurs at all."""
    own, asked = plain_words(text), plain_words(item)
    length, hit = min(length, len(asked)), set()
    for k in range(len(asked) - length + 1 if asked else 0):
        for at in range(len(own) - length + 1):
            if own[at : at + length] == asked[k : k + length]:
                hit.update(range(at, at + length))
    return hit


def test_passages_equal_brute_force(spark, texts, tmp_path):
    draw = random.Random(4)
    asked = [None, "", "?", "w1 w2", "The", "never seen", "épée 文字", *prose(draw, 10, 40)]
    asked += [" ".join(texts[k].split()[:25]) for k in (3, 5, 8, 20)] + [texts[-3][500:900], asked[3]]
    rows = [*texts, *(f"before {x} after" for x in asked[-8:]), "end w1", "w2 begin"]
    documents(spark, rows).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    items(spark, asked).write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: r for r in queries.find_benchmark_passages(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for k, text in enumerate(rows):
        hits = {str(item): passages_by_brute_force(text, x) for item, x in enumerate(asked)}
        names = ",".join(sorted(item for item, hit in hits.items() if hit))
        expected = (len(plain_words(text)), len(set().union(*hits.values())), sum(map(bool, hits.values())))
        assert (found[k]["n_words"], found[k]["n_hit"], found[k]["n_items"]) == expected
        assert found[k]["items_sha256"] == hashlib.sha256(names.encode()).hexdigest()
        assert found[k]["contaminated"] == (expected[1] > 0)
        assert found[k]["n_items_near"] >= expected[2]


@pytest.mark.parametrize("off", [0, 1, 3])
def test_loose_matches_equal_brute_force(off):
    draw = random.Random(off)
    for _ in range(300):
        text, passage = draw.choices("abcd", k=draw.randint(1, 25)), draw.choices("abcd", k=draw.randint(1, 6))
        places = [np.array([k + 50 for k, w in enumerate(text) if w == word]) for word in passage]
        starts, exact = benchmark_matches.find_passage(places, off)
        loose = {
            p
            for p in range(-off, len(text) + off)
            if all(word in text[max(0, p + k - off) : max(0, p + k + off + 1)] for k, word in enumerate(passage))
        }
        whole = {p for p in loose if p >= 0 and text[p : p + len(passage)] == passage}
        assert {p - 50 for p in starts[exact].tolist()} == whole
        assert {p - 50 for p in starts[~exact].tolist()} == {p for p in loose if all(abs(p - q) > off for q in whole)}


def test_a_moved_word_makes_a_loose_match(spark):
    asked = "one two three four five six seven eight nine ten"
    docs = documents(spark, [f"a b {asked}", asked.replace("four five", "five four"), asked.replace("four", "for"), "one two three four five"])
    index = benchmark_matches.build_index(docs)
    found = benchmark_matches.find_matches(index, spark.createDataFrame([(7, asked)], "item long, text string")).collect()
    assert {(r["doc"], r["exact"]) for r in found if r["exact"]} == {(r["doc"], True) for r in found if r["begin"] == 2 and r["end"] == 12}
    ids = {(r["shard"], r["doc"]): r["doc_id"] for r in benchmark_matches.documents(index).collect()}
    assert {(ids[r["shard"], r["doc"]], r["exact"]) for r in found} == {(0, True), (1, False)}


# ------------------------------------------------------------------------------------------------ filter audit


def failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failed = ""
    failed += "A" * (len(words) < 100)
    failed += "B" * (100 * len(set(words)) < 80 * len(words))
    failed += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text))
    return failed + "D" * bool(re.search(r"[#$%&*|]", text))


def audit_by_brute_force(rows, labels):
    """``rows``: id, text and part."""
    out = {}
    judged = []
    for key, text, part in rows:
        copy = key is not None and any(k is not None and k < key and (t or "") == (text or "") for k, t, _ in rows)
        judged.append((key, part or "", failures(text or "") + "E" * copy))
    for part in {p for _, p, _ in judged}:
        own, shapley = [(k, f) for k, p, f in judged if p == part], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [(k, f) for k, f in left if name in f]
                left = [(k, f) for k, f in left if name not in f]
                failing = [f for _, f in own if name in f]
                lost = [sum(labels.get(k, (0, 0))[which] for k, _ in removed) for which in (0, 1)]
                shapley[name] += len(removed)
                out[part, "".join(order), step] = (len(left), len(removed), len(failing) - len(removed), failing.count(name), *lost)
        for (p, order, step), counts in out.items():
            if p == part:
                out[p, order, step] = (*counts, shapley[order[step - 1]])
    return out


def test_audit_equals_filtering_in_every_order(spark, tmp_path):
    draw = random.Random(6)
    long = [" ".join(f"v{draw.randrange(10**6)}" for _ in range(draw.choice([99, 100, 150]))) for _ in range(30)]
    texts = [None, "", "ABC", *long, *long[:12], long[0], long[0].upper(), long[1] + " $", "a b " * 80, "*" + "A b " * 80, None]
    ids = [None, *draw.sample(range(500), len(texts) - 1)]
    rows = [(k, t, draw.choice([None, "", "en", "de"])) for k, t in zip(ids, texts)]
    rows += [rows[5], (None, texts[5], "en"), (rows[6][0], texts[7], "fr")]
    labels = {k: (draw.randint(0, 1), draw.randint(0, 1)) for k in ids[1::2]}
    documents(spark, [r[1] for r in rows], [r[0] for r in rows], [r[2] for r in rows]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in queries.audit_filters(spark, str(tmp_path)).collect()}
    assert found == audit_by_brute_force(rows, labels)


def test_sketch_clears_texts_of_their_own(spark):
    """Nearly all unique texts are cleared, and no repeated one."""
    digests = spark.range(20_000).selectExpr("xxhash64(id % 19000) AS digest", "id")
    sketch = filter_audit.shared_cells(digests, 10).cache()
    left = {r["id"] for r in filter_audit._possible_repeats(digests, sketch, 10).collect()}
    repeated = {*range(1000), *range(19_000, 20_000)}
    assert repeated <= left
    assert len(left - repeated) < 1000


# ------------------------------------------------------------------------------------------------- empty tables


def test_empty_tables_give_empty_results(spark, tmp_path):
    some, none = tmp_path / "some", tmp_path / "none"
    for folder, texts in ((some, ["one two", None]), (none, [])):
        documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
        items(spark, texts).write.parquet(f"{folder}/benchmark.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    for query in (queries.search_documents, queries.audit_filters, queries.find_benchmark_passages):
        assert query(spark, str(none)).collect() == []
        assert query(spark, str(some)).count() > 0
    no_words = documents(spark, [None, "?"])
    index = benchmark_matches.build_index(no_words)
    assert benchmark_matches.documents(index).count() == 2
    assert ranked_search.search(ranked_search.build_index(no_words), items(spark, ["one"])).collect() == []
