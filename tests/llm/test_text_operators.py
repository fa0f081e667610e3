"""Corpus operators on small made-up documents, compared with brute force, exact rules or held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
import xxhash

from marketmart.llm import digest, katz, language, mixing, packing, repeats, secret_scan, simhash, toxicity
from marketmart.llm.suffix_order import suffix_order

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, print string, share string"


def documents(spark, texts, langs=None, sources=None):
    """Documents with columns whose names the operators use themselves."""
    langs, sources = langs or [None] * len(texts), sources or [None] * len(texts)
    rows = [(k, t, a, b, len(t or ""), "x", "y", "z") for k, (t, a, b) in enumerate(zip(texts, langs, sources))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    """Nulls, empty, repeated, letterless, multilingual and very long texts."""
    draw = random.Random(5)
    words = ["alpha", "beta", "Gamma", "delta,", "épée", "über", "文字", "x", "1984", "end.\n"]
    prose = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(30)]
    return [None, "", " ", "\t\n", "7 + 7", *prose, prose[0], prose[0], prose[1] + " tail", " ".join(draw.choices(words, k=40_000))]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


# ------------------------------------------------------------------------------------- repeated passages


def test_suffix_order_equals_sorting():
    draw = random.Random(1)
    for _ in range(2000):
        symbols = [draw.randint(0, draw.choice([0, 1, 4])) for _ in range(draw.randint(0, 14))]
        assert suffix_order(symbols) == sorted(range(len(symbols)), key=lambda k: symbols[k:])


def removed_by_brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        cut = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                cut[k : k + length] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~cut[:-1]])
        out.append((len(d), len(d) - len(kept), int((np.diff(cut.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def test_repeats_are_removed_as_by_brute_force(spark, odd_texts):
    draw = random.Random(2)
    texts = [t if t is None else t[:3000] for t in odd_texts]
    texts += ["".join(draw.choices("ab ", k=draw.randint(0, 90))) for _ in range(30)] + ["a" * 200, "é" * 60, "no blanks" * 9]
    found = by_id(repeats.remove_repeats(documents(spark, texts), length=24, with_kept=True))
    expected = removed_by_brute_force(texts, 24)
    assert [tuple(found[k])[1:5] for k in range(len(texts))] == expected
    assert all(r["kept"] is None or hashlib.sha256(r["kept"]).hexdigest() == r["kept_sha256"] for r in found.values())


def test_repeated_rows_are_copies_of_each_other(spark):
    rows = documents(spark, ["one text that is long enough"])
    found = repeats.remove_repeats(rows.unionByName(rows), length=12).collect()
    assert [r["n_removed"] for r in found] == [28, 28]


# ------------------------------------------------------------------------------------- languages


def test_language_of_held_out_texts(spark):
    vocabulary = {
        "en": "the house and they with which this there would about through".split(),
        "de": "das Haus und sie mit welche dieser würde über durch nicht".split(),
        "fr": "la maison et elles avec laquelle cette serait près à travers".split(),
    }
    draw = random.Random(3)
    langs = [draw.choice(list(vocabulary)) for _ in range(150)]
    docs = documents(spark, [" ".join(draw.choices(vocabulary[x], k=15)) for x in langs], langs)
    found = by_id(language.identify(docs, language.language_profiles(docs.filter("doc_id < 100"))))
    assert np.mean([found[k]["lang_pred"] == langs[k] for k in range(100, 150)]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_texts_without_letters_have_no_language(spark, odd_texts):
    docs = documents(spark, odd_texts, ["en"] * len(odd_texts))
    found = by_id(language.identify(docs, language.language_profiles(docs)))
    assert [k for k, r in found.items() if r["lang_pred"] == "und"] == [0, 1, 2, 3, 4]
    assert language.identify(docs, {}).filter("lang_pred != 'und'").count() == 0


# ------------------------------------------------------------------------------------- digests


def test_digests_compare_edits_and_followers(spark, odd_texts):
    found = by_id(digest.compare_with_edits(documents(spark, odd_texts)))
    size = len(odd_texts)
    for k, text in enumerate(odd_texts):
        text, follower = text or "", odd_texts[k - 1 if k else size - 1] or ""
        edited = digest.edited_text(text, follower)
        assert found[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest(), k
        assert found[k]["fingerprint"] == digest.fingerprint(text.encode())
        assert found[k]["near_next"] == digest.likeness(found[k]["fingerprint"], digest.fingerprint(follower.encode()))
    assert found[5]["fingerprint"] == found[35]["fingerprint"]


def test_near_texts_have_near_digests():
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(400)]
    text = " ".join(draw.choices(words, k=600)).encode()
    other = " ".join("".join(draw.choices("klmnopqrst", k=5)) for _ in range(600)).encode()
    own = digest.fingerprint(text)
    assert digest.likeness(own, digest.fingerprint(text.replace(words[0].encode(), b"zzz"))) > 0.8 > 0.4 > digest.likeness(own, digest.fingerprint(other))


# ------------------------------------------------------------------------------------- SimHash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark, odd_texts):
    texts = [t if t is None else t[:2000] for t in odd_texts]
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[k] ^ prints[j]).bit_count() <= 4) for k in range(len(texts))]
    found = by_id(simhash.near_duplicates(documents(spark, texts)))
    assert [found[k]["fingerprint"] for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[k]["component_id"] for k in range(len(texts))] == group


def test_all_close_fingerprints_are_found(spark):
    draw = random.Random(6)
    prints = {draw.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for _ in range(4):
            prints.add(p ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6))))
    signed = [simhash._signed(p) for p in prints]
    expected = {(min(a, b), max(a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    found = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    assert {tuple(r) for r in found} == expected


def test_thresholds_prefer_cheap_parts():
    cost, chosen = simhash.thresholds([[1, 2, 3, 4, 5], [100, 200, 300, 400, 500]], 4)
    assert (cost, chosen) == (5, [4, -1])


# ------------------------------------------------------------------------------------- secrets

#: Made-up credentials, built from parts so that no real key can be among them.
PARTS = ["token", "PassWord", "=", ":", " ", "'", '"', "api_key", "AKIA", "ABCDEF0123456789", "deadbeef", "0123456789abcdef", "é", ".", "-", "A"]


def plain_spans(text):
    """The three base rules as regular expressions."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 6]
    for k, (kind, pattern, least) in enumerate((("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)), 1):
        found += [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [x[2] for x in sorted(found)]


def test_secrets_equal_regular_expressions(spark, odd_texts):
    draw = random.Random(7)
    texts = [*odd_texts, *("".join(draw.choices(PARTS, k=draw.randint(0, 14))) for _ in range(1500))]
    found = by_id(secret_scan.scan(documents(spark, texts)))
    for k, text in enumerate(texts):
        spans = plain_spans(text or "")
        assert found[k]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
        assert (found[k]["n_assign"], found[k]["n_hex"]) == tuple(sum(s.startswith(x) for s in spans) for x in ("assign", "hex"))


def test_redaction_keeps_everything_else(spark):
    key = "gh" + "p_" + "a1" * 20  # made up
    docs = documents(spark, ["clean text", f"é {key} tail", None, "", "password = " + "hunter" * 3])
    found = by_id(secret_scan.redact(docs))
    assert [found[k]["text"] for k in range(5)] == ["clean text", "é [host_token] tail", None, "", "[assign]"]


def test_no_part_of_a_private_key_survives(spark):
    """The keys are random characters, made up for the test."""
    draw = random.Random(14)
    lines = ["".join(draw.choices("ABCDwxyz0189+/", k=n)) for n in (64, 64, 64, 22)]
    begin, end, head = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    body = "\n".join(lines) + "=="
    texts = [
        f"before\n{begin}\n{body}\n{end}\nafter it",
        f"before\n{begin}\n{head}{body}\n{end}\nafter it",
        f"before\n{begin}\n{body}\n\n(after it)",
        f"before\n{begin}\n{head}{body}",
        "before\n" + f"{begin}\n{body}\n{end}\n".replace("\n", "\\n") + " after it",
        f"before\n{begin} (after it)",
    ]
    found = by_id(secret_scan.redact(documents(spark, texts)))
    for k in range(len(texts)):
        text = found[k]["text"]
        assert text.startswith("before\n[private_key]") and not any(x[:8] in text or x[-8:] in text for x in lines), text
        assert "END" not in text and "DEK" not in text and ("after it" in text) == ("after it" in texts[k])


# ------------------------------------------------------------------------------------- mixing


def test_mix_meets_targets(spark):
    draw = random.Random(8)
    texts = [None if k % 50 == 0 else " ".join(["word"] * draw.randint(0, 60)) for k in range(600)]
    sources = [draw.choice(["a", "a", "a", "b", "c", None, "tiny" if k < 20 else "b"]) for k in range(600)]
    rows = mixing.plan_mix(documents(spark, texts, sources=sources)).collect()
    assert len(rows) == 600 and sorted(map(tuple, rows)) == sorted(map(tuple, mixing.plan_mix(documents(spark, texts, sources=sources)).collect()))
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        source = sources[r["doc_id"]]
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and 0 <= r["taken"] <= 3 * r["size"]
        size[source] += r["size"]
        taken[source] += r["taken"]
        target[source] = r["target"]
    weights = {s: (1, 2, 3)[k % 3] for k, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    expected, free, left = {}, set(size), sum(size.values())
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 3 * size[s]}
        if not full:
            expected |= share
            break
        expected |= {s: 3.0 * size[s] for s in full}
        free -= full
        left -= sum(3 * size[s] for s in full)
    for source in size:
        assert target[source] == pytest.approx(expected[source])
        assert abs(taken[source] - target[source]) <= 1


def test_mixed_texts_have_the_planned_words(spark):
    texts = [" ".join(f"w{k}" for k in range(n)) for n in (5, 9, 40, 3, 0, 12)]
    docs = documents(spark, texts, sources=["a", "b", "a", "b", "b", None])
    plan = mixing.plan_mix(docs)
    words = Counter()
    for r in mixing.mixed_documents(docs, plan).collect():
        assert texts[r["doc_id"]].startswith(r["text"]) and r["n_chars"] == len(r["text"])
        words[r["doc_id"]] += len(r["text"].split())
    assert words == Counter({r["doc_id"]: r["taken"] for r in plan.collect() if r["taken"]})


# ------------------------------------------------------------------------------------- language model


def test_scores_rise_with_what_training_saw(spark):
    draw = random.Random(9)
    pairs = [("red", "apple"), ("blue", "sky"), ("green", "leaf")]
    texts = [" ".join(w for p in draw.choices(pairs, k=20) for w in p) for _ in range(200)]
    texts += [None, "", "unseen Words here", texts[0].upper()]
    docs = documents(spark, texts)
    found = by_id(katz.score(docs, docs["doc_id"] < 150))
    tokens = [t for text in texts[:150] for t in [*text.lower().split(), ""]]
    counts = Counter(tokens)
    for k, text in enumerate(texts):
        own = [*(text or "").lower().split(), ""]
        base = sum(np.log10((counts[t] + 1) / (len(tokens) + len(counts) + 1)) for t in own)
        assert (found[k]["n_tokens"], found[k]["n_known"]) == (len(own), sum(t in counts for t in own))
        assert found[k]["base_score"] == pytest.approx(base)
    assert all(found[k]["score"] > found[k]["base_score"] for k in range(200))
    assert found[203]["score"] == found[0]["score"]


def test_probabilities_after_each_word_sum_to_one():
    followers = np.array([[12, 9, 3, 1, 0], [20, 0, 0, 0, 0], [2, 2, 1, 0, 0], [0, 0, 0, 0, 0]])  # the last word never occurred
    own = np.array([0.4, 0.3, 0.1, 0.1, 0.1])
    for counts in followers:
        few = np.array([[(counts == r).sum() for r in range(1, 6)]] * 5)
        covered = np.full(5, own[counts > 0].sum())
        chances = katz.pair_chances(counts, np.full(5, counts.sum()), few, covered, own, katz.turing_discounts({1: 5, 2: 3, 3: 1}))
        assert chances.sum() == pytest.approx(1) and (chances > 0).all()


def katz_by_brute_force(texts, trained):
    """Scores of all texts by a model of those in ``trained``, from plain dictionaries of all pairs."""
    single, pairs = Counter(), Counter()
    for k in trained:
        own = katz.tokens(texts[k])
        single.update(own)
        pairs.update(zip([b"", *own], own))
    total, part = sum(single.values()), katz.turing_discounts(Counter(single.values()))
    chance = {w: part[min(n, 6) - 1] * n / (total + 1) for w, n in single.items()}
    new, part = 1 - sum(chance.values()), katz.turing_discounts(Counter(pairs.values()))
    after, seconds = defaultdict(dict), defaultdict(float)
    for (a, b), n in pairs.items():
        after[a][b] = part[min(n, 6) - 1] * n / single[a]
        seconds[a] += chance[b]
    for a, found in after.items():
        if sum(found.values()) > 1 - 1e-9:
            after[a] = {b: p * single[a] / (single[a] + 1) for b, p in found.items()}
    weight = {a: (1 - sum(found.values())) / (1 - seconds[a]) for a, found in after.items()}
    out = []
    for text in texts:
        own = katz.tokens(text)
        steps = zip([b"", *own], own)
        out.append(sum(np.log10(after.get(a, {}).get(b) or weight.get(a, 1) * chance.get(b, new)) for a, b in steps))
    return out


def test_scores_equal_a_model_of_all_pairs(spark, odd_texts):
    draw = random.Random(13)
    names = [f"w{k}" for k in range(300)]
    texts = [*odd_texts, *(" ".join(names[int(draw.random() ** 3 * 300)] for _ in range(draw.randint(0, 80))) for _ in range(300))]
    docs = documents(spark, texts)
    expected = katz_by_brute_force(texts, [k for k in range(len(texts)) if k % 4 != 1])
    for share_chars in (katz.SHARE_CHARS, 20_000):
        found = by_id(katz.score(docs, docs["doc_id"] % 4 != 1, share_chars=share_chars))
        assert [found[k]["score"] for k in range(len(texts))] == pytest.approx(expected)


def test_more_text_makes_more_shares_of_one_size(spark):
    docs = documents(spark, [None, *["word " * 200] * 100])
    assert katz.count_shares(docs, share_chars=10_000) == 11
    assert katz.count_shares(docs.union(docs).union(docs), share_chars=10_000) == 31
    assert katz.count_shares(docs.limit(0)) == 1


def test_pairs_count_however_rare_they_are(spark):
    docs = documents(spark, ["red apple", *["filler " * 150_000] * 10, "red apple", "apple red"])
    found = by_id(katz.score(docs, docs["doc_id"] < 11))
    assert found[11]["score"] > found[12]["score"] + 3


# ------------------------------------------------------------------------------------- toxicity


def test_toxicity_on_held_out_texts(spark):
    """Made-up texts: a few invented insults mark the toxic ones."""
    draw = random.Random(10)
    plain, bad = [f"word{k}" for k in range(300)], ["grobnik", "flurbhead", "zarg"]
    toxic = [int(k % 4 == 0) for k in range(800)]
    texts = [" ".join(draw.choices(plain, k=30) + draw.choices(bad, k=2) * y) for y in toxic] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, 1, y) for k, y in enumerate(toxic) if k < 600] + [(5000, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    index = toxicity.build_index(docs, labels)
    found = by_id(toxicity.score_documents(docs, index))
    assert [found[k]["predicted"] for k in range(600, 800)] == toxic[600:]
    assert found[800]["score"] == found[801]["score"] < 0.1
    assert all(found[k]["evidence"].count(":") == 6 for k in range(800))  # also where no insult stands


def test_block_search_equals_full_search():
    draw = np.random.default_rng(11)
    names = [f"t{k}" for k in range(200)]
    share = 1 / np.arange(1, 201)  # few common words and many rare ones
    chosen = [draw.choice(200, draw.integers(1, 9), replace=False, p=share / share.sum()) for _ in range(700)]
    vectors = [{names[k]: int(draw.integers(1, 4)) for k in words} for words in chosen]
    known = toxicity.WordWeights({n: 1 + k / 5 for k, n in enumerate(names)})
    index = toxicity.NeighbourIndex(known, list(range(700)), [0.0] * 700, [known.vector(v) for v in vectors])
    assert 0 < len(index.common) < 100
    dense = np.zeros((700, 200))
    for row, vector in zip(dense, vectors):
        terms, values = known.vector(vector)
        row[terms] = values / np.linalg.norm(values)
    for row, (_, found) in zip(dense, index.nearest([known.vector(v) for v in vectors])):
        cosines = np.sort(dense @ row)[::-1][:25]
        assert np.allclose(found, cosines[cosines > 0])


def test_without_both_labels_all_scores_are_alike(spark):
    docs = documents(spark, ["a b", "c d"])
    labels = spark.createDataFrame([(0, 0, 0)], "doc_id long, quality int, toxic int")
    found = toxicity.score_documents(docs, toxicity.build_index(docs, labels)).collect()
    assert {r["score"] for r in found} == {0.0}


# ------------------------------------------------------------------------------------- packing


def test_packing_round_trip(spark, odd_texts):
    texts = [*odd_texts, "end <|endoftext|> text", "double  blank", "tab\t stop", " lead"]
    found = packing.pack_documents(documents(spark, texts), length=64, with_ids=True).collect()
    reader = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert len(r["ids"]) == r["length"] and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for k, text in enumerate(texts):
        own = sorted(pieces[k], key=lambda r: r["piece"])
        assert [x for r in own for x in r["ids"]] == reader.encode(text or "", add_special_tokens=False).ids + [2]
        assert len(own) == 1 or {r["length"] for r in own[1:]} == {64}
    for slots in sequences.values():
        slots.sort()
        assert [o for o, _ in slots] == [sum(n for _, n in slots[:k]) for k in range(len(slots))]
        assert sum(n for _, n in slots) <= 64


def test_plan_opens_no_more_sequences_than_best_fit():
    draw = random.Random(12)
    for _ in range(200):
        histogram = {k: draw.randint(1, 30) for k in draw.sample(range(1, 33), draw.randint(1, 9))}
        plan = packing.plan_slots(histogram, 32)
        room: list[int] = []
        for size in sorted(histogram, reverse=True):
            for _ in range(histogram[size]):
                free = min((r for r in room if r >= size), default=None)
                room.append((32 if free is None else room.pop(room.index(free))) - size)
        assert (plan["sequence_id"] + plan["slots"]).max() == len(room)


# ------------------------------------------------------------------------------------- empty tables


def test_empty_tables_give_empty_results(spark, odd_texts):
    docs = documents(spark, odd_texts).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (
        repeats.remove_repeats(docs),
        language.identify(docs, language.language_profiles(docs)),
        digest.compare_with_edits(docs),
        simhash.near_duplicates(docs),
        secret_scan.scan(docs),
        mixing.plan_mix(docs),
        katz.score(docs, docs["doc_id"] < 5),
        toxicity.score_documents(docs, toxicity.build_index(docs, labels)),
        packing.pack_documents(docs),
    ):
        assert result.count() == 0
