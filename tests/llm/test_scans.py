"""Rules, decontamination, secrets and similar sets against plain versions of the same definitions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import decontamination, quality_rules, secret_scan, similar_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_rules(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(again), len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_quality_statistics(odd_docs, no_docs):
    want = sorted((r["doc_id"] if r["doc_id"] is not None else -1, *plain_rules(r["text"])) for r in odd_docs.collect())
    got = quality_rules.apply_quality_rules(odd_docs)
    rows = [(-1 if r["doc_id"] is None else r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"],
             r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) for r in got.collect()]
    assert sorted(rows) == want
    assert got.where("base_failed AND kept").count() == 0
    assert quality_rules.apply_quality_rules(no_docs).count() == 0


@pytest.mark.parametrize("shift", [0, 1 << 21, 1 << 30])
def test_repeated_words_with_any_word_numbers(shift):
    assert quality_rules.repeated_words(np.array([1, 2, 3, 9, 1, 2, 3, 7]) + shift) == 6
    assert quality_rules.repeated_words(np.array([1, 1, 5, 0, 1 + shift, 5])) == 0


def test_perplexity_rejects_strange_text(spark):
    import random
    rng = random.Random(2)  # prose of a few syllables, made up for the test, and noise
    words = ["".join(rng.choices(["ba", "no", "ti", "re"], k=3)) for _ in range(200)]
    rows = [(i, " ".join(rng.choices(words, k=90)), "aa") for i in range(60)]
    rows += [(99, " ".join("".join(rng.choices("qxzwvkj%$", k=7)) for _ in range(90)), "aa")]
    kept = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert {r["doc_id"] for r in kept.where("NOT kept").collect()} == {99}


def test_bands_lose_the_stated_share_of_good_texts(spark):
    import random
    rng = random.Random(3)  # good texts of a few syllables and bad ones with some noise, made up for the test

    def text(noise):
        return " ".join("".join(rng.choices("qxzwvkj" if rng.random() < noise else ["ba", "no", "ti", "re"], k=3))
                        for _ in range(90))

    rows = [(i, text(rng.random() / 5), "aa", 1) for i in range(400)]
    rows += [(1_000 + i, text(0.3), "aa", 0) for i in range(40)]
    rows += [(2_000 + i, text(0.1), "bb", 1) for i in range(5)]  # too few labels for a band of their own
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int")
    kept = quality_rules.apply_quality_rules(docs, labels=docs.select("doc_id", "quality")).where("kept")
    ids = [r["doc_id"] for r in kept.collect()]
    assert 0.96 * 400 <= sum(i < 1_000 for i in ids) < 400
    assert sum(1_000 <= i < 2_000 for i in ids) <= 4
    assert sum(i >= 2_000 for i in ids) == 5


def plain_contamination(text, items):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, ids = words(text), set(), set()
    for item, t in items:
        w = words(t)
        n = min(10, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
        found = [i for i in range(len(own) - n + 1) if n and tuple(own[i:i + n]) in windows]
        hit |= {i + k for i in found for k in range(n)}
        ids |= {item} if found else set()
    return len(own), len(hit), ",".join(sorted(ids))


def test_contamination_matches_plain_search(spark, odd_docs, no_docs):
    by_id = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    items = [("9", " ".join(by_id[8].split()[50:75])), ("10", "the " + " ".join(by_id[14].split()[3:20])),
             ("2", "two words"), ("x", None), ("y", ""), ("z", "naïve 東京"), ("9b", " ".join(by_id[8].split()[60:70]).upper())]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = sorted((-1 if r["doc_id"] is None else r["doc_id"], *plain_contamination(r["text"], items))
                  for r in odd_docs.collect())
    got = decontamination.find_contamination(odd_docs, benchmark).collect()
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_words"], r["n_hit"], ",".join(r["items"]))
                  for r in got) == want
    assert sum(w[2] > 0 for w in want) > 3
    assert decontamination.find_contamination(no_docs, benchmark).count() == 0
    assert decontamination.find_contamination(odd_docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_secrets_and_their_owners(spark):
    own, copied = "Zk3vQ9xT7mLp2Rw8Yb5NcD1f", "Ab7dE9gH1jK3mN5pQ7sT9vW2"  # credentials made up for the test
    rows = [(1, f'é Password = "hunter22" and token:abc', "a"), (2, f"key {own} end", "a"), (3, None, "a"),
            *[(10 + i, f"see {copied} or api_key={'0af3' * 8}", f"s{i}") for i in range(4)], (20, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = {r["doc_id"]: [(secret_scan.KINDS[s["kind"]], s["start"], s["stop"], s["live"]) for s in r["spans"]]
             for r in secret_scan.scan(docs).collect()}
    assert found[1] == [("assign", 2, 22, True)]
    assert found[2] == [("random", 4, 4 + len(own), True)]
    assert found[3] == found[20] == []
    assert [f[0] for f in found[10]] == ["assign", "hex"] and not any(f[3] for f in found[10])
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs).collect()}
    assert clean[1] == 'é [secret]" and token:abc' and clean[2] == "key [secret] end" and clean[3] is None
    assert clean[10] == rows[3][1]


def test_a_value_in_very_many_documents_of_one_owner_is_a_copy(spark):
    rows = [(i, "password=example99 and token=Qm4xT7", "a") for i in range(100)]  # credentials made up for the test
    rows = [(i, t if i < 40 else t[:18], s) for i, t, s in rows] + 70 * [(0, rows[0][1], "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    spans = [s for r in secret_scan.scan(docs).collect() for s in r["spans"]]
    assert {s["live"] for s in spans if s["start"] == 0} == {False}
    assert {s["live"] for s in spans if s["start"] > 0} == {True}  # 110 rows, but 40 documents


def test_overlapping_secrets_are_replaced_whole(spark):
    text = f"a token=Xy7Qm.{'0af3' * 8}.Zt5Wq z"  # a credential made up for the test
    docs = spark.createDataFrame([(1, text, "a")], "doc_id bigint, text string, source string")
    assert secret_scan.redact(docs).first()["text"] == "a [secret] z"


def test_secret_scan_takes_odd_rows(odd_docs, no_docs):
    assert secret_scan.scan(odd_docs).count() == odd_docs.count()
    assert secret_scan.scan(no_docs).count() == 0
    assert secret_scan.redact(odd_docs).columns == odd_docs.columns


def plain_components(rows, percent, width):
    def shingles(text):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()

    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    return sorted((i, len(s), root[i]) for i, s in sets)


@pytest.mark.parametrize("percent,width", [(85, 4), (80, 5)])
def test_components_match_all_pairs(spark, no_docs, percent, width):
    import random
    rng, rows = random.Random(9), [(900, None), (901, ""), (902, "x"), (903, "X"), (904, "y z")]
    common = [f"p{i}" for i in range(30)]  # a passage that many short texts share
    for g in range(22):
        base = [f"w{rng.randint(0, 999)}" for _ in range(rng.choice([5, 9, 12, 25, 60, 150]))] + common * (g % 2)
        for k in range(5):
            rows.append((10 * g + k, " ".join(base)))
            base = list(base)
            base[rng.randrange(len(base))] = f"n{g}-{k}"  # a chain: neighbours are similar, its ends may not be
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(tuple(r) for r in similar_sets.similar_documents(docs, percent, width).collect())
    assert got == plain_components(rows, percent, width)
    assert similar_sets.similar_documents(no_docs).count() == 0


def test_a_large_group_of_near_copies_needs_few_links(spark, monkeypatch):
    import random
    rng = random.Random(7)  # copies of one text with some words replaced, made up for the test
    words, rows = [f"w{i}" for i in range(100)], []
    for i in range(60):
        own = list(words)
        for k in rng.sample(range(100), rng.randint(3, 6)):
            own[k] = f"n{i}-{k}"
        rows.append((i, " ".join(own)))
    linked, find = [], similar_sets.components
    monkeypatch.setattr(similar_sets, "components", lambda links: linked.append(links.count()) or find(links))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(tuple(r) for r in similar_sets.similar_documents(docs, 85, 1).collect())
    assert got == plain_components(rows, 85, 1)
    assert sum(linked) < 4 * len(rows)


def test_a_text_without_an_id_links_its_near_copies(spark):
    words = [f"w{i}" for i in range(100)]
    chain = [[f"n{i}" for i in range(k)] + words[k:] for k in (0, 8, 16)]  # only neighbours are similar
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in zip((1, None, 2), chain)], "doc_id bigint, text string")
    found = similar_sets.similar_documents(docs, percent=80, width=1).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(1, 1), (None, 1), (2, 1)}


def test_rare_shingles_pair_texts_without_an_id(spark):
    words = [f"w{i}" for i in range(50)]
    docs = spark.createDataFrame([(None, " ".join(words)), (None, " ".join(words[1:]))], "doc_id bigint, text string")
    rows = similar_sets._per_text(docs, 1, "doc_id bigint, node bigint", lambda ids, sets: [
        ids, [similar_sets._set_id(s) for s in sets]])
    nodes = rows.selectExpr("node", "node AS root")
    assert similar_sets._rare_links(nodes, docs, rows, 1, 80).count() == 1


def test_similar_documents_keep_every_odd_row(odd_docs):
    assert similar_sets.similar_documents(odd_docs).count() == odd_docs.count()


def test_base_digest_of_a_text_without_secrets():
    assert secret_scan.candidates("nothing here") == [] and hashlib.sha256(b"").hexdigest().startswith("e3b0")


@pytest.mark.parametrize("size", [40, 6_000, 200_000])
def test_similar_sets_of_any_size_share_a_signature(size):
    rng = np.random.default_rng(size)
    own = np.unique(rng.integers(0, 2 ** 63, size, dtype=np.uint64))
    changed = len(own) // 9  # 8 of 10 shingles stay common
    for other in (own[:-(-len(own) * 8 // 10)],
                  np.unique(np.append(own[changed:], rng.integers(0, 2 ** 63, changed, dtype=np.uint64)))):
        found = [np.concatenate([similar_sets.signatures(s, band) for band in similar_sets.bands_for(len(s), 80, {})])
                 for s in (own, other)]
        assert len(np.intersect1d(*found)) and max(map(len, found)) < 3 * size


def test_a_segment_of_one_shingle_meets_one_of_two():
    band = similar_sets.Band(least=4, most=5, apart=3, segments=2, deletions=True)
    high = 2 ** 63  # the second segment starts here; the sets differ in one shingle of the first and two of the second
    own = np.array([1, 2, high + 1, high + 2], np.uint64)
    other = np.array([1, high + 1, high + 2, high + 3, high + 4], np.uint64)
    assert len(np.intersect1d(similar_sets.signatures(own, band), similar_sets.signatures(other, band)))
