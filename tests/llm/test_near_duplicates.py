"""Near duplicates, connected components and benchmark leaks against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from hearthmap.llm import decontaminate, simhash
from hearthmap.llm.components import connected_components
from tests.llm.rows import ODD_DOCS, no_docs, odd_docs


def groups_of(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(3)
    chain = [(k, k + 1) for k in range(1, 40)]
    star = [(100, k) for k in range(101, 160)]
    loose = [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    links = chain + star + loose + [(1, 40), (5, 5), (2, 1)]
    rng.shuffle(links)
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == groups_of(linked, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", "one", "one two", "A B c É\x0bd\xa0e", "tick tock " * 700, "x y z " * 30_000])
def test_fingerprint_follows_its_definition(text):
    found = simhash.fingerprint(None if text is None else text.encode(), 3)
    assert found % (1 << 64) == plain_fingerprint(text)


def test_golay_keys_find_every_pair_within_two_bits():
    rng = np.random.default_rng(5)
    one = rng.integers(-(2**63), 2**63 - 1, 3000)
    flips = np.bitwise_or.reduce([np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64) for _ in range(2)])
    other = (one.view(np.uint64) ^ flips).view(np.int64)
    tables = simhash.golay_neighbours()
    keys = [set() for _ in one]
    homes = [set() for _ in one]
    for at, key, _ in simhash.fuzzy_keys(one, *tables):
        for k, value in zip(at.tolist(), key.tolist(), strict=True):
            keys[k].add(value)
    for at, key, home in simhash.fuzzy_keys(other, *tables):
        if home:
            for k, value in zip(at.tolist(), key.tolist(), strict=True):
                homes[k].add(value)
    assert all(a & b for a, b in zip(keys, homes, strict=True))


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("large_bucket", [3, 256])
def test_links_connect_what_is_near(spark, monkeypatch, large_bucket, max_bits):
    """Both ways to link a bucket give the groups of all pairs."""
    monkeypatch.setattr(simhash, "LARGE_BUCKET", large_bucket)
    rng = random.Random(8)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(6)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(4))) for c in centres for _ in range(25)}
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= max_bits]
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    links = [tuple(r) for r in simhash.fingerprint_links(table, max_bits).collect()]
    assert all(((a ^ b) % 2**64).bit_count() <= 2 for a, b in links)
    assert groups_of(prints, links) == groups_of(prints, near)


def test_groups_of_odd_documents(spark):
    rows = simhash.near_duplicates(odd_docs(spark), shingle=3).collect()
    assert len(rows) == len(ODD_DOCS)
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert groups[1] == groups[2] == groups[3] == 1 and groups[None] == groups[5] == 5 and groups[7] == 7
    assert {r["fingerprint"] for r in rows if r["component_id"] == 1} == {"0" * 16}
    assert simhash.near_duplicates(no_docs(spark), shingle=3).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Repeated rows and rows without id are dropped too; an id shared with a duplicate is no reason to drop a text."""
    kept = corpus_pipeline.one_of_each_group(spark, odd_docs(spark), "")
    assert kept.columns == odd_docs(spark).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 6, 7]
    rows = [(1, "the same text twice over"), (2, "the same text twice over"), (2, "quite another one with its own words"), (None, "no id and no copy")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[2], rows[3]}


def test_leaks_equal_exact_containment(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")

    def shingles(text):
        words = decontaminate.words_of(text)
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}

    wanted = {r["item_id"]: shingles(r["text"]) for r in items.collect()}
    expected = {}
    for doc in docs.select("doc_id", "text").collect():
        there = shingles(doc["text"])
        for item, own in wanted.items():
            if own and len(own & there) >= 0.8 * len(own):
                expected[doc["doc_id"], item] = len(own & there) / len(own)
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in decontaminate.find_leaks(docs, items).collect()}
    assert expected and found == pytest.approx(expected)


@pytest.mark.parametrize("n_words", [5, 6, 8, 11, 12])
def test_short_items_are_found_in_long_texts(n_words):
    rng = random.Random(n_words)
    texts = [[str(rng.randrange(10**6)) for _ in range(400)] for _ in range(300)]
    items = decontaminate.Items(list(range(300)), [" ".join(t[200 : 200 + n_words]) for t in texts])
    assert [items.leaks(" ".join(t)) for t in texts] == [[(n, 1.0)] for n in range(300)]


def test_leaks_of_any_size_are_found_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "ITEM_CHARACTERS", 2_000)
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    items = {n: [word() for _ in range(n)] for n in (5, 6, 9, 14, 30, 70, 200, 900)}
    fill = [[word() for _ in range(700)] for _ in items]
    docs = [(n, " ".join(f[:333] + item + f[333:])) for (n, item), f in zip(items.items(), fill, strict=True)]
    docs += [(n + 1000, " ".join(f)) for n, f in zip(items, fill, strict=True)]
    benchmark = [(n, " ".join(item).upper()) for n, item in items.items()] + [(1, " - "), (2, None), (None, "no id for this one here")]
    items_table = spark.createDataFrame(benchmark, "item_id long, text string")
    docs_table = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontaminate.find_leaks(docs_table, items_table)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(n, n) for n in items]
    assert decontaminate.without_leaks(docs_table, items_table).count() == len(items)
    assert decontaminate.without_leaks(odd_docs(spark), items_table).count() == len(ODD_DOCS)
    assert decontaminate.find_leaks(docs_table, items_table.limit(0)).count() == 0
    assert decontaminate.find_leaks(no_docs(spark), items_table).count() == 0


def test_short_items_and_items_without_spaces_are_found(spark):
    """The Chinese sentence asks how many provinces a country has; it was made up for this test."""
    items = [(1, "这个国家一共有多少个省份"), (2, "Zanzibar"), (3, "blue whale song"), (None, "an item without an id")]
    docs = [
        (1, "他问道：这个国家一共有多少个省份？没有人知道。"),
        (1, "这个国家有很多人，省份也不少。"),
        (None, "They sailed to Zanzibar."),
        (None, "They sailed to Zanzibari waters and heard a blue song."),
        (4, "The blue whale song ends."),
        (5, "Here is an item, without an ID."),
        (6, None),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(table, benchmark).collect()}
    assert found == {(1, 1), (None, 2), (4, 3)}
    kept = [tuple(r) for r in decontaminate.without_leaks(table, benchmark).collect()]
    assert kept == [docs[1], docs[3], docs[6]]
