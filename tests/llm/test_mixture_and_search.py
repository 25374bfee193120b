"""Source mixing, nearest neighbours, URL filters and language-model scores."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from hearthmap.llm import lm_score
from hearthmap.llm import nearest as nearest_module
from hearthmap.llm.lm_score import score
from hearthmap.llm.mixture import mix_sources
from hearthmap.llm.nearest import nearest
from hearthmap.llm.url_filter import judge
from tests.llm.rows import ODD_DOCS, no_docs, odd_docs


def test_mix_meets_its_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    mix = mix_sources(docs)
    rows = mix.taken().toPandas()
    assert len(rows) == docs.count() and (rows["taken"] <= 3 * rows["size"]).all()
    by_source = rows.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by_source["taken"] - by_source["target"]) <= 0.02 * by_source["target"]).all()
    assert by_source["target"].sum() == pytest.approx(by_source["size"].sum())
    texts = mix.texts().toPandas()
    assert (texts["text"].str.count(r"[^\x20\x09-\x0D]+") == texts["n_words"]).all()
    taken = rows.set_index("doc_id")["taken"]
    assert texts.groupby("doc_id")["n_words"].sum().to_dict() == taken[taken > 0].to_dict()
    again = mix_sources(docs.repartition(5)).taken().toPandas().set_index("doc_id")["taken"]
    assert again.to_dict() == taken.to_dict()


def test_mix_keeps_white_space(spark):
    docs = {1: "\n  def f(x):\n\tif x:\n\t\treturn  1\n\n", 2: "one\r\ntwo", 3: " a\x0bb\xa0c \n"}
    mix = mix_sources(spark.createDataFrame([(n, t, "a") for n, t in docs.items()], "doc_id long, text string, source string"), block_words=2)
    pieces = sorted(mix.pieces().collect(), key=lambda r: (r["doc_id"], r["block"]))
    assert {n: "".join(r["words"] for r in pieces if r["doc_id"] == n) for n in docs} == docs
    whole = {r["words"] for r in pieces}
    taken = {r["text"] for r in mix.texts().collect()}
    assert taken == whole and any("\n" in t for t in taken)


def test_full_sources_pass_their_excess_on(spark):
    """Sources a to d weigh 5, 2, 1, 5; a is tiny and stops at three times its size."""
    sizes = {"a": 100, "b": 3000, "c": 3000, None: 3000}
    docs = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    rows = mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string"), block_words=10).taken().collect()
    assert {r["source"]: r["target"] for r in rows} == pytest.approx({"a": 300, "b": 8800 * 2 / 8, "c": 8800 / 8, None: 8800 * 5 / 8})
    assert all(abs(r["taken"] - r["target"]) <= 10 for r in rows)


def test_mix_broadcasts_only_rows_per_source(spark, capsys):
    """A slot or piece of text is one row of very many, so their join must not gather either side."""
    docs = spark.createDataFrame([(n, "w " * 500, "ab"[n % 2]) for n in range(20)], "doc_id long, text string, source string")
    mix = mix_sources(docs)
    for rows in (mix.texts(), mix.taken()):
        assert rows.collect()
        rows.explain()
        joins = [line for line in capsys.readouterr().out.splitlines() if "Join [" in line and "block#" in line.split("]")[0]]
        assert joins and all("SortMergeJoin" in line for line in joins)


def test_mix_of_odd_documents(spark):
    rows = mix_sources(odd_docs(spark)).taken().collect()
    assert len(rows) == len(ODD_DOCS) and all(r["taken"] <= 3 * r["size"] for r in rows)
    assert mix_sources(no_docs(spark)).taken().count() == 0


@pytest.mark.parametrize("blocks", [(1024, 8192), (7, 40)])
def test_nearest_equal_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(nearest_module, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(nearest_module, "CANDIDATE_BLOCK", blocks[1])
    rng = np.random.default_rng(4)
    vectors = {n: [float(x) for x in v] for n, v in enumerate(rng.normal(size=(300, 8)).astype(np.float32))}
    vectors |= {n: vectors[0] for n in range(300, 360)}  # copies tie
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [1.0] * 7 + [None]), (904, [float("nan")] * 8), (905, [float("inf")] * 8), (906, [1.0] * 3), (None, [1.0] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd, (0, vectors[0])], "vec_id long, embedding array<float>")
    found = nearest(table, table.where("vec_id % 20 = 0 or vec_id = 906"), k=20).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == {n for n in vectors if n % 20 == 0}
    for query, pairs in got.items():
        scores = {n: float((np.array(vectors[query]) * np.array(v)).sum()) for n, v in vectors.items() if n != query}
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:20]
        assert [n for n, _ in pairs] == [n for n, _ in best]
        assert [s for _, s in pairs] == pytest.approx([s for _, s in best])
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_urls_equal_every_rule_tried(spark):
    rng = random.Random(6)
    hosts = [".".join(rng.choices(["a", "b", "net", "network"], k=rng.randrange(1, 5))) for _ in range(60)]
    paths = ["", "/", "/a", "/a/", "/a/b", "/ab/c", "/b/"]
    rules = {(rng.choice(hosts), rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(60)}
    urls = [f"HTTP://{rng.choice(hosts).upper()}{rng.choice(paths)}{rng.choice(['', '?q=/a', '#/a'])}" for _ in range(400)]
    urls += [None, "", "no scheme", "http://", "x://y://z/a", "http://" + "a." * 3000, "http://a/\n/b"]
    rule_rows = [(h, p, v) for (h, p), v in rules.items()] + [(None, "/", "block"), ("", "", "block"), ("b", "/a", None)]
    judged = judge(
        spark.createDataFrame([(u, "mine") for u in urls], "url string, rule string"),
        spark.createDataFrame(rule_rows, "host string, path string, verdict string"),
    ).collect()
    assert len(judged) == len(urls)
    for r in judged:
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items() if (r["host"] == h or r["host"].endswith("." + h)) and r["path"].startswith(p)]
        assert (r["rule"], r["verdict"]) == (max(fits)[2:] if fits else (None, "allow")), r["url"]
    parts = {r["url"]: (r["host"], r["path"]) for r in judged}
    assert parts[None] == parts["no scheme"] == parts["http://"] == ("", "")
    assert parts["x://y://z/a"] == ("y:", "//z/a") and parts["http://a/\n/b"] == ("a", "/\n/b")


@pytest.mark.parametrize("chunk_words, partition_words", [(1 << 20, 1 << 21), (997, 20_000)])
def test_scores_equal_plain_backoff(spark, sf001, monkeypatch, chunk_words, partition_words):
    monkeypatch.setattr(lm_score, "CHUNK_WORDS", chunk_words)
    monkeypatch.setattr(lm_score, "WORDS_PER_PARTITION", partition_words)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    words = {r["doc_id"]: "".join(r["text"] or "").lower().encode().split() for r in docs.collect()}
    one = Counter(w for text in words.values() for w in text)
    two = Counter(pair for text in words.values() for pair in zip(text, text[1:], strict=False))
    total = sum(one.values())

    def plain(text):
        logs = [
            math.log(two[a, b] / one[a]) if two[a, b] > 1 else math.log(0.4 * one[b] / total)
            for a, b in zip([None, *text], text, strict=False)
        ]
        return sum(logs) / len(logs) if logs else None

    expected = pytest.approx({k: plain(text) for k, text in words.items()})
    assert {r["doc_id"]: r["score"] for r in score(docs).collect()} == expected
    assert {r["doc_id"]: r["score"] for r in score(docs, docs).collect()} == expected


def test_scores_of_a_text_against_another_corpus(spark):
    corpus = spark.createDataFrame([(1, "a b a b c"), (2, "a b")], "doc_id long, text string")
    texts = spark.createDataFrame([("x", "A b z")], "doc_id string, text string")
    row = score(texts, corpus).first()
    assert (row["doc_id"], row["n_words"]) == ("x", 3)
    assert row["score"] == pytest.approx((math.log(0.4 * 3 / 7) + math.log(3 / 3) + math.log(0.4 / 7)) / 3)
    assert score(texts, corpus.limit(0)).first()["score"] == pytest.approx(math.log(0.4))


@pytest.mark.parametrize("chunk_words", [1 << 20, 4])
def test_scores_of_odd_documents(spark, monkeypatch, chunk_words):
    """Each row is scored by itself, also those that share an id or have none, and texts that span chunks."""
    monkeypatch.setattr(lm_score, "CHUNK_WORDS", chunk_words)
    docs = odd_docs(spark).where("n_chars is null or n_chars < 1000") if chunk_words == 4 else odd_docs(spark)
    rows = score(docs).collect()
    sizes = Counter((i, len((t or "").split())) for i, t, *_ in ODD_DOCS if chunk_words > 4 or len(t or "") < 1000)
    assert Counter((r["doc_id"], r["n_words"]) for r in rows) == sizes
    assert {r["doc_id"] for r in rows if r["score"] is None} == {1, 2, 3}
    assert len({r["score"] for r in rows if r["doc_id"] in (5, None)}) == 1
    assert score(no_docs(spark)).count() == 0
