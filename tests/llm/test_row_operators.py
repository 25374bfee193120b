"""Operators that add columns to each document: token counts, language, quality, licences."""

from __future__ import annotations

import os
import re
import tempfile
import textwrap

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthmap.llm import language, licenses, quality
from hearthmap.llm.queries import document_languages, document_quality
from hearthmap.llm.token_counts import count_tokens, sentencepiece_counter
from tests.llm.rows import ODD_DOCS, no_docs, odd_docs


def tokenizer_file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.fixture(scope="module")
def piece_tokenizer():
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    return sentencepiece.SentencePieceProcessor(model_proto=model), sentencepiece_counter(model)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("ab é\n\t ▁<s>/0漢🙂."), max_size=40))
def test_parts_of_a_text_have_as_many_tokens_as_the_whole(piece_tokenizer, text):
    processor, count = piece_tokenizer
    assert count(text) == len(processor.encode(text))


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_token_counts_are_stored_and_found_again(spark, name):
    path, cache = tokenizer_file(name), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = count_tokens(odd_docs(spark), path, cache).select("text", "n_bytes", "n_tokens").collect()
    assert len(first) == len(ODD_DOCS)
    stored = spark.read.parquet(f"{cache}/tokenizer=*")
    assert stored.count() == stored.distinct().count() == len({t or "" for _, t, *_ in ODD_DOCS})
    for text, n_bytes, n_tokens in first:
        assert n_bytes == len((text or "").encode())
        assert (n_tokens == 0) == (not text)
    # a changed count in the answer shows that it came from the cache
    more = odd_docs(spark).unionByName(odd_docs(spark).limit(1).withColumn("text", F.lit("new text")))
    again = count_tokens(more, path, cache)
    assert sorted(again.select("n_tokens").collect())[0][0] == 0 and again.count() == len(ODD_DOCS) + 1
    assert spark.read.parquet(f"{cache}/tokenizer=*").count() == stored.count() + 1
    assert count_tokens(no_docs(spark), path, cache).count() == 0
    clashing = odd_docs(spark).withColumns({"_content": F.lit("kept"), "n_tokens": F.lit("replaced")})
    counted = count_tokens(clashing, path, cache)
    assert {r["_content"] for r in counted.collect()} == {"kept"} and dict(counted.dtypes)["n_tokens"] == "bigint"


def test_language_of_odd_texts(spark):
    model = language.train(
        spark.createDataFrame([("the house and the garden", "en"), ("das haus und der garten", "de"), (None, "de"), ("x", None)], "text string, lang string"),
    )
    assert model.languages == ["de", "en"]
    judged = language.identify(odd_docs(spark).withColumn("score", F.lit("kept out")), model)
    rows = judged.select("doc_id", "lang_pred", "score").collect()
    assert len(rows) == len(ODD_DOCS) and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["doc_id"] for r in rows if r["lang_pred"] == "und"} == {1, 2, 3, 4}
    mine = spark.createDataFrame([("der garten",), ("the garden",)], "text string")
    assert [r["lang_pred"] for r in language.identify(mine, model).collect()] == ["de", "en"]
    nothing = language.train(no_docs(spark))
    assert {r["lang_pred"] for r in language.identify(mine, nothing).collect()} == {"und"}


def test_held_out_languages_are_found(spark, sf001):
    langs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    judged = document_languages(spark, sf001).where("held_out").join(langs, "doc_id")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_quality_of_odd_texts(spark):
    weights = quality.train(
        spark.createDataFrame([("fine words here", 1), ("bad !! bad !!", 0), (None, 1), ("x", None)] * 20, "text string, label int")
    )
    rows = quality.score(odd_docs(spark), weights).select("score").collect()
    assert len(rows) == len(ODD_DOCS) and all(0 <= r[0] <= 1 for r in rows)
    mine = spark.createDataFrame([("fine words",), ("bad !!",)], "text string")
    good, bad = (r[0] for r in quality.score(mine, weights).select("score").collect())
    assert good > 0.5 > bad
    untrained = quality.train(spark.createDataFrame([], "text string, label int"))
    assert not np.any(untrained)


def test_held_out_quality_is_found(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    assert judged.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_wrapped_licences_are_recognised(spark):
    """Running text is wrapped anew; lines that state a holder stay lines."""
    known = licenses.known_licenses(spark)

    def wrapped(text, width):
        parts = re.split(r"\n\s*\n", text)
        return "\n\n".join(p if re.search(r"copyright (\(c\)|\[yyyy\])", p, re.I) else textwrap.fill(p, width, break_on_hyphens=False, break_long_words=False) for p in parts)

    rows = [(r["license"], w, wrapped(r["text"], w)) for r in known.collect() for w in (*range(40, 100), 10**6)]
    found = licenses.scan(spark.createDataFrame(rows, "name string, width int, text string"), known)
    assert found.where("license is null or license <> name").select("name", "width").collect() == []


def test_only_lines_that_state_a_holder_are_passed_over(spark):
    mit = licenses.known_licenses(spark).where("license = 'MIT'").first()["text"]
    line = "Copyright (c) <year> <copyright holders>"
    assert line in mit
    holders = ["Copyright 2020 Some One", "copyright: © Some One", "(c) 2020 Some One", "© Some One", "Copyright Some One, Inc.", "Copyright by The Authors", "Copyright (C) 2020 Some One\n<one@example.com>"]
    others = ["copyright notice", "Copyright Holder", "COPYRIGHT OWNERS", "(c) You must", "copyright on the work"]
    docs = spark.createDataFrame([(h, mit.replace(line, h)) for h in holders + others], "holder string, text string")
    found = {r["holder"]: r["license"] for r in licenses.scan(docs, licenses.known_licenses(spark)).collect()}
    assert found == dict.fromkeys(holders, "MIT") | dict.fromkeys(others)


def test_common_licences_are_known_in_full(spark):
    known = licenses.known_licenses(spark)
    texts = {}
    for name, text in known.collect():
        texts.setdefault(name, text)
    assert {"Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(texts)
    bsd, apache = texts["BSD-3-Clause"], texts["Apache-2.0"]
    copies = [
        ("BSD-3-Clause", bsd.replace("<year> <owner>", "2020 Some One\nAll rights reserved.")),
        ("BSD-3-Clause", bsd.replace("name of the copyright holder", "name of Some One, Inc.").replace("COPYRIGHT HOLDER", "COPYRIGHT OWNER")),
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 Some One")),
        ("Apache-2.0", apache[: apache.index("   APPENDIX")]),
        ("All-Rights-Reserved", "Copyright 2020 Some One\nAll rights reserved.\n"),
    ]
    found = licenses.scan(spark.createDataFrame(copies, "name string, text string"), known).select("name", "license").collect()
    assert len(found) == len(copies) and all(r["name"] == r["license"] for r in found)


def test_licences_are_recognised_in_other_spellings(spark):
    known = licenses.known_licenses(spark)
    mit = known.where("license = 'MIT'").first()["text"]
    texts = {
        mit: "MIT",
        mit.replace("<year> <copyright holders>", "2020 Some One").replace("MIT License", "MIT LICENCE:").replace("\n\n", "\n"): "MIT",
        mit.replace("NONINFRINGEMENT", "NON-INFRINGEMENT").replace(" the ", "  the\t"): "MIT",
        mit + " And more.": None,
        "": None,
        "Copyright 2020 Some One": None,
        "All rights reserved": "All-Rights-Reserved",
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"]: r["license"] for r in licenses.scan(docs, known).collect()} == texts
    assert licenses.scan(odd_docs(spark), known).count() == len(ODD_DOCS)
    assert licenses.scan(no_docs(spark), known).count() == 0
