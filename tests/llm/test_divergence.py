"""Word lists with ordinals, and differences of sources against a plain computation."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmap.llm import divergence
from hearthmap.llm.divergence import audit
from hearthmap.llm.transducer import Transducer
from tests.llm.rows import ODD_DOCS, no_docs, odd_docs


@settings(deadline=None)
@given(st.sets(st.binary(max_size=6)), st.lists(st.binary(max_size=7)))
def test_every_word_has_its_place(words, others):
    known = sorted(words)
    transducer = Transducer(known)
    assert transducer.ordinals(pa.array(known, pa.binary())).tolist() == list(range(len(known)))
    assert transducer.ordinals(pa.array([b"", *others], pa.binary())[1:]).tolist() == [known.index(w) if w in words else -1 for w in others]


def test_equal_endings_are_stored_once():
    words = sorted(a + b for a in (b"walk", b"talk", b"jump") for b in (b"", b"ed", b"ing", b"s"))
    # the start, three states each for "alk" and "ump", one after the stem, and four in its endings
    assert len(Transducer(words).final) == 1 + 3 + 3 + 1 + 4


def plain_audit(docs, top):
    """The same differences, by looping over all terms for all pairs."""
    docs = [tuple(v or "" for v in d) for d in docs]
    words = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text)) for _, _, text in docs]
    seen, counts = defaultdict(Counter), {(lang, source): Counter() for lang, source, _ in docs}
    for (lang, source, _), found in zip(docs, words, strict=True):
        seen[lang].update(set(found))
        counts[lang, source].update(found)
    rows = []
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= 3]
        groups = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        own = {s: shares(c) for s, c in groups.items()}
        for source, p in own.items():
            pairs = [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in own.items() if o != source]
            terms = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                rows += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(rows)


@pytest.mark.parametrize("bucket_terms", [100_000, 500])
def test_audit_equals_plain_sums(spark, sf0001, monkeypatch, bucket_terms):
    monkeypatch.setattr(divergence, "BUCKET_TERMS", bucket_terms)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    expected = plain_audit([(r["lang"], r["source"], r["text"]) for r in docs.collect()], 200)
    assert sorted(tuple(r) for r in audit(docs).collect()) == expected


def test_audit_of_odd_documents(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SPAN", 1000)
    monkeypatch.setattr(divergence, "TALLY_TERMS", 2)
    extra = [(20 + n, f"One {word} É日本 one", lang, source, 0) for n, (word, lang, source) in enumerate([("x", "en", "c"), ("é", "en", "a"), ("x", None, "d")] * 3)]
    docs = spark.createDataFrame(ODD_DOCS + extra, odd_docs(spark).schema)
    expected = plain_audit([(r["lang"], r["source"], r["text"]) for r in docs.collect()], 200)
    assert sorted(tuple(r) for r in audit(docs).collect()) == expected
    assert {r[2] for r in expected} == {"pair", "term"}
    assert audit(no_docs(spark)).count() == 0
