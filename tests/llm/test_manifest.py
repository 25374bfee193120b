"""Merkle manifests against a plain construction of the same trees."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hearthmap.llm import manifest
from tests.llm.rows import ODD_DOCS, no_docs, odd_docs


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and each leaf's proof."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, place in zip(proofs, at, strict=True):
            first = place - place % 3
            proof.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 3])))
        nodes = [digest(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
        at = [place // 3 for place in at]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof) of rows (source, doc_id, leaf)."""
    def order(value):
        return (value is not None, value.encode() if isinstance(value, str) else value or 0)

    sources = sorted({r[0] for r in rows}, key=order)
    members = [sorted((r for r in rows if r[0] == s), key=lambda r: (order(r[1]), r[2])) for s in sources]
    trees = [plain_tree([r[2] for r in m]) for m in members]
    root, above = plain_tree([top for top, _ in trees])
    return [
        (row[1], row[2], top, root, below + beside)
        for m, (top, proofs), beside in zip(members, trees, above, strict=True)
        for row, below in zip(m, proofs, strict=True)
    ]


def found(spark, rows, folder) -> list[tuple]:
    manifest.write_manifest(rows, folder)
    return [(r["row"]["doc_id"], r["row"]["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in manifest.proofs(spark, folder).collect()]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 2, "é": 3, "z": 4, "": 81, "b": 82, "hot": 1000}, {str(n): 1 for n in range(90)}])
def test_proofs_equal_plain_trees(spark, tmp_path, sizes):
    rows = [(source, n * 7 % 1009, digest(str(source), str(n))) for source, size in sizes.items() for n in range(size)]
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string").withColumn("tree", F.lit("a column of its own"))
    assert sorted(found(spark, table, f"{tmp_path}/m")) == sorted(plain_manifest(rows))


def test_proofs_of_odd_documents(spark, tmp_path):
    docs = odd_docs(spark).withColumn("leaf", manifest.leaf("doc_id", "source", "lang", "n_chars", "text"))
    rows = [(source, n, plain_leaf(n, source, lang, size, text)) for n, text, lang, source, size in ODD_DOCS]
    assert sorted(found(spark, docs, f"{tmp_path}/m"), key=str) == sorted(plain_manifest(rows), key=str)
    assert found(spark, no_docs(spark).withColumn("leaf", F.lit("")), f"{tmp_path}/none") == []


def test_a_changed_row_is_noticed(spark, tmp_path):
    rows = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.col("id").cast("string").alias("text"))
    manifest.write_manifest(rows.withColumn("leaf", manifest.leaf("doc_id", "text")), f"{tmp_path}/m")
    received = rows.withColumn("text", F.when(F.col("doc_id") == 123, "other").otherwise(F.col("text")))
    proven = manifest.proofs(spark, f"{tmp_path}/m").select("row.doc_id", "root", "proof").join(received, "doc_id")
    wrong = proven.where(manifest.folded(manifest.leaf("doc_id", "text"), F.col("proof")) != F.col("root"))
    assert [r["doc_id"] for r in wrong.collect()] == [123]
    digests = {r[0] for r in proven.select(manifest.proof_digest(F.col("proof"))).where("doc_id < 3").collect()}
    assert len(digests) == 3
