"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents learned per language, about.
DOCS_PER_LANGUAGE = 2_000

#: Cells of the log-probability matrix at most (float32: 32 MB). It has up to
#: 65,536 rows; with very many languages it gets fewer rows instead of more cells.
MATRIX_CELLS = 1 << 23
MATRIX_ROWS = 1 << 16

UNDETERMINED = "und"

#: Characters hashed at a time, so that a very long text needs little memory.
SPAN = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray  # one per language
    log_probability: np.ndarray  # n-gram rows x languages


def ngram_rows(text: str, rows: int) -> Iterator[np.ndarray]:
    """Matrix rows of the 1-, 2- and 3-character n-grams of the lower-cased text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    shift = np.uint32(32 - (rows.bit_length() - 1))
    for at in range(0, len(codes), SPAN):
        c = codes[at : at + SPAN + 2] + np.uint32(1)
        one = c * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (c[1:] * np.uint32(0x85EBCA77))) * np.uint32(0xC2B2AE3D)
        three = (two[:-1] ^ (c[2:] * np.uint32(0x27D4EB2F))) * np.uint32(0x165667B1)
        yield np.concatenate([one[:SPAN], two[:SPAN], three[:SPAN]]) >> shift


def train(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``.

    Rows without a text or a language are passed over. From each language about
    ``docs_per_language`` texts are learned, chosen by a hash of the text; the
    prior comes from all rows.
    """
    spark = labelled.sparkSession
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((1, 0), np.float32))
    height = min(MATRIX_ROWS, 1 << ((MATRIX_CELLS // len(languages)).bit_length() - 1))
    shares = spark.createDataFrame(
        [(lang, k, min(1.0, docs_per_language / sizes[lang])) for k, lang in enumerate(languages)],
        "lang string, k int, share double",
    )
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.join(F.broadcast(shares), "lang").where(draw < F.col("share")).select("k", "text").repartition(8)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, text in zip(batch["k"], batch["text"], strict=True):
                total = counts.setdefault(k, np.zeros(height, np.int64))
                for found in ngram_rows(text, height):
                    total += np.bincount(found, minlength=height)
        for k, total in counts.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"k": np.full(len(at), k, np.int32), "row": at, "n": total[at]})

    counted = sample.mapInPandas(count, "k int, row long, n long").groupBy("k", "row").agg(F.sum("n").alias("n"))
    cells = counted.toPandas()
    matrix = np.ones((height, len(languages)))
    matrix[cells["row"].to_numpy(np.int64), cells["k"].to_numpy(np.int64)] += cells["n"].to_numpy(np.float64)
    prior = np.array([sizes[lang] for lang in languages], np.float64)
    return LanguageModel(
        languages, np.log(prior / prior.sum()), np.log(matrix / matrix.sum(axis=0)).astype(np.float32)
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its posterior probability.

    A text that is NULL, empty or without a letter gets ``und`` and score 0; so
    does every text if the model knows no language. Columns of these names are
    replaced; every input row comes back once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for texts in batches:
            found: list[tuple[str, float]] = []
            for text in texts:
                if text is None or not m.languages:
                    found.append((UNDETERMINED, 0.0))
                    continue
                logs = m.log_prior.copy()
                for rows in ngram_rows(text, len(m.log_probability)):
                    logs += m.log_probability.take(rows, axis=0).sum(axis=0, dtype=np.float64)
                k = int(logs.argmax())
                found.append((m.languages[k], float(1 / np.exp(logs - logs[k]).sum())))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return (
        docs.drop("lang_pred", "score")
        .withColumn("_best", best(lettered))
        .select("*", "_best.lang_pred", "_best.score")
        .drop("_best")
    )
