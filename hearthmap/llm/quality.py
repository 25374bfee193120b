"""Text quality: logistic regression over hashed word n-grams.

Training follows the regularised leader (FTRL-proximal), one document at a
time. The training sample is dealt into shards that learn side by side, and
their weights are averaged.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents learned, about.
TRAINING_DOCS = 12_000
DOCS_PER_SHARD = 3_000

#: Updates per shard, about, in 3 to 30 passes over its documents.
UPDATES = 15_000

#: Hashed features; weights take 1 MB as float32.
FEATURES = 1 << 18

#: Step size and its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.1

TOKEN = re.compile(r"\w+|[^\w\s]+")

#: Characters tokenised at a time, so that a very long text needs little memory.
SPAN = 1 << 20

BIAS = 0


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature indices of a text and their values, a vector of length one plus a bias.

    Tokens are words and runs of marks, as written. Features are the tokens,
    the pairs of neighbours, and one that stands for any token that repeats the
    one before it.
    """
    parts = []
    for at in range(0, len(text or ""), SPAN):
        words = TOKEN.findall(text, at, at + SPAN)
        one = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words), np.uint32, len(words))
        two = (one[:-1] * np.uint32(0x9E3779B1)) ^ (one[1:] * np.uint32(0x85EBCA77))
        two[one[:-1] == one[1:]] = 1
        parts += [one, two]
    if not parts:
        return np.zeros(1, np.int64), np.ones(1)
    hashed = np.concatenate(parts) * np.uint32(0xC2B2AE3D) >> np.uint32(32 - (FEATURES.bit_length() - 1))
    index, n = np.unique(hashed, return_counts=True)
    value = n / np.sqrt(np.square(n, dtype=np.float64).sum())
    return np.append(index[index != BIAS], BIAS).astype(np.int64), np.append(value[index != BIAS], 1.0)


def follow_leader(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights after FTRL-proximal updates over the examples, several times."""
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights(at):
        zi = z[at]
        pull = np.sign(zi) * L1 - zi
        return np.where(np.abs(zi) <= L1, 0.0, pull / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(min(30, max(3, UPDATES // max(1, len(examples))))):
        for at, x, label in examples:
            w = weights(at)
            g = (_sigmoid(w @ x) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    return weights(slice(None))


def train(labelled: DataFrame, training_docs: int = TRAINING_DOCS) -> np.ndarray:
    """Learn weights from the columns ``text`` and ``label`` (1: good, 0: bad).

    Rows without a text or a label are passed over. About ``training_docs``
    documents are learned, chosen by a hash of the text and, if there is one,
    ``doc_id``, so that copies of one text are drawn one by one. Without any
    labelled row all weights are zero, and every text scores 0.5.
    """
    drawn_by = [c for c in ("doc_id", "text") if c in labelled.columns]
    rows = labelled.select(*drawn_by, F.col("label").cast("int").alias("label")).where("text is not null and label in (0, 1)")
    labelled_docs = rows.count()
    share = min(1.0, training_docs / max(1, labelled_docs))
    shards = -(-min(training_docs, labelled_docs) // DOCS_PER_SHARD) or 1
    hashed = F.xxhash64(*drawn_by)
    sample = rows.withColumn("h", hashed).where(F.pmod("h", F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))

    def learn(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["h", "label"])
        w = follow_leader([(*features(t), y) for t, y in zip(shard["text"], shard["label"], strict=True)])
        at = np.union1d(np.flatnonzero(w), [BIAS])
        return pd.DataFrame({"at": at, "w": w[at], "docs": len(shard)})

    shard = F.pmod(F.shiftright("h", 32), F.lit(shards))
    learned = sample.withColumn("shard", shard).groupBy("shard").applyInPandas(learn, "at long, w double, docs long")
    shards = learned.toPandas()
    total = np.zeros(FEATURES)
    if len(shards):
        np.add.at(total, shards["at"].to_numpy(np.int64), shards["w"].to_numpy() * shards["docs"].to_numpy())
        total /= shards.loc[shards["at"] == BIAS, "docs"].sum()
    return total.astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``: the probability that a text is good, from 0 to 1.

    A NULL or empty text is scored by the bias alone. A column named ``score``
    is replaced; every input row comes back once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = shared.value
        for texts in batches:
            yield pd.Series([_sigmoid(float(w[at] @ x)) for at, x in map(features, texts)], dtype="float64")

    return docs.withColumn("score", probability("text"))


def _sigmoid(t: float) -> float:
    return 1 / (1 + np.exp(-min(max(t, -35.0), 35.0)))
