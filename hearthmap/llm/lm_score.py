"""Language-model scores: how predictable a text is, by stupid backoff.

The model is a table of how often each word and each pair of neighbours occurs
in the whole corpus, keyed and partitioned by hash. Documents are joined to the
counts of their own words and pairs, and the scores are summed per document.

Word by word, these joins would shuffle many times the size of the texts. So
documents are first packed into chunks: a chunk lists its different words once
and holds its texts as positions in that list. Each n-gram of a chunk travels
to its hash partition once, with its count in the chunk, and only the corpus
count travels back. A pair that fills a third of the corpus thus sends one
entry a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"

#: Factor for each step from a pair that was not seen to its last word.
BACKOFF = 0.4

#: A pair that the corpus holds once is known only from the text being scored, so it counts as unseen.
LEAST_COUNT = 2

#: Words of a chunk at most; a longer text goes on in the next chunk.
CHUNK_WORDS = 1 << 20

#: Corpus words for each hash partition of the counts, which one task holds in memory.
WORDS_PER_PARTITION = 1 << 21

CHUNK = "chunk long, rows binary, doc_ids array<string>, lengths binary, carried int, words binary, tokens binary, n_words long"


def score(docs: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``score``: the mean natural logarithm of the words' backoff scores.

    A pair seen in ``corpus`` (if not given: ``docs``) scores its share among
    the pairs with the same first word; any other word scores 0.4 times its
    share of all words, and an unseen word as if seen once. Texts without a word,
    NULL or empty ones too, have no score and ``n_words`` 0. Every input row
    comes back once, repeated rows and rows without a ``doc_id`` too; other
    columns are neither read nor returned.
    """
    chunks = _chunks(docs)
    told = chunks if corpus is None else _chunks(corpus)
    total = told.agg(F.sum("n_words")).first()[0] or 1
    partitions = -(-total // WORDS_PER_PARTITION)

    sent = told.withColumn("asks", F.lit(corpus is None)).withColumn("tells", F.lit(True))
    if corpus is not None:
        sent = sent.union(chunks.withColumn("asks", F.lit(True)).withColumn("tells", F.lit(False)))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for c in batch.itertuples():
                keys, word_at, pair_at = _ngrams(c)
                n = np.bincount(np.concatenate([word_at[c.carried :], pair_at[pair_at >= 0]]), minlength=len(keys))
                n = (n * c.tells).astype(np.uint32)
                edges = np.searchsorted((keys >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32), np.arange(partitions + 1))
                yield pd.DataFrame(
                    [
                        (p, c.chunk, c.asks, _pack(np.diff(keys[lo:hi], prepend=np.uint64(0))), _pack(n[lo:hi]))
                        for p, (lo, hi) in enumerate(zip(edges[:-1], edges[1:], strict=True))
                        if lo < hi
                    ],
                    columns=["part", "chunk", "asks", "keys", "n"],
                )

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(_unpack(k, np.uint64)) for k in rows["keys"]]
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(which, np.concatenate([_unpack(n, np.uint32) for n in rows["n"]])).astype(np.int64)
        ends = np.cumsum([len(k) for k in keys])
        answers = [
            (chunk, part, _pack(n[which[end - len(k) : end]]))
            for chunk, part, asks, k, end in zip(rows["chunk"], rows["part"], rows["asks"], keys, ends, strict=True)
            if asks
        ]
        return pd.DataFrame(answers, columns=["chunk", "part", "n"])

    def back_off(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        c = next(chunk.itertuples())
        sums = np.zeros(1)
        if len(answers):
            n = np.concatenate([_unpack(a, np.int64) for a in answers.sort_values("part")["n"]])
            _, word_at, pair_at = _ngrams(c)
            together = np.where(pair_at >= 0, n[pair_at], 0)
            seen = together >= LEAST_COUNT
            # every word needs one word count: that of the word before it if the pair was seen, else its own
            words = np.maximum(1, n[np.where(seen, np.roll(word_at, 1), word_at)])
            logs = np.where(seen, np.log(np.maximum(1, together) / words), np.log(words * BACKOFF / total))
            sums = np.concatenate([[0.0], np.cumsum(logs[c.carried :])])
        lengths = _unpack(c.lengths, np.int64)
        ends = np.cumsum(lengths)
        return pd.DataFrame({"row": _unpack(c.rows, np.int64), "doc_id": c.doc_ids, "n_words": lengths, "logs": sums[ends] - sums[ends - lengths]})

    counted = (
        sent.mapInPandas(send, "part int, chunk long, asks boolean, keys binary, n binary")
        .groupBy("part")
        .applyInPandas(add_up, "chunk long, part int, n binary")
    )
    scored = (
        chunks.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInPandas(back_off, "row long, doc_id string, n_words long, logs double")
    )
    return (
        scored.groupBy("row", "doc_id")
        .agg(F.sum("n_words").alias("n_words"), F.sum("logs").alias("logs"))
        .select(
            F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
            "n_words",
            F.when(F.col("n_words") > 0, F.col("logs") / F.col("n_words")).alias("score"),
        )
    )


def _chunks(docs: DataFrame) -> DataFrame:
    """The documents packed into chunks, written to the shared folder and reread.

    ``words`` are the hashes of a chunk's different words, most frequent first,
    and ``tokens`` the texts as positions in them, so most are small. A chunk
    that starts inside a text carries the word before it along, as the first
    half of a pair.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = seen = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("words")
            lengths = pc.fill_null(texts.value_lengths(), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            words = texts.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            ends = np.cumsum(lengths)
            starts = ends - lengths
            for at in range(0, max(1, len(words)), CHUNK_WORDS):
                to = min(at + CHUNK_WORDS, len(words))
                inside = np.clip(ends, at, to) - np.clip(starts, at, to)
                held = (inside > 0) | ((lengths == 0) & (at == 0))
                carried = int(at > 0 and not (starts == at).any())
                different, tokens, n = np.unique(words[at - carried : to], return_inverse=True, return_counts=True)
                by_frequency = np.argsort(-n, kind="stable")
                rank = np.argsort(by_frequency)
                row = {
                    "chunk": chunk,
                    "rows": _pack(seen + np.flatnonzero(held)),
                    "doc_ids": ids.filter(pa.array(held)).to_pylist(),
                    "lengths": _pack(inside[held]),
                    "carried": carried,
                    "words": _pack(different[by_frequency]),
                    "tokens": _pack(rank[tokens].astype(np.uint32)),
                    "n_words": to - at,
                }
                yield pa.RecordBatch.from_pylist([row], schema=arrow_chunk)
                chunk += 1
            seen += len(lengths)

    arrow_chunk = pa.schema(
        [
            ("chunk", pa.int64()),
            ("rows", pa.binary()),
            ("doc_ids", pa.list_(pa.string())),
            ("lengths", pa.binary()),
            ("carried", pa.int32()),
            ("words", pa.binary()),
            ("tokens", pa.binary()),
            ("n_words", pa.int64()),
        ]
    )
    hashes = F.transform(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    folder = run_folder(docs.sparkSession, "language-model")
    packed = docs.select(F.col("doc_id").cast("string").alias("doc_id"), hashes.alias("words")).mapInArrow(pack, CHUNK)
    packed.write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(CHUNK).parquet(folder)


def _ngrams(chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted hashes of a chunk's different words and pairs, and where in them
    each token finds its word and the pair that it ends (-1: it starts a text)."""
    words = _unpack(chunk.words, np.uint64)
    tokens = _unpack(chunk.tokens, np.uint32).astype(np.int64)
    lengths = _unpack(chunk.lengths, np.int64)
    ends = np.cumsum(lengths) + chunk.carried
    paired = np.ones(len(tokens), bool)
    paired[(ends - lengths)[lengths > 0]] = False
    if chunk.carried:
        paired[:2] = False, True
    second = np.flatnonzero(paired)
    pairs, which = np.unique(tokens[second - 1] * len(words) + tokens[second], return_inverse=True)
    first, last = np.divmod(pairs, max(1, len(words)))
    hashes = np.concatenate([words, words[first] * np.uint64(0x9E3779B97F4A7C15) + words[last]])
    order = np.argsort(hashes)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    pair_at = np.full(len(tokens), -1)
    pair_at[second] = place[len(words) + which]
    return hashes[order], place[tokens], pair_at


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, all highest bytes side by side and so on, which compress well where numbers are small."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(width, len(packed) // width).T).view(kind).ravel()
