"""Token counts of whole texts, kept in a digest cache.

A text is identified by the SHA-256 digest of its normalised content and a
tokenizer by the digest of its file. Counts are looked up by both digests; only
texts that the cache lacks are encoded, each distinct text once, and their
counts are appended to the cache for the next run.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHE_SCHEMA = "content binary, n_tokens long"

#: Counts of single words a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000

#: A lone space between two other characters.
LONE_SPACE = re.compile(r"(?<=[^ ]) (?=[^ ])")


def sentencepiece_counter(model: bytes) -> Callable[[str], int]:
    """Counts tokens as SentencePiece does, without begin and end tokens.

    If no piece of the vocabulary holds a space mark after another character,
    no merge can cross a lone space, so a text's count is the sum over the
    parts between lone spaces. Corpora repeat words, so counts of parts are
    remembered. With any other vocabulary whole texts are encoded.
    """
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    parts_add_up = _adds_space_mark(processor) and not any(re.search("[^▁]▁", p) for p in pieces)
    known: dict[str, int] = {}

    def count(text: str) -> int:
        if not parts_add_up or "▁" in text:
            return len(processor.encode(text))
        if not text:
            return 0
        parts = LONE_SPACE.split(text) if "  " in text or text[0] == " " or text[-1] == " " else text.split(" ")
        total = 0
        for part in parts:
            n = known.get(part)
            if n is None:
                n = len(processor.encode(part))
                if len(part) < 64:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[part] = n
            total += n
        return total

    return count


def json_counter(model: bytes) -> Callable[[str], int]:
    """Counts tokens as a ``tokenizers`` file does, without special tokens."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole ``text``.

    ``tokenizer`` is a ``.model`` (SentencePiece) or ``.json`` (tokenizers)
    file that the calling process can read; its bytes go to the executors.
    ``cache`` is a shared folder that keeps counts between runs.

    A NULL text counts as empty. Every input row comes back once, repeated rows
    too. Existing columns ``n_bytes`` and ``n_tokens`` are replaced.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        model = file.read()
    make = sentencepiece_counter if tokenizer.endswith(".model") else json_counter
    folder = f"{cache.rstrip('/')}/tokenizer={hashlib.sha256(model).hexdigest()}"
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("long")
    def encoded_length(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = make(shared.value)
        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    def stored() -> DataFrame:
        """One row per content digest; runs side by side may have stored one twice."""
        try:
            rows = spark.read.schema(CACHE_SCHEMA).parquet(folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = spark.createDataFrame([], CACHE_SCHEMA)
        return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    text = F.coalesce(F.col("text"), F.lit(""))
    content = F.unhex(F.sha2(text, 256))
    texts = docs.select(content.alias("content"), text.alias("text"))
    misses = texts.join(stored(), "content", "left_anti").groupBy("content").agg(F.first("text").alias("text"))
    misses.select("content", encoded_length("text").alias("n_tokens")).write.mode("append").parquet(folder)

    key = "_content"
    while key in docs.columns:
        key += "_"
    keyed = docs.drop("n_tokens").withColumns({"n_bytes": F.octet_length(text).cast("long"), key: content})
    return keyed.join(stored().withColumnRenamed("content", key), key, "left").drop(key)


def _adds_space_mark(processor) -> bool:
    """Whether the tokenizer puts a space mark before a text, as a lone space would."""
    return processor.encode("a", out_type=str)[0].startswith("▁")
