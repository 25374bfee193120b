"""The corpus operators applied to whole tables, as functions of ``(spark, base_dir)``.

``base_dir`` holds the Parquet tables ``documents``, ``labels``, ``embeddings``,
``pages`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.llm import divergence, language, licenses, lm_score, quality, url_filter
from hearthmap.llm.decontaminate import find_leaks
from hearthmap.llm.mixture import mix_sources
from hearthmap.llm.nearest import nearest
from hearthmap.llm.simhash import near_duplicates
from hearthmap.llm.token_counts import count_tokens
from hearthmap.llm.vector_graph import linked_vectors
from hearthmap.session import run_folder

TOKEN_LIMIT = 4096

#: Scores from here on count as good text: keeping a poor text costs less than losing a good one.
QUALITY_THRESHOLD = 0.3

#: Host, path and verdict of the rules that pages are judged by.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """A fifth of all documents, from which no classifier learns."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed the context length.

    Counts are kept in a cache folder of this run; to share counts between
    runs, call ``count_tokens`` with a lasting folder.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(read_table(spark, base_dir, "documents"), tokenizer, run_folder(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from those that name one."""
    docs = read_table(spark, base_dir, "documents")
    model = language.train(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score of every document, learned from the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = quality.train(docs.where(~held_out()).join(labels, "doc_id"))
    scored = quality.score(docs.select("doc_id", "text", held_out().alias("held_out")), weights).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    taken = mix_sources(read_table(spark, base_dir, "documents")).taken()
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint of three-word shingles and its group of near duplicates."""
    return near_duplicates(read_table(spark, base_dir, "documents"), shingle=3, max_bits=2)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with the share of each item's shingles."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest of all vectors to every twentieth."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How predictable every document is by the words of all documents."""
    return lm_score.score(read_table(spark, base_dir, "documents"))


def license_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's canonical digest, and the licence that its whole text is, if any."""
    scanned = licenses.scan(read_table(spark, base_dir, "documents"), licenses.known_licenses(spark))
    return scanned.select("doc_id", "digest", "license")


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's links to near duplicates of its label, and its group."""
    return linked_vectors(read_table(spark, base_dir, "embeddings"), min_cosine=0.93)


def source_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far every source's words differ from those of its language and of its other sources."""
    return divergence.audit(read_table(spark, base_dir, "documents"))


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every page's url is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_filter.judge(read_table(spark, base_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")
