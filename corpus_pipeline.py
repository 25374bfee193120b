"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and works on all that the one
before it kept. ``run`` writes each result as Parquet to the cluster's shared
folder and reads it back, so a lost executor never repeats an earlier stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.llm import decontaminate, language, quality
from hearthmap.llm.mixture import mix_sources
from hearthmap.llm.queries import QUALITY_THRESHOLD, held_out, read_table
from hearthmap.llm.simhash import near_duplicates
from hearthmap.session import run_folder

#: A document stays if its likeliest language is at least this probable.
LANGUAGE_THRESHOLD = 0.5


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays unclear."""
    model = language.train(docs.where(~held_out()))
    judged = language.identify(docs.select(F.struct("*").alias("doc"), "text"), model)
    return judged.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LANGUAGE_THRESHOLD)).select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from ``labels``, scores low."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = quality.train(docs.where(~held_out()).select("doc_id", "text").join(labels, "doc_id"))
    judged = quality.score(docs.select(F.struct("*").alias("doc"), "text"), weights)
    return judged.where(F.col("score") >= QUALITY_THRESHOLD).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row, the first with the smallest id, of each group of near duplicates.

    Ids may repeat or be NULL, so rows are told apart by a key of their own. It is
    written with them, as a second computation could number them differently.
    """
    folder = run_folder(spark, "near-duplicates")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    key = F.struct(F.isnull("doc.doc_id").alias("no_id"), "doc.doc_id", "row").alias("doc_id")
    groups = near_duplicates(rows.select(key, "doc.text"), shingle=3, max_bits=2)
    kept = groups.where("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def no_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return decontaminate.without_leaks(docs, read_table(spark, base_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The training mix: the text blocks of each shard's slots."""
    return mix_sources(docs).texts()


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("decontamination", no_benchmark_items),
    ("mixture", mixed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the training mix."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
