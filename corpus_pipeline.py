"""From raw documents to packed training windows, stage by stage.

Each stage takes the documents that the one before it kept and returns those it keeps, with
the same columns; the last returns pieces of token windows. ``run`` writes every stage's
result and reads it back, so a lost executor or a restart never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purgeflow.llm import jaccard_groups, language_id, packing, quality_rules, repeats
from purgeflow.llm.piece_encoder import tokenizer_path
from purgeflow.session import new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a rule learned from the labels table covers."""
    rules = quality_rules.learn_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.keep_good_documents(docs, rules)


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language from its text, if any document has a label; drop texts without letters."""
    model = language_id.learn(language_id.sample_texts(docs, F.lit(True)))
    return language_id.keep_known_languages(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return jaccard_groups.keep_one_of_each_group(docs, new_run_dir(spark, "near-duplicates"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut 100-byte strings that an earlier document has; drop documents of which nothing is left."""
    cut = repeats.remove_repeats(docs, new_run_dir(spark, "repeats"), whole_characters=True)
    text = F.col(f"{cut.columns[-1]}.kept").cast("string")
    return cut.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")) \
        .filter("n_chars > 0").select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into windows of 4,096 tokens."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=2, slice_bytes=1_000_000)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
