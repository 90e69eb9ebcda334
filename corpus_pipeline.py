"""Preparation of a text corpus for training: filter, deduplicate and pack the documents.

Each stage takes (spark, docs, root) and returns the rows that it keeps. Its result is written
as Parquet and read again, so a stage starts from files and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm import neardup, packing, quality, repeats, toxicity
from brasa.llm.bpe import tokenizer_source
from brasa.llm.store import stored


def beside_text(docs: DataFrame) -> DataFrame:
    """The text, and all other columns in one, so that their names can't clash with added ones."""
    return docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("other"))


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*(F.col("text") if c == "text" else F.col("other").getField(c).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score stays under the threshold; learned from the labelled rows of ``documents``."""
    labelled = spark.read.parquet(f"{root}/documents.parquet")
    model = toxicity.fit_toxicity(labelled, spark.read.parquet(f"{root}/labels.parquet"))
    return restored(toxicity.score_toxicity(beside_text(docs), model).where(F.col("score") < toxicity.TOXIC_SCORE), docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the text statistics and the quality classifier."""
    labelled = spark.read.parquet(f"{root}/documents.parquet")
    model = quality.fit_quality(labelled, spark.read.parquet(f"{root}/labels.parquet"))
    return restored(quality.judge_quality(beside_text(docs), model).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return neardup.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that repeat; those left without words go, ``n_chars`` follows the text."""
    cut = repeats.cut_repeats(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of each piece of the documents in the training sequences."""
    return packing.pack_texts(docs, tokenizer_source("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
