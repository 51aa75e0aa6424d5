"""From raw web documents to training tokens, in stages.

Each stage takes the documents that the one before has kept, and the folder
of tables for what else it needs (labels, benchmark).  Stages return the
columns of ``documents``; the last one returns tokens.  ``run`` writes every
stage's result to the shared folder and reads it back, so a lost executor
never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billspark.llm import decontaminate, lines, quality, sentencepieces, simhash
from billspark.sources.storage import new_run_dir, write_version


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.classify(docs, model).where("predicted = 1").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share; ``n_chars`` follows the text."""
    cut = lines.drop_repeated_lines(docs).select(docs.columns)
    return cut.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id."""
    return simhash.keep_one_of_each(docs, shingle=3, distance=2).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    marked = decontaminate.mark_benchmark_passages(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.where("n_hit = 0").select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, by the SentencePiece model in TOKENIZER_DIR.

    ``lossless`` says whether decoding the ids gives back the text.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = sentencepieces.encode(docs, model).select(
        "doc_id", "lang", "source", "token_ids", F.md5("text").alias("sum"))
    return sentencepieces.decode(coded, model).select(
        "doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
        F.md5("decoded").eqNullSafe(F.col("sum")).alias("lossless"))


STAGES = [
    ("quality", keep_good_text),
    ("shared lines", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_version(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
