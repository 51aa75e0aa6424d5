"""The operators of this package applied to a folder of tables.

Each function takes the session and the folder, which holds ``documents``,
``embeddings``, ``labels`` and ``benchmark`` as Parquet, and returns one row
per document (or vector).  Those that take a DataFrame work on such a table
after changes of the caller's own.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billspark.llm import (decontaminate, embeddings, hard_negatives, language, licenses, lines,
                           neighbours, ngram_model, periodic, quality, sentencepieces, sharding, simhash)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, by windows of ten words."""
    found = decontaminate.mark_benchmark_passages(
        _table(spark, data_dir, "documents").select("doc_id", "text"),
        _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each document loses because three or more documents share them."""
    cut = lines.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped",
                      F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by fingerprints of three-word shingles."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, distance=2)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = quality.train(docs.where(~held_out), _table(spark, data_dir, "labels").where(~held_out))
    return quality.classify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    found = embeddings.near_vectors(_table(spark, data_dir, "embeddings"), cosine=0.95)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of documents with nearly equal bytes, equal texts together."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"), shards=8)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32",
                         F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, by a model of nine tenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(10) == 0, F.lit(False))
    found = ngram_model.score(docs, ~held_out)
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them gives back its text.

    ``model_path`` is a SentencePiece model; by default ``piece_bpe_32k.model``
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    coded = sentencepieces.encode(docs, path).select("doc_id", "token_ids", F.md5("text").alias("sum"))
    found = sentencepieces.decode(coded, path)
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                        F.md5("decoded").eqNullSafe(F.col("sum")).alias("lossless"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document: one row per document and licence found."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents"), licenses.notices(spark))
    return found.withColumnRenamed("id", "doc_id")


def repeating_passages(docs: DataFrame) -> DataFrame:
    """Repeating stretches of every document: how many, the longest, and digests of all."""
    found = periodic.find_runs(docs.select("doc_id", "text"))
    run = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("less"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("longest", run).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.less")).alias("start"),
        "longest.length", (-F.col("longest.shorter")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.shorter")).alias("exponent_milli"),
        digest(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")))
        .alias("runs_sha256"),
        digest(F.col("collapsed")).alias("collapsed_sha256"))


def hard_negative_pairs(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth embedding: rows of other labels nearly as close as its positives."""
    return hard_negatives.mine(vectors, F.col("id") % 100 == 0)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty embeddings found nearest to every twentieth one."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0, top=20)
