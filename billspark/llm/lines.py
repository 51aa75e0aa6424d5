"""Removal of lines that many documents share.

Lines are compared by a key: white space stripped at both ends, A-Z in lower
case.  Long enough keys are hashed to 128 bits and counted over documents;
of a key found in enough documents, only the document with the largest id
keeps its lines.  The texts themselves are shuffled once, to meet the
positions of the lines they lose.

A row is known by its id and a hash of its text, so rows that share an id lose
their own lines only.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billspark.llm.rows import add_columns, carry, look_up, restore
from billspark.sources.storage import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The form in which lines are compared."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), UPPER, LOWER)


def _keep_others(batch: pa.RecordBatch) -> list[pa.Array]:
    texts, lines, dropped = [], [], []
    for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
        parts = (text or "").split("\n")
        lines.append(len(parts))
        dropped.append(len(gone or ()))
        if gone:
            gone = set(gone)
            text = "\n".join(part for i, part in enumerate(parts) if i not in gone)
        texts.append(text)
    return [pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())]


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` or more documents share.

    Lines whose key has fewer than ``min_chars`` characters always stay, and
    so do all copies in the document with the largest id.  The text column
    holds the remaining lines; ``n_lines`` and ``n_dropped`` are appended.  A
    null or empty text is one empty line and stays as it is.  Each row counts
    as one document, also if its id is repeated; a row without an id keeps its
    lines, though they count.
    """
    rows = carry(docs, id_col, text_col)
    rows = rows.withColumn("own", F.xxhash64("text"))
    lines = rows.select("id", "own", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    keys = (lines.select("id", "own", "at", line_key(F.col("line")).alias("key"))
            .where(F.char_length("key") >= min_chars)
            .select("id", "own", "at", F.xxhash64("key").alias("h1"),
                    F.xxhash64(F.lit(1), "key").alias("h2")))
    once = (rows.select("id", F.array_distinct(F.transform(
                F.filter(F.transform(F.split("text", "\n", -1), line_key),
                         lambda key: F.char_length(key) >= min_chars),
                lambda key: F.struct(F.xxhash64(key).alias("h1"),
                                     F.xxhash64(F.lit(1), key).alias("h2")))).alias("keys"))
            .select("id", F.inline("keys")))
    shared = cut_lineage(once.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("value"))
                         .where(F.col("n") >= min_docs))
    total = shared.agg(F.sum("n")).first()[0] or 0
    gone = (look_up(keys, shared, ["h1", "h2"], total).where("id <> value")
            .groupBy("id", "own").agg(F.collect_set("at").alias("gone")))
    cut = add_columns(rows.join(gone, ["id", "own"], "left"),
                      "kept string, n_lines long, n_dropped long", _keep_others)
    return restore(cut.drop("text").withColumnRenamed("kept", "text"), docs, id_col, text_col,
                   {"n_lines": "n_lines", "n_dropped": "n_dropped"})
