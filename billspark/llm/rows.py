"""Carrying a table's other columns through an operator, and Arrow batches of texts.

Operators work on an id and a text.  ``carry`` packs every other column into
one struct, so that no name of the input can clash with a name an operator
uses on the way; ``restore`` puts the columns back in their order and appends
the operator's own.  Where the input already has a column of such a name, the
operator's column takes its place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FREQUENT = 10_000  # a key with more than this part of all rows is frequent
_SPREAD = 1_000  # tasks that the rows of a frequent key may go to


def carry(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows as ``id``, ``text`` and ``rest`` (all other columns)."""
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    rest = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(0)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       rest.alias("rest"))


def restore(rows: DataFrame, like: DataFrame, id_col: str, text_col: str,
            added: dict[str, Column | str]) -> DataFrame:
    """Undo ``carry`` and append the columns of ``added``."""
    taken = {name.lower() for name in added}
    back = {id_col: F.col("id"), text_col: F.col("text")}
    kept = [back.get(c, F.col(f"rest.`{c}`")).alias(c) for c in like.columns
            if c.lower() not in taken]
    new = [(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in added.items()]
    return rows.select(*kept, *new)


def look_up(rows: DataFrame, values: DataFrame, keys: list[str], total: int) -> DataFrame:
    """``rows`` with the ``value`` of their keys, null for keys without one.

    ``values`` has one row per key: the keys, a ``value`` that is not null, and
    ``n``, the rows that have the key, which add up to about ``total``.  A key
    may hold a large part of all rows.  The most frequent keys are few by their
    very frequency, so they are broadcast, and their rows are spread over many
    tasks.
    """
    frequent = F.col("n") * FREQUENT > total
    known = F.broadcast(values.where(frequent).select(*keys, F.col("value").alias("known")))
    # Always 0, but not a constant, which Spark would take out of the join's keys.
    others = values.where(~frequent).select(*keys, frequent.cast("long").alias("part"), "value")
    part = F.when(F.col("known").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*rows.columns), F.lit(_SPREAD)) + 1)
    spread = rows.join(known, keys, "left").withColumn("part", part)
    return spread.join(others, [*keys, "part"], "left").select(
        *rows.columns, F.coalesce("known", "value").alias("value"))


def add_columns(rows: DataFrame, schema: str,
                compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Append the columns of ``schema``, computed batch by batch inside the tasks."""
    new = StructType.fromDDL(schema)
    out = StructType(rows.schema.fields + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns + compute(batch)
            yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return rows.mapInArrow(run, out)


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """The texts of a batch as UTF-8 bytes."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def pieces(sizes: list[int], limit: int) -> Iterator[slice]:
    """Cut a list into runs whose sizes add up to about ``limit``, one item at least."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def key_runs(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[list[pa.Table]]:
    """Rows sorted by their first ``n_keys`` integer columns, parted where a key changes.

    Yields, batch by batch, the groups of two or more rows that are complete.
    """
    held = None
    for batch in chain(batches, [None]):
        if batch is not None:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
        if held is None:
            return
        keys = [held.column(i).to_numpy() for i in range(n_keys)]
        cuts = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) + 1
        edges = [0, *cuts.tolist(), *([held.num_rows] if batch is None else [])]
        whole = held.slice(0, edges[-1]).combine_chunks()
        yield [whole.slice(i, j - i) for i, j in zip(edges, edges[1:]) if j - i > 1]
        held = held.slice(edges[-1])
