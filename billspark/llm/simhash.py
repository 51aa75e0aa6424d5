"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; a bit is set if it is set in over half
of the hashes of the document's word shingles.  Documents link if their
fingerprints differ in few bits.

Finding the links: a fingerprint is cut into so few segments that, of two
fingerprints within the distance, one segment differs by a single bit at
most.  Each segment is indexed once per bit with that bit masked out, so such
a pair meets under an equal key, and its distance is then checked.  Copies
fall together first: only different fingerprints are indexed, so a group of
identical texts costs one entry however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from billspark.llm.components import connected_components
from billspark.llm.rows import carry, key_runs, look_up, restore, utf8
from billspark.sources.storage import cut_lineage

_BITS = 64
_BLOCK = 1024  # rows compared at once inside a task


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:count].tolist()
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], 42) for i, j in zip(starts, stops)), np.uint64, count)
    ones = np.zeros(_BITS, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """``id``, ``own`` (a hash of the text) and ``fingerprint`` (the 64 bits as a signed long) of every row.

    A null text counts as empty; a text of fewer than ``shingle`` words has one
    shingle, the whole sequence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in utf8(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("own"), pa.array(found.view(np.int64))], ["id", "own", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("own"), F.col(text_col).alias("text"))
    kept = rows.select("id", "own").schema.fields
    return rows.mapInArrow(run, StructType([*kept, StructField("fingerprint", LongType())]))


def segments(distance: int) -> list[tuple[int, int]]:
    """Bit ranges such that two prints within ``distance`` differ by one bit at most in one."""
    count = distance // 2 + 1
    edges = [_BITS * i // count for i in range(count + 1)]
    return list(zip(edges, edges[1:]))


def bucket_links(nodes: np.ndarray, prints: np.ndarray, distance: int,
                 bit: int | None) -> tuple[list[int], list[int]]:
    """Links that connect all rows of an index bucket within ``distance`` of each other.

    The prints agree in a segment but for ``bit``.  Pairs that differ in that
    bit are compared here; pairs that agree in the whole segment meet in the
    buckets of all its bits and are compared in one of them only, for which
    ``bit`` is None.  A row gets one link to each group of earlier rows.
    """
    group = np.arange(len(prints))
    left, right = [], []
    for at in range(0, len(prints), _BLOCK):
        apart = prints[at:at + _BLOCK, None] ^ prints[None, :at + _BLOCK]
        close = np.bitwise_count(apart) <= distance
        if bit is not None:
            close &= (apart >> np.uint64(bit)) & np.uint64(1) == 1
        for i in np.flatnonzero(close.any(1)):
            me = at + int(i)
            earlier = np.flatnonzero(close[i, :me])
            groups, first = np.unique(group[earlier], return_index=True)
            left += [int(nodes[me])] * len(groups)
            right += nodes[earlier[first]].tolist()
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
            if len(groups):
                group[group == group[me]] = groups[0]
    return left, right


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all prints within ``distance`` bits of each other.

    ``prints`` has one row per different fingerprint: ``node`` and ``fingerprint``.
    """
    variants, whole = [], set()
    for low, high in segments(distance):
        whole.add(low)
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            signed = mask - (1 << _BITS) if mask >> (_BITS - 1) else mask
            variants.append(F.struct(F.lit(bit).cast("long").alias("bit"),
                                     F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("rest")))
    keyed = (prints.select("node", "fingerprint", F.explode(F.array(*variants)).alias("key"))
             .select("key.bit", "key.rest", "node", "fingerprint"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in key_runs(batches, 2):
            left, right = [], []
            for group in groups:
                bit = group.column("bit")[0].as_py()
                found = bucket_links(group.column("node").to_numpy(),
                                     group.column("fingerprint").to_numpy().view(np.uint64),
                                     distance, None if bit in whole else bit)
                left += found[0]
                right += found[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    dealt = keyed.repartition("bit", "rest").sortWithinPartitions("bit", "rest")
    return dealt.mapInArrow(run, "a long, b long")


def _grouped(rows: DataFrame, distance: int) -> DataFrame:
    """``fingerprint``, the ``first`` row (``id`` and ``own``) that has it, and that of its near-duplicate group."""
    prints = cut_lineage(rows.where("id is not null").groupBy("fingerprint")
                         .agg(F.min(F.struct("id", "own")).alias("first")))
    links = close_links(prints.select(F.col("fingerprint").alias("node"), "fingerprint"), distance)
    found = connected_components(links).withColumnRenamed("id", "fingerprint")
    linked = cut_lineage(found.join(prints, "fingerprint"))
    least = linked.groupBy("component").agg(F.min("first").alias("value"), F.count(F.lit(1)).alias("n"))
    least = look_up(linked.select("fingerprint", "component"), least, ["component"], linked.count())
    return prints.join(least, "fingerprint", "left").select(
        "fingerprint", F.coalesce("value", "first").alias("first"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, distance: int = 2) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Fingerprints that differ in at most ``distance`` bits link;
    ``component_id`` is the smallest id reachable over links, a row's own
    included.  Rows without an id take part in nothing: their component is
    null.  Texts without words share the fingerprint 0.  Rows that share an id
    but not the text link by their own texts only.
    """
    rows = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    return rows.join(_grouped(rows, distance), "fingerprint", "left").select(
        "id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("first.id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, with the smallest id.

    Of rows that share this id, one text stays, and of repeated rows any one.
    Rows without an id are kept.
    """
    rows = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    # Rows are known by id and text; ``n`` are equal in both.
    known = rows.where("id is not null").groupBy("id", "own", "fingerprint").agg(F.count(F.lit(1)).alias("n"))
    known = cut_lineage(known.join(_grouped(rows, distance), "fingerprint").select(
        "id", "own", "n", (F.struct("id", "own") == F.col("first")).alias("stays")))
    tagged = carry(docs, id_col, text_col).withColumn("own", F.xxhash64("text"))
    single = tagged.join(known.where("n > 1 or not stays"), ["id", "own"], "left_anti")
    repeated = tagged.join(known.where("n > 1 and stays"), ["id", "own"], "left_semi").dropDuplicates(["id", "own"])
    return restore(single.unionByName(repeated), docs, id_col, text_col, {})
