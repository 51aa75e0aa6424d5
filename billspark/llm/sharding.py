"""Shards of nearly equal size, by longest-processing-time scheduling.

Documents with equal texts form a group that stays together.  Groups are
placed from the largest to the smallest, each into the shard that is least
loaded, which a heap yields.  Only the number of groups of each size goes to
the driver: sizes are kept to 16 significant bits, so there are at most 2^15
per power of two however many groups there are, and equal sizes are dealt out
in whole rounds.  The groups of a size are then numbered in parallel and take
the places set aside for them.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billspark.operators.ordering import number_rows
from billspark.sources.storage import cut_lineage

_SIZE_BITS = 16


def schedule(sizes: list[tuple[int, int]], shards: int) -> list[list[int]]:
    """For each (size, number of groups), how many of the groups each shard takes.

    ``sizes`` go from the largest to the smallest.  Of equally loaded shards
    the one with the lowest number is next.
    """
    heap = [(0, shard) for shard in range(shards)]
    plan = []
    for size, left in sizes:
        taken = [0] * shards
        while left:
            if left >= shards and max(heap)[0] - heap[0][0] <= size:
                rounds, left = divmod(left, shards)
                heap = [(load + rounds * size, shard) for load, shard in heap]
                taken = [n + rounds for n in taken]
                continue
            load, shard = heapq.heappop(heap)
            room = heap[0][0] - load if heap else left * size
            n = min(left, max(1, -(-room // size)))
            heapq.heappush(heap, (load + n * size, shard))
            taken[shard] += n
            left -= n
        plan.append(taken)
    return plan


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shards: int = 8) -> DataFrame:
    """``id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    ``size`` is the text's length in UTF-8 bytes plus 1 (1 for null); shards
    from 0 to ``shards - 1`` get nearly the same sum of sizes, as far as groups
    of equal texts allow.  Null texts are one group.  ``slot`` numbers the rows
    of a shard from 0 without gaps in the order of their ids; rows with equal
    ids get different slots.  The checksum of a null text is null.
    """
    spark = docs.sparkSession
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("h1"), F.xxhash64(text.isNull(), text).alias("h2"))
    rows = cut_lineage(rows)
    groups = rows.groupBy("h1", "h2").agg(F.sum("size").alias("bytes"))
    groups = groups.withColumn("low", F.greatest(F.lit(0), F.length(F.bin("bytes")) - _SIZE_BITS))
    groups = cut_lineage(groups.select(
        "h1", "h2", F.expr("shiftleft(shiftright(bytes, low), low)").alias("rounded")))
    sizes = [tuple(r) for r in groups.groupBy("rounded").count().orderBy(F.desc("rounded")).collect()]
    places = []
    for (size, _), taken in zip(sizes, schedule(sizes, shards)):
        ends, total = [], 0
        for n in taken:
            total += n
            ends.append(total)
        places.append((size, ends))
    places = spark.createDataFrame(places, "rounded long, ends array<long>")
    placed = (number_rows(groups, ["h1", "h2"], ["rounded"], "place")
              .join(F.broadcast(places), "rounded")
              .select("h1", "h2", F.size(F.filter("ends", lambda end: end < F.col("place")))
                      .alias("shard")))
    rows = cut_lineage(rows.join(placed, ["h1", "h2"]).drop("h1", "h2"))
    return number_rows(rows, ["id"], ["shard"], "slot").withColumn("slot", F.col("slot") - 1)
