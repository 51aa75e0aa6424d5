"""Amendment chains: each invoice's original invoice and its distance to it.

An invoice's link is ``amended_from`` when that names an existing invoice.
Pointer jumping resolves every chain in O(log depth) rounds of one join
each: in round k every unresolved invoice points 2^k links ahead, so a
chain of any length is resolved without walking it link by link, and no
group of rows is collected anywhere.

An invoice is resolved once its pointer reaches a root (an invoice without
a valid link).  Resolved rows leave the working set, so later rounds only
touch the unfinished tails.  While any unresolved invoice can still reach a
root, every round resolves at least one more invoice; when a round resolves
none, the remaining ones sit on or lead into a cycle and get NULL.

Each round is checkpointed reliably to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billspark.operators.common import not_empty
from billspark.sources.storage import cut_lineage


def resolve_amendment_chains(invoices: DataFrame) -> DataFrame:
    """One row per invoice: name, root and depth (NULL for cycles)."""
    nodes = invoices.select("name", "amended_from")
    names = nodes.select(F.col("name").alias("amended_from"))
    linked = nodes.where(not_empty("amended_from")).join(names, "amended_from", "left_semi")
    # Edges of invoices with a valid link; every other invoice is a root.
    edges = linked.select("name", F.col("amended_from").alias("ptr"), F.lit(1).alias("depth"))
    roots = nodes.join(linked.select("name"), "name", "left_anti").select(
        "name", F.col("name").alias("root"), F.lit(0).alias("depth"))

    # Working set: invoices whose pointer is not yet a root.
    root_names = roots.select(F.col("name").alias("ptr"))
    done = edges.join(root_names, "ptr", "left_semi").select(
        "name", F.col("ptr").alias("root"), "depth")
    todo = cut_lineage(edges.join(root_names, "ptr", "left_anti"))
    resolved = [done]
    jump = edges  # pointer table for the current round: name -> 2^k links ahead (or root)
    remaining = todo.count()
    while remaining > 0:
        step = jump.select(F.col("name").alias("ptr"), F.col("ptr").alias("next"),
                           F.col("depth").alias("step"))
        moved = todo.join(step, "ptr", "left").select(
            "name",
            F.coalesce("next", "ptr").alias("ptr"),
            (F.col("depth") + F.coalesce("step", F.lit(0))).alias("depth"))
        moved = cut_lineage(moved)
        finished = moved.join(root_names, "ptr", "left_semi")
        resolved.append(finished.select("name", F.col("ptr").alias("root"), "depth"))
        todo_next = cut_lineage(moved.join(root_names, "ptr", "left_anti"))
        left = todo_next.count()
        # The pointer table doubles too: compose it with itself.
        jump = cut_lineage(
            jump.join(step, "ptr", "left").select(
                "name", F.coalesce("next", "ptr").alias("ptr"),
                (F.col("depth") + F.coalesce("step", F.lit(0))).alias("depth")))
        if left == remaining:
            todo = todo_next
            break
        todo, remaining = todo_next, left

    out = roots
    for part in resolved:
        out = out.unionByName(part)
    cyclic = todo.select("name", F.lit(None).cast("string").alias("root"),
                         F.lit(None).cast("int").alias("depth")) if remaining else None
    if cyclic is not None:
        out = out.unionByName(cyclic)
    return out.select("name", "root", F.col("depth").cast("int").alias("depth"))
