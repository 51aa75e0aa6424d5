"""Building blocks shared by the operators.

* ``distinct_lines`` -- child rows are sometimes sent twice; a repeated
  ``(parent, idx)`` is a whole-row copy, so a ``distinct`` over any
  projection that keeps ``parent`` and ``idx`` leaves one row per key.  It
  runs as a hash aggregate keyed by the projected columns (a keyed
  ``dropDuplicates`` would need a sort-based ``first()`` per column).
* ``by_invoice`` -- lines dealt by invoice to enough tasks, so that joining and
  de-duplicating them takes no more memory per task in a larger table.  Left to
  the planner, partitions are put together by their compressed size, which says
  little about rows that are much alike.
* ``with_invoices`` -- lines dealt that way and joined to their invoices.  Invoice
  names compress so well that the planner would send even very many of them to
  every task, where they take their full size; so both sides are sorted instead.
* ``small`` -- broadcast a lookup side only after checking its row count;
  above the bound the join is left to the planner (sort-merge, or a runtime
  broadcast chosen by adaptive execution from measured sizes).
* ``is_empty`` / ``not_empty`` -- "empty" means NULL or ``''`` throughout.

Keys the tables guarantee unique (invoice, customer, doctor and item names)
are joined without de-duplication; rows the tables say are copies when a key
repeats (lines, payments, events, extract rows) are de-duplicated with
``distinct``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound, in rows, for a lookup table that is broadcast explicitly.
BROADCAST_MAX_ROWS = 500_000
# Lines that one task joins and de-duplicates.
TASK_LINES = 200_000


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per child key; repeated keys are identical copies."""
    return lines.distinct()


def tasks_for(rows: DataFrame) -> int:
    """How many tasks take about ``TASK_LINES`` of ``rows`` each; 0 if there are fewer than that."""
    tasks = rows.count() // TASK_LINES
    return tasks and max(tasks, rows.sparkSession.sparkContext.defaultParallelism)


def by_invoice(lines: DataFrame) -> DataFrame:
    """``lines`` dealt by ``parent``, about ``TASK_LINES`` to a task; fewer than that are left as they are."""
    tasks = tasks_for(lines)
    return lines.repartition(tasks, "parent") if tasks else lines


def with_invoices(lines: DataFrame, invoices: DataFrame, tasks: int | None = None) -> DataFrame:
    """``lines`` joined to ``invoices`` on ``parent``, in ``tasks`` tasks (default: as many as the lines need)."""
    if tasks is None:
        tasks = tasks_for(lines)
    if tasks:
        lines, invoices = lines.repartition(tasks, "parent"), invoices.hint("merge")
    return lines.join(invoices, "parent")


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast for ``df`` if it holds at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def is_empty(col) -> Column:
    """NULL or the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(""))


def not_empty(col) -> Column:
    """Neither NULL nor the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(""))


def mark_repeated(rows: DataFrame, column: str, out: str) -> DataFrame:
    """``rows`` with ``out``: whether another row has the same value in ``column``.

    Empty values never count as repeated, and their rows, which may be many,
    are not shuffled on them.
    """
    filled = rows.where(not_empty(column))
    repeated = filled.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        column, F.lit(True).alias(out))
    marked = filled.join(repeated, column, "left").withColumn(out, F.coalesce(out, F.lit(False)))
    return marked.unionByName(rows.where(is_empty(column)).withColumn(out, F.lit(False)))


def month_start(col) -> Column:
    """First day of the month of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def money_sum(col, dtype: str = "decimal(38,2)") -> Column:
    """Sum of a money column, NULLs skipped, NULL when all are NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(dtype)
