"""What differs between two versions of a table, value by value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(column: str) -> Column:
    return F.col(f"`{column}`").cast("string")


def table_changes(old: DataFrame, new: DataFrame, key: str = "name") -> DataFrame:
    """Rows added and removed, and each changed value, between two versions of a table.

    Columns ``name`` (the key), ``change`` (``added``, ``removed`` or
    ``changed``), ``column``, ``old_value`` and ``new_value`` as text.  NULL
    differs from ``''``.  Both versions have the same columns, and no key twice.

    Most rows of a table stay as they are.  Rows are told apart by a hash
    first, so only those that differ are shuffled whole.
    """
    columns = [c for c in old.columns if c != key]
    # A leading character keeps NULL apart from '' and from its neighbours' text.
    row_hash = F.xxhash64(*[F.coalesce(F.concat(F.lit("="), _text(c)), F.lit("")) for c in columns])
    before = old.select(F.col(key).alias("name"), row_hash.alias("before"), F.lit(True).alias("was"))
    after = new.select(F.col(key).alias("name"), row_hash.alias("after"), F.lit(True).alias("is"))
    both = before.join(after, "name", "full").where("was is null or is is null or before <> after")
    none = F.lit(None).cast("string")
    moved = both.where("was is null or is is null").select(
        "name", F.when(F.col("was").isNull(), "added").otherwise("removed").alias("change"),
        none.alias("column"), none.alias("old_value"), none.alias("new_value"))
    kept = both.where("was and is").select("name")
    values = lambda rows, out: rows.select(F.col(key).alias("name"), F.array(*map(_text, columns)).alias(out)).join(
        kept, "name", "left_semi")
    names = F.array(*map(F.lit, columns))
    pairs = F.zip_with("old", "new", lambda a, b: F.struct(a.alias("old"), b.alias("new")))
    found = values(old, "old").join(values(new, "new"), "name").select(
        "name", F.posexplode(pairs).alias("nth", "v")).where("not v.old <=> v.new")
    return moved.unionByName(found.select(
        "name", F.lit("changed").alias("change"), F.get(names, F.col("nth")).alias("column"),
        F.col("v.old").alias("old_value"), F.col("v.new").alias("new_value")))


def changes_of_tables(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """``table_changes`` of every table of two backups, with the table's name in front."""
    return reduce(DataFrame.unionByName, [
        table_changes(old[table], new[table]).select(F.lit(table).alias("table"), "*") for table in old])
