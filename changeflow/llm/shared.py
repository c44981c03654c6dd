"""What the corpus operators have in common: saved steps, checked broadcasts, exact ranks and row keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.sources.tables import shared_dir

BROADCAST_ROWS = 1_000_000


def saved(df: DataFrame) -> DataFrame:
    """Write `df` to the cluster's shared checkpoint folder; later steps read it from there.

    The lineage ends here, so an executor lost later costs no recomputation of what came before.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table of narrow rows for broadcasting if it has at most `rows` of them; otherwise leave it."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def row_key(*columns: str) -> Column:
    """Names a row by its content, so that rows that share an id, or have none, stay apart."""
    return F.xxhash64(*columns)


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """`df` without the columns that a result is going to add under the same names."""
    return df.drop(*[c for c in df.columns if c.lower() in {n.lower() for n in names}])


def set_apart(df: DataFrame, names: Sequence[str]) -> tuple[DataFrame, dict[str, str]]:
    """`df` with those columns renamed that are called like a step's own ones, and the old name of each new one."""
    taken, old = {c.lower() for c in df.columns}, {}
    for column in df.columns:
        new = column
        while column.lower() in names and new.lower() in taken:
            new += "_"
        if new != column:
            old[new] = column
    return df.withColumnsRenamed({o: n for n, o in old.items()}), old


def fraction_of_hash(column: Column) -> Column:
    """A 64-bit hash as a number from 0 up to 1 that rises with it."""
    return (F.shiftright(column, 12) + F.lit(1 << 51)) / F.lit(float(1 << 52))


def ranked(rows: DataFrame, place: str, order: Sequence[str], within: str | None = None) -> DataFrame:
    """Add `rank` (from 0) and `total` for the order (place, *order), within each value of `within` if given.

    `place` lies evenly between 0 and 1, so equal slices of it hold about equally many rows of
    any group, however large: rows are ranked inside their slice, and the counts of the slices
    before it are added. No group is sorted by one task.
    """
    slices = 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ([within] if within else []) + ["slice"]
    rows = rows.withColumn("slice", F.floor(F.col(place) * slices).cast("int"))
    group = Window.partitionBy(within) if within else Window.partitionBy()
    before = group.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n")).select(
        *keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(group).alias("total"))
    in_slice = Window.partitionBy(*keys).orderBy(place, *order)
    return (rows.join(counts, keys)
            .withColumn("rank", F.col("before") + F.row_number().over(in_slice) - 1)
            .drop("slice", "before"))
