"""Near duplicates among embedding vectors, found as neighbours in sorted random projections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.components import components
from changeflow.llm.shared import saved, set_apart, without
from changeflow.sources.tables import read_table


#: Vectors of one component that are compared with each other at once.
BLOCK = 1024


def _units(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of `width` components at length 1, in double precision."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _projected(vectors: DataFrame, passes: int, seed: int) -> DataFrame:
    """A row for each vector and pass with the vector's 63 sign bits under that pass's random directions."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            for width in np.unique(size):
                part = batch.filter(pa.array(size == width))
                x = _units(part.column("vector"), width)
                packed = pa.array([v.tobytes() for v in x], pa.binary())
                for p in range(passes):
                    directions = np.random.default_rng([seed, p, int(width)]).standard_normal((width, 63))
                    key = ((x @ directions > 0) @ (1 << np.arange(62, -1, -1, dtype=np.int64))).astype(np.int64)
                    yield pa.RecordBatch.from_pydict({"pass": np.full(len(part), p, np.int32), "size": part.column("size"), "key": key,
                                                      "id": part.column("id"), "unit": packed})

    return vectors.mapInArrow(project, "pass int, size int, key long, id long, unit binary")


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`root`, which gives each place the least place of its group, once the groups of `a` and `b` are joined."""
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        for side in (root[a], root[b]):
            np.minimum.at(root, side, least)
        while (root[root] != root).any():
            root = root[root]
    return root


_ROW = {"pass": pa.int32(), "size": pa.int32(), "key": pa.int64(), "id": pa.int64(), "unit": pa.binary()}
_LINK_OR_ROW = pa.schema({"a": pa.int64(), "b": pa.int64()} | _ROW)


def _with_all_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Links and rows in one table; the columns of the other kind are null."""
    return pa.RecordBatch.from_arrays(
        [batch.column(f.name).cast(f.type) if f.name in batch.schema.names else pa.nulls(len(batch), f.type) for f in _LINK_OR_ROW], schema=_LINK_OR_ROW)


def _near_pairs(least: float, window: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each row with the next ones of its pass; go on beyond `window` while links turn up.

        Only links between rows that no shorter step has joined are reported, so a group of near copies gives few rows for each of them.
        The first and last `window` rows of the partition follow as they are: their neighbours may lie beyond its borders.
        """
        tail, rows = None, 0
        for batch in batches:
            if rows < window:
                yield _with_all_columns(batch.slice(0, window - rows))
            rows += len(batch)
            for start in range(0, len(batch), 4096):
                part = batch.slice(start, 4096)
                table = pa.Table.from_batches([part] if tail is None else [tail, part]).combine_chunks()
                old = 0 if tail is None else len(tail)
                group = table["pass"].to_numpy().astype(np.int64) << 32 | table["size"].to_numpy()
                ids, units = table["id"].to_numpy(), table["unit"].to_pylist()
                reach = window
                for same in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(group)) + 1):
                    x = np.stack([np.frombuffer(units[i], np.float64) for i in same])
                    step, root = 0, np.arange(len(same))
                    while step < len(same) - 1:
                        found = False
                        for step in range(step + 1, min(step + window, len(same) - 1) + 1):
                            near = np.flatnonzero(np.einsum("ij,ij->i", x[:-step], x[step:]) >= least)
                            found = found or bool((same[near + step] >= old).any())
                            near = near[root[near] != root[near + step]]
                            root = _joined(root, near, near + step)
                            near = near[same[near + step] >= old]
                            if len(near):
                                a, b = ids[same[near]], ids[same[near + step]]
                                yield _with_all_columns(pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)}))
                        reach = max(reach, step)
                        if not found:
                            break
                tail = table.slice(max(0, len(table) - reach)).to_batches()[0]
        last = min(window, rows - window)
        if last > 0:
            yield _with_all_columns(tail.slice(len(tail) - last))

    return compare


def _passes(vectors: int) -> int:
    """How many passes leave less than one in ten thousand of the pairs at cosine 0.95 unseen, and no fewer than 24.

    Such a pair was seen in a third of the passes over fifty thousand vectors and in a tenth of those over a billion. In between the
    share falls evenly with the logarithm of the number of vectors.
    """
    seen = (max(vectors, 50_000) / 50_000) ** (math.log(0.3) / math.log(20_000)) / 3
    return max(24, math.ceil(math.log(1e-4) / math.log(1 - seen)))


def _linked_others(classes: DataFrame, parts: DataFrame, least: float, block: int) -> DataFrame:
    """For each class in a component, how many other vectors of the component it links with, as (class, others).

    A component is dealt into blocks by hash, and each two blocks are compared by one call, which gives one
    number for each vector; small components share a call.
    """
    def count(cell: pa.Table) -> pa.Table:
        x = _units(cell["vector"].combine_chunks(), cell["size"][0].as_py())
        component, part, copies = (cell[c].to_numpy() for c in ("component", "part", "copies"))
        near = (x @ x.T >= least) & (component[:, None] == component)
        near &= (part[:, None] != part) == (cell["low"][0] != cell["high"][0])
        np.fill_diagonal(near, False)
        return pa.table({"class": cell["class"], "others": near @ copies})

    shared = parts.count() // block + 1
    members = parts.groupBy("component").agg(F.ceil(F.count("*") / block).alias("blocks"))
    rows = parts.join(members, "component").join(classes.select("class", "vector", "copies"), "class")
    rows = rows.withColumn("part", F.pmod("class", "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = rows.select("class", "component", "vector", "copies", "part", F.size("vector").alias("size"), F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                        F.when(F.col("blocks") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(shared))).alias("cell"))
    return cells.groupBy("cell", "low", "high", "size").applyInArrow(count, "class long, others long").groupBy("class").agg(F.sum("others").alias("others"))


def near_vectors(vectors: DataFrame, least: float = 0.95, passes: int | None = None, window: int = 64, seed: int = 5, block: int = BLOCK) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to rows of `vec_id` and `embedding`.

    Each pass orders all vectors by 63 random sign bits and compares every vector with the next
    `window` ones, further while links turn up there; pairs with a cosine of at least `least`, computed in double precision, are links.
    More passes find more of the pairs close to the limit; by default their number rises with the number of vectors. The rows on both sides
    of each border between partitions are compared in a second step, so the result does not depend on where the borders lie. The passes
    join vectors into components; all links inside a component are then counted, `block` vectors against as many at a time, without
    a row for each link.

    Equal vectors are compared once and counted in full. Vectors that are null, empty, zero or
    hold a null or non-finite component link with nothing, nor do those of different lengths. A null id takes part as a copy without a name.
    Columns with the names of the results are replaced.
    """
    usable = F.coalesce((F.size("embedding") > 0) & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                        & F.exists("embedding", lambda v: v != 0), F.lit(False))
    kept, own_names = set_apart(without(vectors, ["n_links", "component_id", "kept"]), ["class", "usable"])
    named = kept.withColumn("usable", usable).withColumn("class", F.when(F.col("usable"), F.xxhash64("embedding")))
    classes = saved(named.where("usable").groupBy("class").agg(F.first("embedding").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("least_id")))
    rows = _projected(classes.select(F.col("class").alias("id"), F.size("vector").alias("size"), "vector"), passes or _passes(classes.count()), seed)
    compare, found = _near_pairs(least, window), "a long, b long, pass int, size int, key long, id long, unit binary"
    order = ["pass", "size", "key", "id"]
    inside = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, found))
    # In order, the rows beside borders hold every two rows that are less than a window apart with a border between them.
    beside = inside.where("id is not null").select(*_ROW).repartition("pass").sortWithinPartitions(*order)
    links = saved(inside.unionByName(beside.mapInArrow(compare, found)).where("a is not null").select("a", "b").distinct())

    parts = components(links).withColumnRenamed("node", "class")
    linked = _linked_others(classes, parts, least, block)
    graph = classes.drop("vector").join(parts, "class", "left").withColumn("component", F.coalesce("component", "class"))
    first = graph.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = saved(graph.join(first, "component").join(linked, "class", "left").select(
        "class", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (named.join(known, "class", "left").withColumn("n_links", F.coalesce("n_links", F.lit(0)))
            .withColumn("component_id", F.coalesce("component_id", "vec_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
            .select(*kept.columns, "n_links", "component_id", "kept").withColumnsRenamed(own_names))


def near_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near duplicates among all embeddings, whatever their labels."""
    return near_vectors(read_table(spark, tables, "embeddings").select("vec_id", "embedding")).drop("embedding")
