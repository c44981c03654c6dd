"""Documents whose word shingles agree: an exact set-similarity join."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.arrays import mix, shingles, text_chunks
from changeflow.llm.components import components
from changeflow.llm.shared import if_small, row_key, saved, set_apart, without
from changeflow.sources.tables import read_table

#: Counters of the shingle sketch and how many of them travel in one row.
SKETCH, SLICE = 1 << 21, 1 << 14
#: Bits of the parity map of a set; more bits tell longer sets apart before they are compared.
PARITY_BITS = 1024


def _sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles in rising order, and where each row's begin."""
    hashes, begin = shingles(data, offsets, size)
    for s, e in zip(begin[:-1], begin[1:]):
        hashes[s:e].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[begin[:-1][begin[:-1] < len(hashes)]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[begin]


def _names(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One 64-bit name for each set; equal sets have equal names."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values))])
    return mix(sums[begin[1:]] - sums[begin[:-1]] + np.diff(begin).astype(np.uint64)).view(np.int64)


def _parities(values: np.ndarray, begin: np.ndarray) -> pa.Array:
    """For each set, which of its hash buckets hold an odd number of shingles, as packed bits.

    Two sets differ in at least as many shingles as these maps differ in bits.
    """
    row = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    bit = (mix(values) % np.uint64(PARITY_BITS)).astype(np.int64)
    packed = np.zeros((len(begin) - 1) * PARITY_BITS // 8, np.uint8)
    np.bitwise_xor.at(packed, (row * PARITY_BITS + bit) >> 3, (1 << (bit & 7)).astype(np.uint8))
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(PARITY_BITS // 8), len(begin) - 1, [None, pa.py_buffer(packed)]).cast(pa.binary())


def _measure(size: int, others: list[str]):
    """Rows with set size, name and parity map; at the end of a partition, its counts of shingles by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, schema = np.zeros(SKETCH, np.int32), None
        for batch in batches:
            schema = batch.schema
            for first, data, offsets in text_chunks(batch.column("text")):
                values, begin = _sets(data, offsets, size)
                counts += np.bincount((values % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH).astype(np.int32)
                n, part = np.diff(begin), batch.slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_pydict({c: part.column(c) for c in others} | {
                    "n_shingles": n, "node": pa.array(_names(values, begin), mask=n == 0), "parity": _parities(values, begin),
                    "slice": pa.nulls(len(n), pa.int32()), "counts": pa.nulls(len(n), pa.binary())})
        if schema is not None:
            k = SKETCH // SLICE
            yield pa.RecordBatch.from_pydict({c: pa.nulls(k, schema.field(c).type) for c in others} | {
                "n_shingles": pa.nulls(k, pa.int64()), "node": pa.nulls(k, pa.int64()), "parity": pa.nulls(k, pa.binary()), "slice": pa.array(range(k), pa.int32()),
                "counts": pa.array([zlib.compress(c, 1) for c in counts.reshape(k, SLICE)], pa.binary())})

    return run


def _frequent(rows: DataFrame) -> np.ndarray:
    """Which counters of the sketch stand out: those hold the shingles of frequent lines and passages.

    The sketch has a fixed size, so it can be sent to every task whatever the size of the corpus.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[k] = total.get(k, 0) + np.frombuffer(zlib.decompress(counts.as_buffer()), np.int32).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(list(total), pa.int32()), "counts": pa.array([v.tobytes() for v in total.values()], pa.binary())})

    load = np.zeros(SKETCH, np.int64)
    for k, counts in rows.where("slice is not null").select("slice", "counts").repartition("slice").mapInArrow(add, "slice int, counts binary").collect():
        load[k * SLICE : (k + 1) * SLICE] += np.frombuffer(counts, np.int64)
    usual = np.median(load)
    return load > usual + 2 * np.sqrt(usual) + 2


def _signatures(values: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """What a set is indexed under, and how many of these are single shingles if all are (else 0).

    A similar set lacks at most `spare` of these shingles. In the order rare before frequent, then by hash, the
    first spare + 1 rare ones therefore hold a shared one. With fewer rare ones the prefix goes on into the
    frequent class, whose shingles are indexed in pairs: groups of k shingles share a pair unless k - 1 are missing. The
    groups depend on the sizes a similar set may have, so both sets form the same ones.
    """
    n = len(values)
    spare = n - -(-percent * n // 100)
    common = frequent[(values % np.uint64(SKETCH)).astype(np.int64)]
    rare = values[~common]
    if len(rare) > spare:
        return rare[: spare + 1], spare + 1
    usual, found = values[common], [rare]
    for level in range((-(-percent * n // 100)).bit_length(), (100 * n // percent).bit_length() + 1):
        group = mix(usual) % np.uint64(max(1, (1 << level - 1) // 16))
        order = np.argsort(group, kind="stable")
        later = np.zeros(len(usual), bool)
        later[order[1:]] = group[order[1:]] == group[order[:-1]]
        enough = np.searchsorted(np.cumsum(later), spare + 1 - len(rare)) + 1
        group, part = group[:enough], usual[:enough]
        order = np.argsort(group, kind="stable")
        group, part = group[order], part[order]
        for step in range(1, len(part)):
            same = group[step:] == group[:-step]
            if not same.any():
                break
            found.append(mix(part[:-step][same] * np.uint64(3) + part[step:][same] + np.uint64(level)))
    return np.concatenate(found), 0


def _index(size: int, percent: int, frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                values, begin = _sets(data, offsets, size)
                names = _names(values, begin)
                _, rows = np.unique(names, return_index=True)
                rows = rows[begin[rows + 1] > begin[rows]]
                found = [_signatures(values[begin[r] : begin[r + 1]], frequent, percent) for r in rows]
                if found:
                    count = [len(s) for s, _ in found]
                    yield pa.RecordBatch.from_pydict({
                        "signature": np.concatenate([s for s, _ in found]).view(np.int64), "node": np.repeat(names[rows], count),
                        "n": np.repeat((begin[rows + 1] - begin[rows]).astype(np.int32), count), "singles": np.repeat(np.array([k for _, k in found], np.int32), count)})

    return run


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches so that no signature is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        signature = batch.column(0).to_numpy()
        if not len(signature):
            continue
        cut = int(np.searchsorted(signature, signature[-1]))
        if cut or held and held[-1].column(0)[-1].as_py() != signature[0]:
            done = pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
            yield from done.to_batches()
        held.append(batch.slice(cut))
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries whose signature several sets have, once for each set, with the number of these sets."""
    for batch in _whole_runs(batches):
        signature, node = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        new = np.ones(len(node), bool)
        new[1:] = (signature[1:] != signature[:-1]) | (node[1:] != node[:-1])
        at = np.flatnonzero(new)
        same = signature[at][1:] == signature[at][:-1]
        keep = np.append(same, False) | np.insert(same, 0, False)
        heads = np.append(np.flatnonzero(np.insert(~same, 0, True)), len(at))
        sizes = np.repeat(np.diff(heads), np.diff(heads)).astype(np.int32)
        yield batch.take(pa.array(at[keep])).append_column("sets", pa.array(sizes[keep]))


def _pairs(percent: int):
    """Pairs of entries of one signature that belong to different components and whose sizes and parity maps allow a link.

    Linked sets differ in a bounded number of shingles. Members of a large group of loose copies differ in
    more, which their maps show, so such a group gives few pairs although all its members share signatures.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_runs(batches):
            signature = batch.column(0).to_numpy()
            part, node, n, singles = (batch.column(c).to_numpy() for c in ("component", "node", "n", "singles"))
            parity = np.frombuffer(b"".join(batch.column("parity").to_pylist()), np.uint64).reshape(len(node), -1)
            ends = np.append(np.flatnonzero(np.diff(signature)) + 1, len(node))
            end = np.repeat(ends, np.diff(ends, prepend=0))
            here = np.arange(len(node))
            for step in range(1, int((end - here).max(initial=0))):
                here = here[here + step < end[here]]
                there = here + step
                fits = (part[here] != part[there]) & (np.minimum(n[here], n[there]) * 100 >= np.maximum(n[here], n[there]) * percent)
                a, b = here[fits], there[fits]
                differ = np.bitwise_count(parity[a] ^ parity[b]).sum(1, dtype=np.int64)
                close = differ * (100 + percent) <= (n[a].astype(np.int64) + n[b]) * (100 - percent)
                a, b = a[close], b[close]
                if len(a):
                    low, high = np.where(node[a] < node[b], a, b), np.where(node[a] < node[b], b, a)
                    yield pa.RecordBatch.from_pydict({"a": node[low], "b": node[high], "n_a": n[low], "n_b": n[high], "singles_a": singles[low], "singles_b": singles[high]})

    return run


def _possible(percent: int) -> Column:
    """Whether the sizes and the number of shared signatures leave room for a link."""
    least = F.ceil(F.lit(percent) * (F.col("n_a") + F.col("n_b")) / (100 + percent) - 1e-9)
    need = F.least(*[F.col(f"singles_{s}") - F.col(f"n_{s}") + least for s in "ab"])
    sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return sizes & (F.least("singles_a", "singles_b").eqNullSafe(0) | (F.col("shared") >= need))


def _linked(documents: DataFrame, classes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    pairs = saved(pairs.select("a", "b"))
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    chosen = saved(classes.join(nodes, "node").select("row", "node"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text")):
                values, begin = _sets(data, offsets, size)
                yield pa.RecordBatch.from_pydict({"node": batch.column("node").slice(first, len(begin) - 1), "shingles": pa.array(
                    [values[s:e].tobytes() for s, e in zip(begin[:-1], begin[1:])], pa.binary())})

    texts = documents.select("text", row_key("doc_id", "text").alias("row")).join(if_small(chosen), "row").select("node", "text")
    found = texts.mapInArrow(sets, "node long, shingles binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    sides = pairs.join(found.toDF("a", "x"), "a").join(found.toDF("b", "y"), "b")
    return saved(sides.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))


def near_documents(documents: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Replace `text` by `n_shingles`, `component_id`, the least doc_id reachable by links, and `component`, its own name.

    Two documents link when 100 times the shingles they share reach `percent` times those that either has.
    Words are separated by white space, A-Z count as lower case; a text with fewer than `size` words is one
    shingle. A text that is null or has no words links with nothing, and a null doc_id names no component unless all are null.

    Equal shingle sets are one node from the start. Others are indexed under prefixes of
    their shingles (see `_signatures`), so every link shares an index entry. Entries are first compared
    with the one partner that shares most of them; what then still lies in different components is compared pair by pair where the parity maps and the number of
    shared entries allow a link. Rows keep their other columns, but those with the names of the results are replaced.
    """
    kept, own_names = set_apart(without(documents, ["n_shingles", "component_id", "component"]), ["node", "parity", "slice", "counts", "row"])
    keyed = kept.withColumn("row", row_key("doc_id", "text"))
    others = [c for c in keyed.columns if c != "text"]
    schema = ", ".join(f"`{c}` {keyed.schema[c].dataType.simpleString()}" for c in others)
    measured = saved(keyed.mapInArrow(_measure(size, others), f"{schema}, n_shingles long, node long, parity binary, slice int, counts binary"))
    rows = measured.where("slice is null").drop("parity", "slice", "counts")
    classes = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least_id"), F.min("row").alias("row"))

    entries = documents.select("text").mapInArrow(_index(size, percent, _frequent(measured)), "signature long, node long, n int, singles int")
    entries = saved(entries.repartition("signature").sortWithinPartitions("signature", "node").mapInArrow(_shared, "signature long, node long, n int, singles int, sets int"))
    # The original of a group of copies shares most with the others, so it is the partner that links them.
    central = entries.groupBy("node").agg(F.sum("sets").alias("weight"))
    hubs = entries.select("signature", "node").join(central, "node").groupBy("signature").agg(F.max(F.struct("weight", "node"))["node"].alias("b"))
    star = entries.join(hubs, "signature").where("node <> b")
    likely = star.groupBy(F.col("node").alias("a"), "b", "singles").agg(F.count("*").alias("shared")).where("3 * shared >= singles")
    best = likely.groupBy("a").agg(F.max_by("b", "shared").alias("b"))
    links = _linked(documents, classes, best, size, percent)

    parts = components(links)
    placed = entries.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("signature")
    parities = measured.where("node is not null").select("node", "parity").dropDuplicates(["node"])
    across = placed.join(mixed, "signature").join(parities, "node").select("signature", "node", "n", "singles", "component", "parity")
    pairs = across.repartition("signature").sortWithinPartitions("signature").mapInArrow(
        _pairs(percent), "a long, b long, n_a int, n_b int, singles_a int, singles_b int")
    pairs = pairs.groupBy(*pairs.columns).agg(F.count("*").alias("shared")).where(_possible(percent))
    links = links.unionByName(_linked(documents, classes, pairs, size, percent))

    graph = classes.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = graph.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = graph.join(first, "component").select("node", "component_id", "component")
    return rows.join(known, "node", "left").withColumn("component_id", F.coalesce("component_id", "doc_id")).select(
        *[c for c in others if c != "row"], "n_shingles", "component_id", "component").withColumnsRenamed(own_names)


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """`documents` with one row of each group of near duplicates, that of the least doc_id; rows without words all stay."""
    key = row_key("doc_id", "text").alias("key")
    marked = saved(near_documents(documents.select("doc_id", "text", key)).select("doc_id", "key", "component"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    chosen = marked.where("component is not null").groupBy("component").agg(F.min(order)["key"].alias("key")).select("key")
    times = marked.where("component is not null").join(chosen, "key").groupBy("key").agg(F.count("*").alias("times"))
    silent = marked.where("component is null").select("key", F.lit(1).cast("long").alias("times")).distinct()
    keys = saved(times.unionByName(silent))
    kept = documents.select(F.struct(*documents.columns).alias("whole"), key).join(if_small(keys), "key")
    return kept.where("times = 1").unionByName(kept.where("times > 1").dropDuplicates(["key"])).select("whole.*")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_documents(read_table(spark, tables, "documents").select("doc_id", "text")).drop("component")
