"""Training sequences of fixed length, filled with whole documents as tightly as possible."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.arrays import text_chunks
from changeflow.llm.shared import fraction_of_hash, ranked, saved, set_apart
from changeflow.llm.tokens import word_encoder
from changeflow.sources.tables import read_table


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end: int = 0, with_ids: bool = False) -> DataFrame:
    """Each document's ids and the id `end`, cut into pieces of `capacity`; the last piece may be shorter.

    Returns the columns but `text`, and `piece`, `start`, `length`, `ids_crc32` and, if asked for, `ids`.
    `tokenizer` is the path of a vocabulary file on the machine that starts the job. A null text counts as empty
    and gives one piece with the end id alone.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    others = [c for c in documents.columns if c not in ("text", "piece", "start", "length", "ids_crc32", "ids")]
    schema = ", ".join([f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in others] + ["piece int, start long, length long, ids_crc32 long"] + ["ids array<int>"] * with_ids)
    last = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary.value)
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text")):
                rows, pieces, starts, lengths, sums, ids = [], [], [], [], [], []
                whole = data.tobytes()
                for i in range(len(offsets) - 1):
                    tokens = encoder.encode(whole[offsets[i] : offsets[i + 1]].decode("utf-8", "replace")).tobytes() + last
                    for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                        part = tokens[at : at + 4 * capacity]
                        rows.append(first + i)
                        pieces.append(piece)
                        starts.append(at // 4)
                        lengths.append(len(part) // 4)
                        sums.append(zlib.crc32(part))
                        if with_ids:
                            ids.append(np.frombuffer(part, "<i4"))
                taken = batch.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_pydict({c: taken.column(c) for c in others} | {
                    "piece": pa.array(pieces, pa.int32()), "start": starts, "length": lengths, "ids_crc32": sums}
                    | ({"ids": pa.array(ids, pa.list_(pa.int32()))} if with_ids else {}))

    return documents.select(*others, "text").mapInArrow(cut, schema)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """How many sequences to fill with which lengths, given how many pieces there are of each length.

    Lengths are taken from the longest down. The gap that a length leaves is looked up as a
    single length, a sum of two and a sum of three, and as many sequences as the counts allow are
    filled exactly at once. What is left goes where it fits best. The work depends on the number of lengths, not of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0

    def pair(gap: int, free: np.ndarray) -> tuple[int, ...] | None:
        """Two lengths that make up `gap`, the larger as large as can be."""
        if gap < 2:
            return None
        small = np.arange(1, gap // 2 + 1)
        enough = (free[small] > 0) & (free[gap - small] > 0)
        if gap % 2 == 0:
            enough[-1] = free[gap // 2] > 1
        found = int(enough.argmax())
        return (gap - int(small[found]), int(small[found])) if enough[found] else None

    def complement(gap: int, free: np.ndarray) -> tuple[int, ...] | None:
        if free[gap]:
            return (gap,)
        if two := pair(gap, free):
            return two
        for large in np.flatnonzero(free[: gap - 1])[::-1]:
            free[large] -= 1
            rest = pair(gap - int(large), free)
            free[large] += 1
            if rest:
                return int(large), *rest
        return None

    for length in range(capacity - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            rest = complement(capacity - length, left)
            left[length] += 1
            if not rest:
                break
            group = (length, *rest)
            times = min(int(left[a]) // group.count(a) for a in group)
            for a in group:
                left[a] -= times
            plan.append((group, times))

    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity - 1, 0, -1):
        n = int(left[length])
        while n:
            gap = min((g for g in open_bins if g >= length), default=None)
            if gap is None:
                fit = min(capacity // length, n)
                times, group = n // fit, (length,) * fit
                n -= times * fit
                gap = capacity
            else:
                group, had = open_bins[gap].pop()
                fit = min(gap // length, n)
                times = min(had, n // fit)
                if had > times:
                    open_bins[gap].append((group, had - times))
                if not open_bins[gap]:
                    del open_bins[gap]
                n -= times * fit
                group += (length,) * fit
            open_bins.setdefault(capacity - sum(group), []).append((group, times))
    return plan + [item for items in open_bins.values() for item in items]


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to saved pieces, by a plan made from the number of pieces of each length.

    Pieces of one length are numbered in an order drawn by hash, and the plan says which numbers go where.
    """
    pieces, own_names = set_apart(pieces, ["place", "total", "slice", "before", "rank"])
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places: dict[int, list[tuple[int, int, int]]] = {}
    used, sequence = dict.fromkeys(counts, 0), 0
    for group, times in packing_plan(counts, capacity):
        offset = 0
        for length in group:
            places.setdefault(length, []).append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    tables = {length: np.array(rows, np.int64) for length, rows in places.items()}
    drawn = F.xxhash64("doc_id", "piece", "ids_crc32")
    numbered = ranked(pieces.withColumn("place", fraction_of_hash(drawn)), "place", ["doc_id", "piece", "ids_crc32"], "length").drop("place", "total")
    others = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in others)

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence_id, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            order = np.argsort(length, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else ():
                table = tables[int(length[rows[0]])]
                at = np.searchsorted(table[:, 0], rank[rows], "right") - 1
                sequence_id[rows] = table[at, 1] + rank[rows] - table[at, 0]
                offset[rows] = table[at, 2]
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in others} | {"sequence_id": sequence_id, "offset": offset})

    return numbered.mapInArrow(put, f"{schema}, sequence_id long, offset long").withColumnsRenamed(own_names)


def packed_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Pack the documents' pieces into sequences of at most `capacity` tokens.

    `tokenizer` defaults to `word_bpe_49k.json` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(saved(token_pieces(documents.select("doc_id", "text"), tokenizer, capacity)), capacity)


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packed_documents(read_table(spark, tables, "documents"))
