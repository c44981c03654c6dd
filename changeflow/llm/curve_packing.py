"""Training sequences of neighbouring documents, packed without padding along a space-filling curve."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.arrays import text_chunks
from changeflow.llm.shared import saved
from changeflow.llm.tokens import word_encoder
from changeflow.sources.tables import read_table

_AXES = 4
_BITS = 15
_BUCKETS = 1 << 14
_CHUNK = 1 << 20
_BLOCK = 256


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place along a Hilbert curve of each point, given as whole numbers below 2^bits on each axis.

    Walks down from the largest cube to the smallest. In each, a point's half along every axis says which of the smaller cubes
    holds it; the axes are then turned and mirrored as the curve runs through that cube.
    """
    axes = [points[:, k].astype(np.int64) for k in range(points.shape[1])]
    for bit in range(bits - 1, 0, -1):
        below = np.int64((1 << bit) - 1)
        for k in range(len(axes)):
            upper = axes[k] >> bit & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axes[k]) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swapped)
            axes[k] = axes[k] ^ swapped
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    odd = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        odd ^= np.where(axes[-1] >> bit & 1 == 1, np.int64((1 << bit) - 1), 0)
    keys = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis ^ odd) >> bit & 1
    return keys


def _directions() -> np.ndarray:
    return np.random.default_rng(11).standard_normal((_BUCKETS, _AXES)).astype(np.float32)


def curve_places(tokens: np.ndarray, rows: np.ndarray, n: int, directions: np.ndarray) -> np.ndarray:
    """Curve keys of `n` documents, whose tokens and row numbers are given.

    A document is the set of its tokens, hashed into buckets. Every bucket has a random direction in few dimensions; their sum, divided by
    the root of their number, spreads like a normal distribution and is cut into equal steps of its logistic curve.
    """
    hashed = tokens.astype(np.int64) * 0x9E3779B1 >> 7 & _BUCKETS - 1
    sums, sizes = np.zeros((n, _AXES)), np.ones(n)
    # A table of documents and buckets finds distinct ones without sorting; blocks bound its size.
    edges = np.searchsorted(rows, np.arange(0, n + _BLOCK, _BLOCK))
    for block, (start, stop) in enumerate(zip(edges[:-1], edges[1:])):
        seen = np.zeros(min(_BLOCK, n - block * _BLOCK) * _BUCKETS, bool)
        seen[(rows[start:stop] - block * _BLOCK) * _BUCKETS + hashed[start:stop]] = True
        distinct = np.flatnonzero(seen)
        # Every document has its end token, so none is without a bucket.
        first = np.searchsorted(distinct, np.arange(0, len(seen), _BUCKETS))
        sums[block * _BLOCK :][: len(first)] = np.add.reduceat(directions[distinct & _BUCKETS - 1], first)
        sizes[block * _BLOCK :][: len(first)] = np.diff(np.append(first, len(distinct)))
    at = sums / np.sqrt(sizes)[:, None]
    return hilbert_keys((1 / (1 + np.exp(-1.7 * at)) * ((1 << _BITS) - 1)).astype(np.int64), _BITS)


def placed_tokens(documents: DataFrame, tokenizer: str, end: int = 1) -> DataFrame:
    """Tokenize each text and find its place on the curve: `doc_id`, `curve`, `doc_tokens`, `ids`.

    `ids` are the text's ids and the id `end`, as little-endian unsigned numbers of 16 bits, or of 32 where the vocabulary is larger. A null
    text counts as empty. `tokenizer` is the path of a vocabulary file on the machine that starts the job.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, directions = word_encoder(vocabulary.value), _directions()
        kind = id_type(encoder.whole.get_vocab_size(), end)
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text"), _CHUNK):
                whole = data.tobytes()
                found = [np.append(encoder.encode(whole[i:j].decode("utf-8", "replace")), np.uint32(end)) for i, j in zip(offsets[:-1], offsets[1:])]
                sizes = np.array([len(f) for f in found], np.int64)
                keys = curve_places(np.concatenate(found), np.repeat(np.arange(len(found)), sizes), len(found), directions)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(first, len(found)), "curve": keys, "doc_tokens": sizes,
                                                  "ids": pa.array([f.astype(kind).tobytes() for f in found], pa.binary())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(place, f"doc_id {kind}, curve long, doc_tokens long, ids binary")


def id_type(vocabulary: int, end: int) -> str:
    return "<u2" if max(vocabulary, end + 1) <= 1 << 16 else "<u4"


def sequence_ends(total: int, capacity: int) -> np.ndarray:
    """Where the sequences after the last full one end: the rest is cut into powers of two, which need no padding."""
    rest = total % capacity
    powers = [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
    return total - rest + np.cumsum([0, *powers])


def packed_along_curve(placed: DataFrame, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Lay documents end to end in the order of `curve` and cut them into sequences of `capacity` tokens.

    Takes the result of `placed_tokens` and returns one row for each piece: `doc_id`, `start` (the document's tokens before it), `length`, `ids_crc32` (of the ids as
    32-bit numbers), `doc_tokens`, `sequence_id` and `offset`; with `with_ids` also `ids`. All sequences are full but for
    at most one of each smaller power of two. Only keys and lengths are sorted; copies share a key, so ties follow the row
    number and a large group of copies is spread over many tasks.
    """
    placed = saved(placed.withColumn("row", F.monotonically_increasing_id()))
    order = placed.select("row", "curve", "doc_tokens").repartitionByRange("curve", "row")
    order = saved(order.withColumn("part", F.spark_partition_id()))
    # One row for each range, so this window is small.
    parts = order.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    parts = parts.withColumn("before", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens"))
    total = parts.agg(F.sum("tokens")).first()[0] or 0
    within = F.sum("doc_tokens").over(Window.partitionBy("part").orderBy("curve", "row")) - F.col("doc_tokens")
    begins = order.withColumn("within", within).join(F.broadcast(parts), "part").select("row", (F.col("before") + F.col("within")).alias("begin"))
    full, ends = total // capacity, sequence_ends(total, capacity)

    def sequence_of(place: np.ndarray) -> np.ndarray:
        return np.where(place < ends[0], place // capacity, full + np.searchsorted(ends, place, "right") - 1)

    def sequence_start(sequence: np.ndarray) -> np.ndarray:
        return np.where(sequence <= full, sequence * capacity, ends[np.clip(sequence - full, 0, len(ends) - 1)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, size = (batch.column(c).to_numpy() for c in ("begin", "doc_tokens"))
            first, last = sequence_of(begin), sequence_of(begin + size - 1)
            pieces = last - first + 1
            row = np.repeat(np.arange(len(batch)), pieces)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(begin[row], sequence_start(sequence)) - begin[row]
            length = np.minimum(begin[row] + size[row], sequence_start(sequence + 1)) - begin[row] - start
            ids, sums, kept = batch.column("ids"), [], []
            for r, s, n in zip(row.tolist(), start.tolist(), length.tolist()):
                raw = ids[r].as_buffer()
                piece = np.frombuffer(raw, f"<u{raw.size // int(size[r])}")[s : s + n].astype("<u4")
                sums.append(zlib.crc32(piece))
                if with_ids:
                    kept.append(piece.view("<i4"))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(row)), "start": start, "length": length, "ids_crc32": pa.array(sums, pa.int64()), "doc_tokens": size[row],
                "sequence_id": sequence, "offset": begin[row] + start - sequence_start(sequence)}
                | ({"ids": pa.array(kept, pa.list_(pa.int32()))} if with_ids else {}))

    kind = placed.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    return placed.join(begins, "row").select("doc_id", "doc_tokens", "ids", "begin").mapInArrow(cut, schema)


def neighbouring_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens that hold similar texts.

    `tokenizer` defaults to `word_bpe_49k.json` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_along_curve(placed_tokens(read_table(spark, tables, "documents"), tokenizer))
