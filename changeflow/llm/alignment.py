"""Which tokens of two tokenizers cover the same stretches of text, and how often each two meet."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from changeflow.llm.arrays import text_chunks
from changeflow.llm.shared import saved
from changeflow.llm.tokens import byte_level_encoder
from changeflow.sources.tables import read_table

#: Pairs of ids that may be sent to every task; rarer pairs are joined instead.
FREQUENT_PAIRS = 500_000
_CHUNK = 512 << 10
_COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


@lru_cache(2)
def _piece_encoder(model: bytes) -> tuple[SentencePieceProcessor, list[bytes]]:
    pieces = SentencePieceProcessor(model_proto=model)
    spelled = [
        bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())
    ]
    return pieces, spelled


def _joined(names: pa.Array, ids: np.ndarray, ends: list[int]) -> pa.Array:
    """The decimal ids of each slice, joined by commas."""
    slices = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), names.take(pa.array(ids)))
    return pc.binary_join(slices, ",")


class _Aligner:
    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self.a, (self.b, self.spelled) = byte_level_encoder(byte_vocabulary), _piece_encoder(piece_model)
        self.length_a = np.zeros(max(self.a.tokens) + 1, np.int64)
        self.length_a[list(self.a.tokens)] = [len(t) for t in self.a.tokens.values()]
        self.length_b = np.array([len(t) for t in self.spelled], np.int64)
        self.names = pa.array([str(i) for i in range(max(len(self.length_a), len(self.length_b)))])

    def tokens(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Both tokenizers' ids, or none if one of them does not spell the text out byte for byte."""
        shown, none = text.decode("utf-8", "replace"), np.zeros(0, np.int64)
        if not text:
            return none, none
        a, b = self.a.encode(" " + shown), self.b.encode(shown)
        if b"".join([self.spelled[i] for i in b]) != b" " + text or self.length_a[a].sum() != len(text) + 1:
            return none, none
        return a.astype(np.int64), np.array(b, np.int64)

    def align(self, texts: list[bytes]) -> dict[str, pa.Array]:
        """Groups and links of each text.

        The texts' tokens lie end to end. Where a token of either side ends is looked up by
        position; positions that both sides know cut the two id lists into groups. Every stretch between
        two neighbouring ends of any kind is the overlap of exactly one token of each side, a link.
        """
        found = [self.tokens(t) for t in texts]
        a, b = (np.concatenate([f[side] for f in found]) for side in (0, 1))
        n_a, n_b = (np.array([len(f[side]) for f in found], np.int64) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        index_a = dict(zip(ends_a.tolist(), range(1, len(a) + 1)))
        index_b = dict(zip(ends_b.tolist(), range(1, len(b) + 1)))
        common = sorted(index_a.keys() & index_b.keys())
        groups = pc.binary_join_element_wise(
            _joined(self.names, a, [index_a[e] for e in common]), _joined(self.names, b, [index_b[e] for e in common]), "|")
        text_ends = np.concatenate([[0], ends_a])[np.cumsum(n_a)]
        groups_until = np.searchsorted(common, text_ends, "right")
        by_text = pa.ListArray.from_arrays(pa.array([0, *groups_until], pa.int32()), groups)

        ends = np.concatenate([ends_a, ends_b])
        ends.sort(kind="stable")
        ends = ends[np.diff(ends, prepend=0) > 0]
        pair = a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]
        text = np.searchsorted(text_ends, ends)
        kinds, kind = np.unique(pair, return_inverse=True)
        seen, times = np.unique(text * max(len(kinds), 1) + kind, return_counts=True)
        until = np.searchsorted(seen, np.arange(len(texts) + 1) * max(len(kinds), 1))
        until = pa.array(until, pa.int32())
        n_groups = np.diff(groups_until, prepend=0)
        return {
            "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups), "n_links": pa.array(n_a + n_b - n_groups),
            "groups": pc.binary_join(by_text, ";"),
            "pairs": pa.ListArray.from_arrays(until, pa.array(kinds[seen % max(len(kinds), 1)])),
            "times": pa.ListArray.from_arrays(until, pa.array(times.astype(np.int32))),
        }


def token_groups(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Align the tokens that a byte-level vocabulary (a) and a piece model (b) make of a space and each text.

    Returns, for each row, `doc_id`, the numbers of tokens, groups and links, and

    * `groups`: the smallest stretches at whose end tokens of both sides end, as `a1,a2|b1;a3|b2`,
    * `pairs` and `times`: which ids overlap (a's id in the upper 32 bits) and how often in this text.

    Texts that are null or empty, or that one side changes (it may stand a space for another character), have
    no tokens: zeros, an empty `groups` and no pairs. Rows that repeat are each aligned; further columns are left out.
    The two paths are files on the machine that starts the job.
    """
    context = documents.sparkSession.sparkContext
    with open(byte_vocabulary, encoding="utf-8") as vocabulary, open(piece_model, "rb") as model:
        files = context.broadcast((vocabulary.read(), model.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(*files.value)
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text"), _CHUNK):
                whole = data.tobytes()
                texts = [whole[i:j] for i, j in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(first, len(texts))} | aligner.align(texts))

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {_COLUMNS}")


def with_pair_counts(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Weigh the links of each row of `token_groups` by how often all rows link their two ids.

    Replaces `pairs` and `times` by `n_best`, the links whose ids meet as often as b's id meets any, and
    `count_sum`, the sum of these counts over all links. A few pairs make up most links: at most `frequent_pairs` of them are
    sent to every task, so that only links of rare pairs are shuffled.
    """
    aligned = saved(aligned.withColumn("row", F.monotonically_increasing_id()))
    links = aligned.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    counts = saved(links.groupBy("pair").agg(F.sum("times").alias("n")).withColumn("b", F.col("pair").bitwiseAND((1 << 32) - 1)))
    # One row for each id of the smaller vocabulary.
    most = F.broadcast(counts.groupBy("b").agg(F.max("n").alias("most")))
    counts = saved(counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best")))

    sizes = {r["level"]: r["count"] for r in counts.groupBy(F.floor(F.log2("n")).alias("level")).count().collect()}
    level, room = max(sizes, default=0) + 1, frequent_pairs
    while level and sizes.get(level - 1, 0) <= room:
        level -= 1
        room -= sizes.get(level, 0)
    frequent, rare = (counts.where(condition) for condition in (F.col("n") >= 1 << level, F.col("n") < 1 << level))
    looked_up = links.join(F.broadcast(frequent), "pair", "left")
    sums = [F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    weighed = looked_up.where("n is not null").groupBy("row").agg(*sums)
    if level:
        others = looked_up.where("n is null").select("row", "pair", "times").join(rare, "pair").groupBy("row").agg(*sums)
        weighed = weighed.unionByName(others).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(weighed, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def document_token_links(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """How the byte-level and the piece tokenizer's tokens of all documents correspond, with a digest of the groups.

    `tokenizers` is the folder of the vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = token_groups(read_table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = with_pair_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
