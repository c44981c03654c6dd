"""Importance resampling: keep the documents that look most like a target corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.arrays import LOWER, mix, prefix_hashes, span_hashes, spaced_words, text_chunks, words
from changeflow.llm.shared import if_small, saved, set_apart, without
from changeflow.sources.tables import read_table

BUCKETS = 1 << 16


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of neighbouring words, and the row of each."""
    data = LOWER[data]
    starts, ends = words(data, offsets, spaced_words())
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    row = np.searchsorted(offsets, starts, "right") - 1
    near = row[1:] == row[:-1]
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[near]
    return (np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([row, row[1:][near]])


def gram_ratios(documents: DataFrame, target: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Log ratio, for each hash bucket, of its probability in `target` and in all `documents`.

    `target` holds the `doc_id` of the documents that show what is wanted. Counts cover every text; each task adds up
    its own, so what is sent has the size of the bucket table.
    """
    wanted = saved(target.select("doc_id").where("doc_id is not null").distinct().withColumn("wanted", F.lit(True)))
    texts = documents.select("doc_id", "text").join(if_small(wanted), "doc_id", "left").select("text", F.coalesce("wanted", F.lit(False)).alias("wanted"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            wanted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, data, offsets in text_chunks(batch.column(0)):
                gram, row = _grams(data, offsets)
                total[0] += np.bincount(gram, minlength=BUCKETS)
                total[1] += np.bincount(gram[wanted[first + row]], minlength=BUCKETS)
        seen = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_pydict({"gram": seen, "n": total[0, seen], "n_wanted": total[1, seen]})

    counts = np.zeros((2, BUCKETS))
    for r in texts.mapInArrow(count, "gram long, n long, n_wanted long").groupBy("gram").agg(F.sum("n"), F.sum("n_wanted")).collect():
        counts[:, r[0]] = r[1], r[2]
    chance = (counts + smoothing) / (counts + smoothing).sum(1, keepdims=True)
    return np.log(chance[1] / chance[0])


def resampled(documents: DataFrame, target: DataFrame, share: float, seed: int = 11) -> DataFrame:
    """Add `log_weight`, `draw` and `kept`: a sample without replacement by importance weight.

    A document's weight is the ratio of its probabilities under two models of hashed words and word pairs, one of
    the target and one of all documents. `draw` adds Gumbel noise that depends on `seed`, the
    id and the text; the `share` of documents with the largest draws are kept, which samples them in proportion to their weights.
    A text that is null or has no words has log weight 0. Rows alike in id and text draw the
    same and are kept or left together, so a tie at the border may keep a few more. Columns with these names are replaced.
    """
    ratios = gram_ratios(documents, target)
    kept, own_names = set_apart(without(documents, ["log_weight", "draw", "kept"]), ["noise"])
    others = [c for c in kept.columns if c != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    noise = (F.shiftright(F.xxhash64("doc_id", "text", F.lit(seed)), 12) + F.lit((1 << 51) + 0.5)) / F.lit(float(1 << 52))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = np.zeros(len(batch))
            for first, data, offsets in text_chunks(batch.column("text")):
                gram, row = _grams(data, offsets)
                weight[first : first + len(offsets) - 1] = np.bincount(row, ratios[gram], len(offsets) - 1)
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in others} | {"noise": batch.column("noise"), "log_weight": weight})

    weighed = saved(kept.withColumn("noise", noise).mapInArrow(weigh, f"{schema}, noise double, log_weight double")
                    .withColumn("draw", F.col("log_weight") - F.log(-F.log("noise"))).drop("noise"))
    return weighed.withColumn("kept", F.col("draw") >= F.lit(_kth_largest(weighed, "draw", share))).withColumnsRenamed(own_names)


def _kth_largest(rows: DataFrame, column: str, share: float, bins: int = 1000) -> float:
    """The value that `share` of the rows reach, found by counting ever narrower ranges."""
    low, high, n = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    above, wanted = 0, round(share * (n or 0))
    if not wanted:
        return float("inf")
    while True:
        inside = rows.where(F.col(column).between(low, high))
        width = (high - low) / bins
        if not width or low + width == low:
            return low
        counts = {r[0]: r[1:] for r in inside.groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)).alias("bin"))
                  .agg(F.count("*"), F.min(column), F.max(column)).collect()}
        for b in sorted(counts, reverse=True):
            if above + counts[b][0] >= wanted:
                break
            above += counts[b][0]
        count, low, high = counts[b]
        if count == 1 or low == high or above + count == wanted:
            return low


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Resample all documents towards those labelled good and not toxic, keeping the labelled share of good ones."""
    labels = read_table(spark, tables, "labels")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    share = labels.where("quality is not null").agg(F.avg(F.col("quality").cast("double"))).first()[0]
    return resampled(read_table(spark, tables, "documents").select("doc_id", "text"), labels.where(good), share or 0.0)
