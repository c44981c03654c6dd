"""Benchmark items that stand inside training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.shared import if_small, row_key, saved
from changeflow.sources.tables import read_table


def _shingles(rows: DataFrame, size: int) -> DataFrame:
    """Turn the column `text` into a row for each run of `size` words, as its hash in `shingle`.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII, in lower case.
    """
    words = F.array_remove(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    others = [c for c in rows.columns if c != "text"]
    rows = rows.select(*others, words.alias("words")).where(F.size("words") >= size)
    count = F.size("words") - (size - 1)
    parts = [f"word_{k}" for k in range(size)]
    runs = F.arrays_zip(*[F.slice("words", k + 1, count).alias(p) for k, p in enumerate(parts)])
    return rows.select(*others, F.inline(runs).alias(*parts)).select(*others, F.xxhash64(*parts).alias("shingle"))


def contained_items(documents: DataFrame, items: DataFrame, share: float = 0.8, size: int = 5) -> DataFrame:
    """Pairs (doc_key, doc_id, item_id, shared, item_shingles) where a document holds `share` of an item's shingles.

    Items are partitioned by the power of two that bounds their number of shingles. Each
    partition has its own number of minimum hashes: one more than an item of that size may
    miss, so a document that holds enough of an item holds at least one of its minimum
    hashes, however long the document is. Documents found that way are then compared with
    the item's whole shingle set.

    Null texts and texts under `size` words hold nothing; items under `size` words, which
    ordinary prose would match, are never found. Different texts under one id, or under none, are
    each judged; rows alike in id and text count as one item or document (`doc_key` names it).
    """
    owned = _shingles(items.select(row_key("item_id", "text").alias("item_key"), "item_id", "text"), size).distinct()
    count = owned.groupBy("item_key").agg(F.count("*").alias("item_shingles"))
    bound = F.pow(2.0, F.ceil(F.log2("item_shingles")))
    least = F.floor(bound * (1 - share) + 1e-9) + 1
    full = saved(owned.join(count, "item_key").withColumn("minimum_hashes", least))
    rank = F.row_number().over(Window.partitionBy("item_key").orderBy("shingle"))
    sketch = saved(full.withColumn("rank", rank).where("rank <= minimum_hashes").select("item_key", "shingle"))

    texts = documents.select("doc_id", "text", row_key("doc_id", "text").alias("doc_key"))
    found = saved(_shingles(texts, size).join(if_small(sketch), "shingle").select("doc_key", "item_key").distinct())
    keys = saved(found.select("doc_key").distinct())
    again = _shingles(texts.join(if_small(keys), "doc_key", "left_semi"), size)
    held = again.join(if_small(full), "shingle").groupBy("doc_key", "doc_id", "item_key", "item_id", "item_shingles").agg(
        F.count_distinct("shingle").alias("shared"))
    enough = F.col("shared") >= F.col("item_shingles") * share - 1e-9
    return held.join(found, ["doc_key", "item_key"], "left_semi").where(enough).select(
        "doc_key", "doc_id", "item_id", "shared", "item_shingles")


def without_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """`documents` without those that hold a benchmark item."""
    leaked = saved(contained_items(documents, items).select("doc_key").distinct())
    keyed = documents.select(F.struct(*documents.columns).alias("whole"), row_key("doc_id", "text").alias("doc_key"))
    return keyed.join(if_small(leaked), "doc_key", "left_anti").select("whole.*")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in every document, with how many of its shingles the document holds."""
    found = contained_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "item_id", "shared", "item_shingles", (F.col("shared") / F.col("item_shingles")).alias("containment"))
