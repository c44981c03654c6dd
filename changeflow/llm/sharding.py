"""Training shards that all have the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.shared import fraction_of_hash, ranked, saved, without
from changeflow.sources.tables import read_table


def interleaved_shards(rows: DataFrame, source: str, keys: list[str], shards: int, seed: int = 17) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (place in the shard, gapless from 0) to every row.

    Rows are shuffled by a seeded hash of `keys` and ranked within their source. Sorting all
    rows by that rank divided by the source's size interleaves the sources in proportion, and
    cutting the sequence into equal stretches gives shards of the same mixture whose row
    counts differ by one at most. A null source counts as a source of its own. Rows alike in
    all `keys` and the source take neighbouring places in any order. Columns named `shard`
    or `slot` are replaced; an empty table gives an empty result.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in without(rows, ["shard", "slot"]).columns])
    drawn = F.xxhash64(*keys, F.lit(seed))
    packed = rows.select(whole.alias("row"), drawn.alias("drawn"), fraction_of_hash(drawn).alias("place"),
                         F.xxhash64(F.col(source).isNull(), source).alias("stratum"))
    within = ranked(packed, "place", ["drawn"], "stratum")
    even = within.select("row", "stratum", "drawn", ((F.col("rank") + 0.5) / F.col("total")).alias("place"))
    dealt = ranked(even, "place", ["stratum", "drawn"])
    shard = F.expr(f"(rank * {shards}) div total")
    return dealt.withColumn("shard", shard.cast("int")).select(
        "row.*", "shard", F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").alias("slot"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Deal all documents into 24 shards with row counts at most one apart and the same mixture of sources.

    `size` is the text's UTF-8 length plus 8 (8 for a null text), `text_crc32` its checksum (0 for null).
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = saved(read_table(spark, tables, "documents").select(
        "doc_id", "source", (F.octet_length("text").cast("long")).alias("bytes"), F.crc32(text).alias("text_crc32")))
    dealt = interleaved_shards(rows, "source", ["doc_id", "text_crc32"], 24)
    return dealt.select("doc_id", (F.coalesce("bytes", F.lit(0)) + 8).alias("size"), "text_crc32", F.lit("rows").alias("law"),
                        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
