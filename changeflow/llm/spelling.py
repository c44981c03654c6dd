"""Words that differ by one letter, and the most common form that each rare one leads to."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.arrays import LOWER, text_chunks
from changeflow.llm.shared import saved
from changeflow.sources.tables import read_table

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Letters in rough order of frequency, so that dealing them in turn fills all parts about equally.
LETTERS = "eaitnsrolducmpghbvfyqwkzxj" + "".join(map(chr, range(0xC0, 0x100)))
_PARTS = 4


def word_counts(documents: DataFrame, drop_one_in: int = 97) -> DataFrame:
    """Count the words of whole texts: `word`, `n`.

    Words are runs of letters with A-Z in lower case. To study misspellings, one in `drop_one_in` runs, drawn by a
    checksum of `<doc_id>:<run>`, loses the letter that the checksum points at (0: none does). Null texts have no words; a
    null id counts as empty text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for first, data, offsets in text_chunks(batch.column("text"), 2 << 20):
                whole, found = LOWER[data].tobytes(), Counter()
                for i in range(len(offsets) - 1):
                    runs = Counter(_RUN.findall(whole[offsets[i] : offsets[i + 1]].decode("utf-8", "replace")))
                    if drop_one_in:
                        name = f"{ids[first + i] or ''}:".encode()
                        start = zlib.crc32(name)
                        for run in list(runs):
                            drawn = zlib.crc32(run.encode(), start)
                            if drawn % drop_one_in == 0:
                                at, n = drawn % len(run), runs.pop(run)
                                found[run[:at] + run[at + 1 :]] += n
                    found.update(runs)
                yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    named = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return named.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _signatures(parts: int, omitted: int, length: Column, shift: int) -> list[Column]:
    """Keys that two words share if they differ in letters of at most `omitted` parts of the alphabet.

    `length` is that of the shorter word; `shift` is 1 for a longer one. An edit leaves one half of the word as it is, so
    that each key also holds one half. This keeps groups small where many words are made of few letters.
    """
    half = F.floor(length / 2).cast("int")
    halves = [F.substring("word", F.lit(1), half), F.substring("word", half + 1 + shift, length)]
    keys = []
    for left_out in combinations(range(parts), omitted):
        gone = "".join(c for i, c in enumerate(LETTERS) if i % parts in left_out)
        letters = F.translate("sorted", gone, "")
        keys += [F.xxhash64(F.lit(f"{omitted}:{left_out}:{side}"), length, letters, part) for side, part in enumerate(halves)]
    return keys


def near_words(words: DataFrame, parts: int = _PARTS) -> DataFrame:
    """All pairs (`word`, `near`) of distinct words that differ by one inserted, deleted or replaced character, both ways round.

    A word is the set of its letters with their numbers. One edit changes one or two elements of that
    set, so if the alphabet is dealt into `parts`, two near words agree in all but one or two parts. Each word is written under every choice
    of the parts that may differ; words that meet under a choice are compared. More parts make smaller groups and more keys.
    """
    length = F.char_length("word")
    words = words.select("word").withColumn("sorted", F.array_join(F.array_sort(F.split("word", "")), ""))
    replaced = _signatures(parts, 2, length, 0)
    one_side = words.select("word", F.explode(F.array(*replaced, *_signatures(parts, 1, length, 0))).alias("key"))
    other_side = words.select(F.col("word").alias("near"), F.explode(F.array(*replaced, *_signatures(parts, 1, length - 1, 1))).alias("key"))
    same_length = F.char_length("word") == F.char_length("near")
    pairs = one_side.join(other_side, "key").where(
        (~same_length | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1)).select("word", "near").distinct()
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def roots(forms: DataFrame) -> DataFrame:
    """Follow `form` from each `word` to the last one: `word`, `root`. No word may lead back to itself.

    Each round doubles the steps that every word has taken, so a chain of a thousand takes ten.
    """
    steps = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return steps


def spelling_variants(counts: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2, parts: int = _PARTS) -> DataFrame:
    """Lead each word to its common spelling: `word`, `form`, `root`, `n`, `n_near`, `form_n`.

    `counts` holds `word` and `n`; rows that repeat a word are added up, null words are left out. Words need `least_letters` characters and
    `least_count` occurrences. `form` is the most frequent near word (of equal ones the smallest) if it is at least `ratio` times
    as frequent as the word, which must be above 1; `root` is where forms lead in the end.
    """
    words = counts.where("word is not null").groupBy("word").agg(F.sum("n").alias("n"))
    words = saved(words.where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count)))
    near = near_words(words, parts).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    common = -F.col("best.n") >= ratio * F.col("n")
    found = saved(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.n")).alias("form_n")))
    return found.join(roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(word_counts(read_table(spark, tables, "documents")))
