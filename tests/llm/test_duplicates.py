"""Near duplicates, repeated passages and benchmark items against brute force on small made-up corpora."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeflow.llm.components import components
from changeflow.llm.decontamination import contained_items, without_items
from changeflow.llm.embeddings import near_vectors
from changeflow.llm.near_documents import near_documents, without_near_duplicates
from corpus_pipeline import no_repeated_passages


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(1, 7))) for _ in range(n))


def edited(text, seed, edits):
    words, draw = text.split(" "), random.Random(seed)
    for _ in range(edits):
        words[draw.randrange(len(words))] = "changed" + str(draw.random())
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Made up: copies, near copies in chains, a line that most texts share, short, empty and null texts."""
    line = prose("line", 12)
    texts = [prose(i, 60) + ("\n" + line if i % 3 else "") for i in range(120)]
    texts += [edited(texts[i % 10], i, 1 + i % 4) for i in range(150)]
    texts += [texts[3]] * 30 + [texts[5].upper(), line, line, "one two three", "One  two\tthree", "one two", " \n ", "", None, None, "x" * 30000, "ab " * 900]
    return list(enumerate(texts))


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_documents_equal_brute_force(spark, corpus):
    sets = {i: shingle_set(t) for i, t in corpus}
    least = {i: i for i in sets}
    changed = True
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(least[i], least[j])
            changed |= least[i] != low or least[j] != low
            least[i] = least[j] = low
    documents = spark.createDataFrame([(i, t, "kept", 1) for i, t in corpus], "doc_id long, text string, node string, n_shingles int").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_documents(documents).collect()}
    assert got == {i: (len(sets[i]), least[i]) for i in sets}


def test_one_row_of_each_group_stays(spark):
    same = prose(1, 40)
    rows = [(1, same), (1, same), (2, same), (3, None), (3, None), (4, "other words that stand here alone"), (None, same)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(1, same), (3, ""), (3, ""), (4, "other words that stand here alone")]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_components_leave_few_files(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = components(spark.createDataFrame([(i, i + 1) for i in range(100)], "a long, b long"))
        # The links that the last round left, and as many partitions as there are in a shuffle.
        assert found.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 40
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_passages_are_cut_by_their_words(spark):
    # Made-up words of six letters: 55 of them take less than 400 bytes, 45 more than 250.
    long, short = (" ".join(f"{kind}{i:05}" for i in range(n)) for kind, n in (("l", 55), ("s", 45)))
    rows = [(i, f"{prose(i, 30)} {long} {prose(i + 2, 30)} {short} {prose(i + 4, 30)}") for i in (1, 2)]
    kept = no_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert len(kept) == 2 and all("l00020" not in r.text and short in r.text for r in kept)


def test_benchmark_items_in_long_documents(spark):
    items = [(i, prose(f"item{i}", 20 + i)) for i in range(12)] + [(98, "too short"), (99, None)]
    hidden = prose(1, 3000) + " " + items[3][1].upper().replace(" ", ", ") + " " + prose(2, 3000)
    part = " ".join(items[5][1].split()[:23]) + " " + prose(3, 50)
    half = " ".join(items[6][1].split()[:12]) + " " + prose(4, 50)
    rows = [(1, hidden), (2, part), (3, half), (4, prose(5, 200)), (5, None), (6, "too short"), (6, items[0][1]), (6, items[0][1])]
    documents, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = contained_items(documents, benchmark)
    assert sorted((r.doc_id, r.item_id, r.shared, r.item_shingles) for r in found.collect()) == [(1, 3, 19, 19), (2, 5, 19, 21), (6, 0, 16, 16)]
    assert sorted(r.doc_id for r in without_items(documents, benchmark).collect()) == [3, 4, 5, 6]


def test_items_that_share_an_id_or_have_none(spark):
    items = [(7, prose("a", 20)), (7, prose("b", 20)), (None, prose("c", 20)), (None, prose("d", 20))]
    rows = [(i, prose(i, 30) + " " + text, "own") for i, (_, text) in enumerate(items)] + [(9, prose(9, 50), "own")]
    documents, benchmark = spark.createDataFrame(rows, "doc_id long, text string, doc_key string"), spark.createDataFrame(items, "item_id long, text string")
    found = contained_items(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id or 0, r.shared) for r in found) == [(0, 7, 16), (1, 7, 16), (2, 0, 16), (3, 0, 16)]
    assert [tuple(r) for r in without_items(documents, benchmark).collect()] == [rows[-1]]


@pytest.mark.parametrize("operator, names", [
    (near_documents, ["node", "parity", "slice", "counts", "Row"]), (without_near_duplicates, ["key", "component", "whole"]),
    ])
def test_columns_named_like_inner_ones_stay(spark, operator, names):
    documents = spark.createDataFrame([(1, prose(1, 90)), (2, prose(2, 90))], "doc_id long, text string")
    rows = operator(documents.select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])).collect()
    assert sorted([r[n] for n in names] for r in rows) == [[f"{n}{i}" for n in names] for i in (1, 2)]


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    x = draw.standard_normal((600, 16))
    x = np.vstack([x, x[:80] + draw.standard_normal((80, 16)) * 0.08, x[5] + draw.standard_normal((90, 16)) * 0.03, np.repeat(x[7:8], 50, 0)]).astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 0.0]]
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)] + [(1000 + i, v, "b") for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, class string"), block=40).collect()}
    assert [got[i].n_links for i in range(len(x))] == (near.sum(1) - 1).tolist()
    least, before = np.arange(len(x)), None
    while before is None or (least != before).any():
        least, before = np.where(near, least, len(x)).min(1), least
    assert all((got[i].component_id, got[i].kept, got[i]["class"]) == (least[i], least[i] == i, "a") for i in range(len(x)))
    assert all((got[1000 + i].n_links, got[1000 + i].component_id) == (0, 1000 + i) for i in range(len(odd)))


def test_near_vectors_meet_across_partition_borders(spark):
    draw = np.random.default_rng(4)
    # A chain: each vector is near the next ones only, and one pass must find it whole however its rows are parted.
    angles = np.linspace(0, 3, 900)
    x = np.stack([np.cos(angles), np.sin(angles)], 1)[draw.permutation(900)]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.vec_id: r for r in near_vectors(vectors, passes=1).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [got[i].n_links for i in range(900)] == ((x @ x.T >= 0.95).sum(1) - 1).tolist()
    assert {r.component_id for r in got.values()} == {0}


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    alone = near_vectors(spark.createDataFrame([(3, [1.0, 0.0]), (4, None)], "vec_id long, embedding array<float>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in alone) == [(3, 0, 3, True), (4, 0, 4, True)]
