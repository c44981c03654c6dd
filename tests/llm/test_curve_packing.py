"""Packing along the curve: neighbours, exact round trips and padding, on made-up texts."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from changeflow.llm.curve_packing import hilbert_keys, packed_along_curve, placed_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_curve_visits_every_cell_by_single_steps():
    for axes, bits in ((2, 5), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes, indexing="ij"), -1).reshape(-1, axes)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def check(documents, pieces, capacity):
    """Every id lies in one piece, sequences are gapless, and only powers of two are short."""
    whole = Tokenizer.from_file(VOCABULARY)
    expected = sorted([*whole.encode(text or "", add_special_tokens=False).ids, 1] for _, text in documents)
    by_document = {}
    for p in pieces:
        by_document.setdefault(p.doc_id, []).append(p)
    found = []
    for own in by_document.values():
        own.sort(key=lambda p: p.start)
        ids = [i for p in own for i in p.ids]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert all(p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in own)
        found.append(ids)
    assert sorted(found) == expected
    lengths = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == lengths.get(p.sequence_id, 0) and p.length > 0
        lengths[p.sequence_id] = p.offset + p.length
    short = [n for n in lengths.values() if n != capacity]
    assert all(n < capacity and n & n - 1 == 0 for n in short) and len(short) == len(set(short))


def test_round_trip_without_padding(spark):
    draw = random.Random(2)
    texts = ["", None, "É x" * 500, "same text " * 7] + ["same text " * 7] * 60
    texts += [" ".join(draw.choices("alpha beta gamma delta epsilon zeta eta".split(), k=draw.randint(1, 90))) for _ in range(80)]
    documents = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in documents], "doc_id long, text string, curve string, part int").repartition(4)
    for capacity in (64, 2048):
        check(documents, packed_along_curve(placed_tokens(table, VOCABULARY), capacity, with_ids=True).collect(), capacity)
    assert packed_along_curve(placed_tokens(table.limit(0), VOCABULARY)).count() == 0


def test_similar_texts_are_neighbours(spark):
    draw = random.Random(3)
    topics = [[f"{a}{b}" for b in "stone river cloud engine market garden".split()] for a in ("old", "blue", "north", "tiny", "my", "sun")]
    rows = [(i, " ".join(draw.choices(topics[i % 6], k=60))) for i in range(240)]
    pieces = packed_along_curve(placed_tokens(spark.createDataFrame(rows, "doc_id long, text string"), VOCABULARY), 512).collect()
    order = [p.doc_id % 6 for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)) if p.start == 0]
    assert sum(a == b for a, b in zip(order, order[1:])) > 0.6 * len(order)


def test_repeated_rows_and_null_ids_keep_their_tokens(spark):
    rows = spark.createDataFrame([(None, "a b")] * 3 + [(5, "a b")] * 2, "doc_id long, text string")
    pieces = packed_along_curve(placed_tokens(rows, VOCABULARY), 8).collect()
    assert sum(p.length for p in pieces) == 15 and {p.sequence_id for p in pieces} == {0, 1, 2, 3}
