"""Licence texts and notices inside files, found by the position of their rarest words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.arrays import LOWER, plain_words, prefix_hashes, span_hashes, text_chunks, words
from changeflow.llm.shared import without
from changeflow.sources.tables import read_table


@dataclass(frozen=True)
class Template:
    """A licence notice: its wording, the phrase that must stand in it word for word, and its label."""

    label: str
    wording: str
    phrase: str


#: Phrases whose every place is reported.
PHRASES = (
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
)
#: Notices found beyond those, by most of their wording.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("cc0", "to the extent possible under law the author has waived all copyright", "waived all copyright"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)
_RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and the index of each row's first word."""
    data = LOWER[data]
    starts, ends = words(data, offsets, plain_words())
    return span_hashes(prefix_hashes(data), starts, ends), np.searchsorted(starts, offsets)


def _hashed(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return _tokens(data, np.array([0, len(data)]))[0]


def licence_word_counts(documents: DataFrame, templates: Sequence[Template]) -> dict[int, int]:
    """In how many documents each word of the templates stands; counted over all documents."""
    vocabulary = np.unique(np.concatenate([_hashed(t.wording) for t in templates]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                hashes, first = _tokens(data, offsets)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = np.flatnonzero(vocabulary[at] == hashes)
                row = np.searchsorted(first, hit, "right")
                pairs = np.unique(row * len(vocabulary) + at[hit])
                total += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(vocabulary)), "n": total})

    found = documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r["word"]: r["n"] for r in found}
    return {int(h): counts.get(i, 0) for i, h in enumerate(vocabulary)}


class _Index:
    """Positions of each template's words, rarest first."""

    def __init__(self, templates: Sequence[Template], counts: dict[int, int], share: float):
        self.entries = []
        for t in templates:
            wording, phrase = _hashed(t.wording), _hashed(t.phrase)
            inside = next(i for i in range(len(wording)) if np.array_equal(wording[i : i + len(phrase)], phrase))
            rarest = sorted(range(len(wording)), key=lambda i: (counts[int(wording[i])], i))
            self.entries.append((t.label, wording, phrase, inside, rarest, share))
        self.vocabulary = np.unique(np.concatenate([e[1] for e in self.entries]))

    def places(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Per template: its label, where its phrase stands (index of the phrase's word) and the share of wording found."""
        padded = np.concatenate([hashes, np.zeros(64, np.uint64)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        hits = np.flatnonzero(self.vocabulary[at] == hashes)
        by_word = {int(w): hits[hashes[hits] == w] for w in np.unique(hashes[hits])}
        none = np.zeros(0, np.int64)
        for label, wording, phrase, inside, rarest, share in self.entries:
            in_phrase = [i for i in rarest if inside <= i < inside + len(phrase)][:2]
            starts = [by_word.get(int(wording[i]), none) - i for i in in_phrase]
            begin = starts[0] if len(starts) == 1 else np.intersect1d(starts[0], starts[1])
            spot = begin + inside
            good = np.ones(len(spot), bool)
            for k, word in enumerate(phrase):
                good &= padded[spot + k] == word
            row = np.searchsorted(first, spot, "right")
            good &= spot + len(phrase) <= first[np.minimum(row, len(first) - 1)]
            begin, spot, row = begin[good], spot[good], row[good]
            matched = np.zeros(len(spot))
            for k, word in enumerate(wording):
                place = begin + k
                matched += (padded[np.maximum(place, 0)] == word) & (place >= first[row - 1]) & (place < first[row])
            matched /= len(wording)
            enough = matched >= share
            yield label, spot[enough], matched[enough]


def licence_notices(documents: DataFrame, notices: Sequence[Template] = NOTICES, share: float = 0.6) -> DataFrame:
    """Add to each document the licence phrases and notices that stand in its text.

    The licence words that fewest documents hold are looked up in the text; where two of a
    template's words stand at the right distance, its mandatory phrase is compared word for
    word and at least `share` of its wording must be there. Words are runs of ASCII letters
    and digits and of characters beyond ASCII, A-Z in lower case.

    `n_base`, `first_word` and `last_word` count and place `PHRASES`; `labels` holds their labels
    and those of `notices`; `score` is the largest share of a wording found (0 without any). A null text counts
    as empty. Columns of the input that have the name of a result column are replaced.
    """
    counts = licence_word_counts(documents, (*PHRASES, *notices))
    base, more = _Index(PHRASES, counts, 1.0), _Index(notices, counts, share)
    kept = without(documents, [c.split()[0] for c in _RESULT.split(", ")])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, others = batch.column("text"), [c for c in batch.schema.names if c != "text"]
            for row, data, offsets in text_chunks(texts):
                hashes, first = _tokens(data, offsets)
                n = len(offsets) - 1
                spots: list[list[int]] = [[] for _ in range(n)]
                base_labels, labels = [set() for _ in range(n)], [set() for _ in range(n)]
                score = np.zeros(n)
                for index, is_base in ((base, True), (more, False)):
                    for label, found, matched in index.places(hashes, first):
                        for spot, m in zip(found, matched):
                            r = int(np.searchsorted(first, spot, "right")) - 1
                            labels[r].add(label)
                            score[r] = max(score[r], m)
                            if is_base:
                                base_labels[r].add(label)
                                spots[r].append(int(spot - first[r]))
                part = batch.slice(row, n)
                yield pa.RecordBatch.from_pydict({c: part.column(c) for c in others} | {
                    "n_words": np.diff(first), "n_base": pa.array([len(s) for s in spots], pa.int64()),
                    "first_word": pa.array([min(s, default=None) for s in spots], pa.int64()),
                    "last_word": pa.array([max(s, default=None) for s in spots], pa.int64()),
                    "base_labels": pa.array([",".join(sorted(x)) for x in base_labels], pa.string()),
                    "labels": pa.array([",".join(sorted(x)) for x in labels], pa.string()), "score": score})

    return kept.mapInArrow(scan, f"{schema + ', ' if schema else ''}{_RESULT}")


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licence_notices(read_table(spark, tables, "documents").select("doc_id", "text"))
