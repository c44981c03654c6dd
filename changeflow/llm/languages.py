"""The language of a text: first its family, then pairwise decisions between the family's languages."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.arrays import text_chunks
from changeflow.llm.shared import without
from changeflow.sources.tables import read_table

BUCKETS = 4096

#: Families of widely written languages by ISO 639-1 code; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "sd", "ur"),
}


def family(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes), language)


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row for each text with the shares of its hashed runs of one to three bytes.

    ASCII characters that are no letters count as a space, so only words and their borders matter.
    """
    letters = np.full(256, 32, np.uint8)
    letters[97:123], letters[65:91], letters[128:] = np.arange(97, 123), np.arange(97, 123), np.arange(128, 256)
    b = letters[data].astype(np.int32)
    n = len(offsets) - 1
    out = np.zeros((n, BUCKETS), np.float32)
    one, two, three = b, np.zeros_like(b), np.zeros_like(b)
    two[1:] = b[:-1] * 256 + b[1:]
    three[2:] = two[1:-1] * 256 + b[2:]
    quarter = BUCKETS // 4
    two = quarter + two * 40503 % quarter
    three = 2 * quarter + (three.astype(np.int64) * 2654435761 >> 12) % (2 * quarter)
    for i in range(n):
        s, e = offsets[i], offsets[i + 1]
        if e - s > 2:
            runs = np.concatenate([one[s:e], two[s + 1 : e], three[s + 2 : e]])
            out[i] = np.bincount(runs, minlength=BUCKETS) / (e - s)
    out[:, 32] = 0
    return np.sqrt(out)


def linear_svm(x: np.ndarray, y: np.ndarray, passes: int = 40, strength: float = 1e-4) -> np.ndarray:
    """Weights (bias last) of a linear support vector machine for labels -1 and 1, by averaged subgradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    balance = np.where(y > 0, len(y) / (2 * max(1, (y > 0).sum())), len(y) / (2 * max(1, (y < 0).sum())))
    w, mean, step = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0
    order = np.random.default_rng(7)
    for p in range(passes):
        for part in np.array_split(order.permutation(len(x)), max(1, len(x) // 64)):
            step += 1
            rate = 1 / (strength * (step + 1000))
            wrong = y[part] * (x[part] @ w) < 1
            w *= 1 - rate * strength
            w += rate / len(part) * ((y[part] * balance[part])[wrong] @ x[part][wrong])
            if p >= passes // 2:
                mean += w
    return mean / np.linalg.norm(mean) if mean.any() else mean


class LanguageModel:
    """Family machines (one against the rest) and, inside each family, one machine for each pair of languages."""

    def __init__(self, x: np.ndarray, languages: list[str]):
        labels = np.array(languages, dtype=object)
        self.languages = sorted(set(languages))
        self.families = sorted({family(v) for v in self.languages})
        kin = np.array([family(v) for v in languages], dtype=object)
        self.members = {f: [v for v in self.languages if family(v) == f] for f in self.families}
        self.of_family = [self._fit(x, kin == f) for f in self.families] if len(self.families) > 1 else []
        self.of_pair = {}
        for members in self.members.values():
            for a, b in combinations(members, 2):
                both = (labels == a) | (labels == b)
                self.of_pair[a, b] = self._fit(x[both], labels[both] == a)

    @staticmethod
    def _fit(x: np.ndarray, yes: np.ndarray) -> tuple[np.ndarray, float]:
        """Weights and the scale that turns a distance from the border into a log-odds."""
        y = np.where(yes, 1.0, -1.0)
        w = linear_svm(x, y)
        spread = np.median(np.abs(x @ w[:-1] + w[-1])) or 1.0
        return w.astype(np.float32), 4.0 / spread

    @staticmethod
    def _chance(x: np.ndarray, machine: tuple[np.ndarray, float]) -> np.ndarray:
        w, scale = machine
        return 1 / (1 + np.exp(-np.clip((x @ w[:-1] + w[-1]) * scale, -30, 30)))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score from 0 to 1 of each row."""
        chance = np.stack([self._chance(x, m) for m in self.of_family], 1) if self.of_family else np.ones((len(x), 1))
        chosen, score = chance.argmax(1), chance.max(1)
        language = np.empty(len(x), object)
        for k, f in enumerate(self.families):
            rows, members = np.flatnonzero(chosen == k), self.members[f]
            votes = np.zeros((len(rows), len(members)))
            for i, j in combinations(range(len(members)), 2):
                p = self._chance(x[rows], self.of_pair[members[i], members[j]])
                votes[:, i] += p
                votes[:, j] += 1 - p
            best = votes.argmax(1)
            language[rows] = np.array(members, dtype=object)[best]
            if len(members) > 1:
                score[rows] *= votes.max(1) / (len(members) - 1)
        return language, score


def train_languages(documents: DataFrame, sample: int = 600) -> LanguageModel | None:
    """Fit on at most `sample` labelled texts of each language, chosen by a hash of the text.

    Rows without text, label or letters are left out. None if no labelled row is left.
    """
    labelled = documents.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, 1.2 * sample / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(0)):
                x = letter_runs(data, offsets).astype(np.float16)
                yield pa.RecordBatch.from_pydict({"x": pa.array([v.tobytes() for v in x], pa.binary()), "lang": batch.column(1).slice(row, len(x))})

    rows = drawn.mapInArrow(measure, "x binary, lang string").limit(2 * sample * len(counts)).collect()
    return LanguageModel(np.stack([np.frombuffer(r["x"], np.float16) for r in rows]).astype(np.float32), [r["lang"] for r in rows]) if rows else None


def with_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1), judged by the whole text alone.

    A text that is null or has no letter gets `und` and score 0, and so does every text if there is no model.
    Columns of the input with these names are replaced.
    """
    kept = without(documents, ["lang_pred", "score", "has_letter"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    others = kept.columns
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language, score = np.full(len(batch), "und", object), np.zeros(len(batch))
            for row, data, offsets in text_chunks(batch.column("text")) if model else ():
                for i in range(0, len(offsets) - 1, 512):
                    part = offsets[i : i + 513]
                    at = slice(row + i, row + i + len(part) - 1)
                    language[at], score[at] = model.predict(letter_runs(data, part))
            lettered = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            language[~lettered], score[~lettered] = "und", 0.0
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in others} | {"lang_pred": pa.array(language, pa.string()), "score": score})

    return kept.withColumn("has_letter", lettered).mapInArrow(predict, f"{schema}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the quarter that never trains the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model learned from three quarters of the labelled ones."""
    documents = read_table(spark, tables, "documents")
    model = train_languages(documents.where(~held_out()))
    return with_language(documents.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def with_known_language(documents: DataFrame) -> DataFrame:
    """`documents` with letters in their text; those without a `lang` get the predicted one.

    If no document has a label to learn from, `lang` stays null.
    """
    lettered = documents.where(F.col("text").rlike(r"\p{L}"))
    model = train_languages(documents)
    if model is None:
        return lettered
    return with_language(lettered, model).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*documents.columns)
