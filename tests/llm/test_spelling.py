"""Spelling variants against a comparison of all words, on made-up words."""

import random
import re
import zlib
from collections import Counter

from changeflow.llm.spelling import document_spelling_variants, near_words, roots, spelling_variants, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(n, alphabet, seed):
    draw = random.Random(seed)
    found = {"".join(draw.choice(alphabet) for _ in range(draw.randint(1, 9))) for _ in range(n)}
    for word in list(found)[: n // 2]:
        at = draw.randrange(len(word))
        found |= {word[:at] + word[at + 1 :], word[:at] + draw.choice(alphabet) + word[at:], word[:at] + draw.choice(alphabet) + word[at + 1 :]}
    return sorted(found - {""})


def test_near_words_equal_a_comparison_of_all(spark):
    for alphabet, parts in (("ab", 4), ("aeioutnsréßÀ", 4), ("abcdefghijklmnopqrstuvwxyz", 5)):
        words = made_up_words(250, alphabet, len(alphabet))
        found = near_words(spark.createDataFrame([(w,) for w in words], "word string"), parts).collect()
        assert sorted((r.word, r.near) for r in found) == [(a, b) for a in words for b in words if one_edit(a, b)]


def expected(texts):
    counts = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            drawn = zlib.crc32(f"{doc_id}:{run}".encode())
            if drawn % 97 == 0:
                run = run[: drawn % len(run)] + run[drawn % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, rows = {}, {}
    for word, n in words.items():
        near = [w for w in words if one_edit(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 2 * n else None
        rows[word] = (n, len(near), words[best] if forms[word] else None)
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, *rows[word])
    return rows


def test_documents_lead_to_the_expected_forms(spark, scratch_dir):
    draw = random.Random(5)
    words = made_up_words(60, "eaÉst", 9)
    texts = [(i, " ".join(draw.choices(words, [1 / (k + 1) for k in range(len(words))], k=300)) + " Colour, COLOUR; colours") for i in range(40)]
    texts += [(100, None), (101, ""), (102, "½ 12 _"), (103, "stone " * 40 + "stones " * 12 + "stoness " * 4)]
    spark.createDataFrame(texts, "doc_id long, text string").repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in document_spelling_variants(spark, scratch_dir).collect()}
    assert found == expected(texts)
    assert any(form and form != root for form, root, *_ in found.values())


def test_chains_repeats_and_empty_tables(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}", 1) for i in range(21)], "word string, form string, next int")
    assert {r.root for r in roots(chain).collect()} == {"w21"}
    counts = spark.createDataFrame([("colour", 2, "x"), ("colour", 2, "x"), ("color", 9, "x"), (None, 50, "x"), ("colors", None, "x")], "word string, n long, near string")
    assert {(r.word, r.form, r.root, r.n) for r in spelling_variants(counts).collect()} == {("colour", "color", "color", 4), ("color", None, "color", 9)}
    assert spelling_variants(counts.limit(0)).count() == 0
    assert word_counts(spark.createDataFrame([(None, "A b")], "doc_id long, text string")).count() == 2
