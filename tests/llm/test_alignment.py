"""Token alignment against a plain comparison of byte ranges, on made-up texts."""

import hashlib
import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from changeflow.llm.alignment import document_token_links, token_groups, with_pair_counts
from changeflow.llm.tokens import ByteLevelEncoder, WordEncoder, byte_level_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = ["The unbelievable tokenizers", None, "", " ", "a▁b", "<s> <|endoftext|> <0x41>", "naïve Ünïcödé — 日本語\n\n\tx  y  ", "the the the " * 40,
         "a\x00b\r\n", "ÉTÉ n'est pas; don't", "The unbelievable tokenizers", "Qwxzzk! " * 5]


def expected(texts):
    whole = Tokenizer.from_file(BYTES)
    whole.encode_special_tokens = True
    spelled, pieces = byte_level_tokens(whole), SentencePieceProcessor(model_file=PIECES)
    rows, counts = [], Counter()
    for text in texts:
        a = whole.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        of_b = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        of_a = [spelled[i] for i in a]
        if not text or b"".join(of_a) != (" " + text).encode() or b"".join(of_b) != (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        ends_a, ends_b = np.cumsum([len(t) for t in of_a]), np.cumsum([len(t) for t in of_b])
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                 if max(ends_a[i] - len(of_a[i]), ends_b[j] - len(of_b[j])) < min(ends_a[i], ends_b[j])]
        groups, before = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append("|".join(",".join(str(x) for x, e in zip(ids, ends) if before < e <= end) for ids, ends in ((a, ends_a), (b, ends_b))))
            before = end
        counts.update(links)
        rows.append((a, b, groups, links))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), ";".join(groups))
            for a, b, groups, links in rows]


def test_groups_and_counts_equal_a_plain_comparison(spark):
    documents = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, n_a string").repartition(3)
    aligned = token_groups(documents, BYTES, PIECES)
    for frequent in (500_000, 20, 0):
        found = {r.doc_id: r for r in with_pair_counts(aligned, frequent).collect()}
        assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for _, r in sorted(found.items())] == expected(TEXTS)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    documents = spark.createDataFrame([(None, "one text"), (None, "one text"), (7, None)], "doc_id long, text string")
    rows = with_pair_counts(token_groups(documents, BYTES, PIECES)).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in rows) == [(0, 2, 4), (0, 2, 4), (7, 0, 0)]
    assert with_pair_counts(token_groups(documents.limit(0), BYTES, PIECES)).count() == 0


def test_query_keeps_a_digest_of_the_groups(spark, scratch_dir):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r.groups_sha256 for r in document_token_links(spark, scratch_dir).collect()}
    assert [found[i] for i in range(len(TEXTS))] == [hashlib.sha256(e[-1].encode()).hexdigest() if e[-1] else "" for e in expected(TEXTS)]


def test_fast_encoders_equal_the_library():
    texts = [t for t in TEXTS if t] + ["ΣΟΦΟΣ é İx\tТЕСТ 123ab!? <|endoftext|> z", "x\x1cy\x85z\xa0", "é ́e", " " * 150_000 + "x"]
    with open(BYTES, encoding="utf-8") as a, open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as b:
        encoders = [ByteLevelEncoder(a.read()), WordEncoder(b.read())]
    for encoder in encoders:
        for text in texts:
            assert encoder.encode(text).tolist() == encoder.whole.encode(text, add_special_tokens=False).ids
