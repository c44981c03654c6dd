"""Shards, packing, licences, languages, quality and web pages on small made-up rows."""

import os
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changeflow.llm.languages import train_languages, with_known_language, with_language
from changeflow.llm.licences import licence_notices
from changeflow.llm.packing import packed, packing_plan, token_pieces
from changeflow.llm.quality import resampled
from changeflow.llm.sharding import interleaved_shards
from changeflow.llm.shared import saved
from changeflow.llm.webpages import with_main_text


def test_shards_have_the_mixture_of_sources(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 5}" if i % 7 else None, "x") for i in range(1000)] + [(5, "hot", "x")] * 3
    dealt = interleaved_shards(spark.createDataFrame(rows, "doc_id long, source string, shard string"), "source", ["doc_id"], 7).collect()
    assert Counter(r.doc_id for r in dealt) == Counter(r[0] for r in rows)
    by_shard = {s: [r for r in dealt if r.shard == s] for s in range(7)}
    assert {len(v) for v in by_shard.values()} <= {143, 144}
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in by_shard.values())
    for source in {r[1] for r in rows}:
        counts = [sum(r.source == source for r in v) for v in by_shard.values()]
        assert max(counts) - min(counts) <= 2


def test_fewer_rows_than_shards(spark):
    few = spark.createDataFrame([(1, None), (2, "a")], "doc_id long, source string")
    assert len({r.shard for r in interleaved_shards(few, "source", ["doc_id"], 9).collect()}) == 2
    assert interleaved_shards(few.limit(0), "source", ["doc_id"], 9).count() == 0


def test_plan_uses_every_piece_once_and_fills_tightly():
    draw = random.Random(4)
    for capacity, n in ((50, 3000), (64, 10), (16, 500)):
        counts = Counter(min(capacity, 1 + int(draw.expovariate(3 / capacity))) for _ in range(n))
        plan = packing_plan(dict(counts), capacity)
        used = Counter()
        for group, times in plan:
            assert sum(group) <= capacity and times > 0
            for length in group:
                used[length] += times
        assert used == counts
        least = -(-sum(a * c for a, c in counts.items()) // capacity)
        assert sum(times for _, times in plan) <= least + 1


def test_pieces_round_trip_and_lie_gapless(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's  ÉTÉ\n\n", None, "", "ΣΟΦΟΣ é İx\tТЕСТ 123ab!? <|endoftext|> z", "many words " * 90, "many words " * 90, "x" * 300]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    pieces = token_pieces(documents, vocabulary, 32, with_ids=True).collect()
    whole = Tokenizer.from_file(vocabulary)
    for i, text in enumerate(texts):
        own = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in own for x in r.ids] == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.start == 32 * r.piece for r in own)
    placed = packed(saved(token_pieces(documents, vocabulary, 32)), 32).collect()
    for sequence in {r.sequence_id for r in placed}:
        at = 0
        for r in sorted((r for r in placed if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 32


def test_licence_phrases_and_notices(spark):
    texts = ["All Rights\nreserved. all rights, reserved", "CC-BY", "general public", "license all", None, "", "Licensed under the Apache License, Version 2.0.",
             "the general public license ends", "rights reserved all", "x" * 9000 + " cc by"]
    found = {r.doc_id: r for r in licence_notices(spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double").coalesce(1)).collect()}
    assert [(found[i].n_words, found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels) for i in range(len(texts))] == [
        (6, 2, 0, 3, "reserved"), (2, 1, 0, 0, "cc-by"), (2, 0, None, None, ""), (2, 0, None, None, ""), (0, 0, None, None, ""), (0, 0, None, None, ""),
        (8, 0, None, None, ""), (5, 1, 1, 1, "gpl"), (3, 0, None, None, ""), (3, 1, 1, 1, "cc-by")]
    assert found[6].labels == "apache-2.0" and found[6].score == 1.0 and found[4].score == 0.0


def made_up(language, seed, n=40):
    parts = {"en": "the ing th er wh ou", "de": "der sch ung ein ich keit", "fr": "le eau tion ment que oi", "es": "el cion ado ar que mente"}[language].split()
    draw = random.Random(f"{language}{seed}")
    return " ".join("".join(draw.choice(parts) for _ in range(draw.randint(1, 4))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rows = [(i, made_up(v, i), v) for v in ("en", "de", "fr", "es") for i in range(60)]
    known = spark.createDataFrame([*rows, (1, None, "en"), (2, "123 !", "en"), (3, "abc", None)], "doc_id long, text string, lang string")
    model = train_languages(known)
    new = [(i, made_up(v, i + 1000), v) for v in ("en", "de", "fr", "es") for i in range(40)]
    got = with_language(spark.createDataFrame([*new, (900, None, "und"), (901, "12 ?!", "und"), (902, "", "und")], "doc_id long, text string, lang string"), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)
    assert all(0 <= r.score <= 1 for r in got) and all(r.lang_pred == "und" for r in got if r.doc_id >= 900)
    assert train_languages(known.limit(0)) is None


def test_lettered_documents_stay_with_and_without_labels(spark):
    rows = [(i, made_up(v, i), v if i else None) for v in ("en", "de") for i in range(30)] + [(90, "12 ?!", None), (91, None, "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted((r.doc_id, r.lang) for r in with_known_language(documents).collect()) == sorted((i, v) for v in ("en", "de") for i in range(30))
    unlabelled = with_known_language(documents.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert len(unlabelled) == 60 and all(r.lang is None for r in unlabelled)


def test_resampling_prefers_the_target(spark):
    rows = [(i, made_up("en" if i % 2 else "de", i), False) for i in range(200)] + [(500, None, False), (501, "", False), (None, "the", False)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept boolean")
    target = documents.where("doc_id < 60 and doc_id % 2 = 1")
    got = resampled(documents, target, 0.5).collect()
    assert sum(r.kept for r in got) == round(0.5 * len(rows))
    assert sum(r.kept for r in got if r.doc_id and r.doc_id < 200 and r.doc_id % 2) >= 95


def test_main_text_of_pages(spark):
    words = made_up("en", 1, 60)
    page = ("<html><head><title>no</title><script>if (a<b) '</p>'</script></head><body><nav><ul><li><a href='/'>Home</a></ul></nav><div class='cookie-notice'>We use cookies "
            f"on this page for many good reasons</div><article><h1>Ti<b>tle</b></h1><!-- x --><p>{words} &amp;&eacute;<br>more\n text<p>last one</article>"
            "<section id='comments'><p>I liked reading this very much indeed, thank you all</p></section><footer>&copy; us</footer>")
    rows = [(i, page, "u", i) for i in range(5)] + [(9, None, None, 0), (10, "", "u", 0), (11, "<nav>menu</nav>", "u", 0)]
    got = {r.page_id: (r.text, r.n_chars) for r in with_main_text(spark.createDataFrame(rows, "page_id long, html string, url string, n_chars int")).collect()}
    wanted = f"Title {words} &é more text last one"
    assert got == {**{i: (wanted, len(wanted)) for i in range(5)}, 9: ("", 0), 10: ("", 0), 11: ("", 0)}


def test_articles_with_links_lists_tables_and_adverts_stay_whole(spark):
    """Pages made up for the test; links and list items stand in menus otherwise."""
    menu = "<ul>" + "<li><a href='/'>Menu</a></li>" * 6 + "</ul>"
    words = [made_up("en", i, 12) for i in range(6)]
    body = (f"<h1>Title</h1><p>{words[0]} <a href='/x'>linked</a> words</p><ul><li>one</li><li><a href='/y'>two</a></li></ul><p>{words[1]}</p>"
            f"<div class='advert'><p>{made_up('de', 1, 300)}</p>{menu}</div><p>{words[2]}</p><table><tr><td>1<td></td><td>2</td></tr></table>"
            f"<p>{words[3]}</p><aside>{menu}</aside><p>see <a href='/z'>here</a></p>")
    wanted = f"Title {words[0]} linked words one two {words[1]} {words[2]} 1 2 {words[3]} see here"
    frame = f"<html><body><p>Skip</p><nav>{menu}</nav>%s<footer>{menu}</footer></body></html>"
    plain = frame % f"<article><h1>Plain</h1><p>{words[4]}</p><p>{words[5]}</p></article>"
    rows = [(i, plain) for i in range(30)] + [(100 + i, frame % f"<{e}>{body}</{e}>") for i, e in enumerate(("article", "main"))]
    rows += [(102, frame.replace("<p>Skip</p>", "") % f"<div>{menu}</div><div id='text'>{body}</div><div>{menu}</div>"),
             (103, f"<body>{body}<div>{menu}</div></body>")]
    got = {r.page_id: r.text for r in with_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert got == {**{i: f"Plain {words[4]} {words[5]}" for i in range(30)}, **dict.fromkeys(range(100, 104), wanted)}


def test_inner_column_names_of_packing_and_resampling_stay_free(spark):
    names = ["place", "total", "slice", "before", "rank"]
    pieces = spark.createDataFrame([(1, 0, 5, 9), (2, 0, 7, 8)], "doc_id long, piece int, length long, ids_crc32 long")
    rows = packed(pieces.select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names]), 16).collect()
    assert sorted([r[n] for n in names] for r in rows) == [[f"{n}{i}" for n in names] for i in (1, 2)]
    documents = spark.createDataFrame([(1, "some words here", "own"), (2, None, "own")], "doc_id long, text string, noise string")
    assert [r.noise for r in resampled(documents, documents, 1.0).collect()] == ["own", "own"]
