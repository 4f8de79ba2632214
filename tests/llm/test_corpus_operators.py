"""Corpus operators against brute force, round trips and held-out rows.

All texts, pages and labels are made up for the tests: random words of a few syllables.
"""

from __future__ import annotations

import os
import random
import re
import tempfile
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from meterlytics.llm import byte_bpe, decontamination, html_extraction, near_duplicates, neural_lm
from meterlytics.llm import quality_rules, quality_votes, shard_tree, token_files, url_filter

ODD_TEXTS = [None, "", " \n\t ", "one", "Ünï çödé 中文 😀\x1c\u3000", "a  b\n\n c's 12３ ***", "ab" * 30_000]


def _prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ka", "lo", "mi", "ter", "un", "ze"], k=draw.randint(1, 4))) for _ in range(n))


def _docs(spark, texts):
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _runs(text, width=5):
    words = _words((text or "").lower())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.tokenizer_file())


def test_encoding_equals_the_tokenizer_library_and_decodes_again(spark, ranks):
    known = tiktoken.Encoding("known", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(5)
    mixed = ["".join(draw.choices(["a", "th", " ", "  ", "\n", "é", "'ll", "7", "中", "!!", "\x85", "=" * 20], k=50)) for _ in range(200)]
    coded = byte_bpe.decode(byte_bpe.encode(_docs(spark, ODD_TEXTS + mixed), ranks), ranks)
    for row in coded.collect():
        text = row.text or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == known.encode_ordinary(text)
        assert row.decoded == text.encode()


def test_one_pass_gives_the_same_tokens_and_bytes(spark, ranks):
    docs = _docs(spark, ODD_TEXTS)
    both = byte_bpe.round_trip(docs, ranks)
    assert sorted(both.collect()) == sorted(byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect())
    assert byte_bpe.round_trip(docs.limit(0), ranks).collect() == []


def test_language_model_counts_exactly_and_beats_word_frequencies_on_held_out_texts(spark):
    kinds = [["sun", "moon", "star"], ["salt", "bread", "milk"]]
    draw = random.Random(2)
    texts = ODD_TEXTS + [" ".join(draw.choices(kinds[i % 2], k=60)) for i in range(200)]
    docs = _docs(spark, texts).withColumn("is_training", F.col("doc_id") % 5 != 1)
    rows = neural_lm.scored(docs, "is_training").collect()
    def tokens(text):
        return [*_words((text or "").lower() if (text or "").isascii() else text), "\n"]

    seen = Counter(t for i, text in enumerate(texts) if i % 5 != 1 for t in tokens(text))
    every = sum(seen.values())
    assert len(rows) == len(texts)
    for row in rows:
        found = tokens(texts[row.doc_id])
        base = sum(np.log10((seen[t] + 0.5) / (every + 0.5 * (len(seen) + 1))) for t in found)
        assert row.train_tokens == every and row.n_tokens == len(found)
        if row.doc_id != 4:  # its capitals beyond A-Z stay as they are
            assert row.n_known == sum(seen[t] > 0 for t in found) and row.base_score == pytest.approx(base)
    held_out = [r for r in rows if r.doc_id % 5 == 1 and r.doc_id >= len(ODD_TEXTS)]
    assert all(r.score > r.base_score for r in held_out)


def test_language_model_probabilities_sum_to_one():
    pairs = np.random.default_rng(1).integers(0, 9, (20, 20)).astype(float)
    assert np.exp(neural_lm.train(pairs)).sum(axis=1) == pytest.approx(np.ones(20))


def test_url_rules_decide_first_and_the_model_judges_the_rest(spark):
    good = [f"https://news{i}.plain.example.org/en/{i}" for i in range(60)]
    bad = [f"http://casino-{i}.example.org/en/{i}" for i in range(60)]
    odd = [None, "", "no scheme", "HTTP://WWW.Example.COM/en/a?b#c", "http://x.net/fr/1", "http://x.net?q=/es/", "a://b.com/x"]
    pages = spark.createDataFrame(list(enumerate(good + bad + odd)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judged(pages, "page_id").collect()}
    assert len(got) == len(pages.collect())
    assert {got[i].verdict for i in range(60)} == {"allow"} and {got[i].verdict for i in range(60, 120)} == {"block"}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(120, 127)] == [
        ("", "", None),
        ("", "", None),
        ("", "", None),
        ("www.example.com", "/en/a", "www.example.com/en/"),
        ("x.net", "/fr/1", "net/fr/"),
        ("x.net", "", None),
        ("b.com", "/x", "com/"),
    ]


def test_a_new_shard_takes_rows_only_into_itself_and_slots_have_no_gap(spark):
    tree = shard_tree.even_tree(2, 3, 4)
    keys = spark.range(20_000).select(F.when(F.col("id") > 2, F.col("id")).alias("key"))
    placed = keys.select("key", shard_tree.shard_of(F.col("key"), tree).alias("shard"), shard_tree.shard_of(F.col("key"), shard_tree.grown(tree)).alias("to"))
    rows = shard_tree.with_slots(placed, ["key"]).collect()
    assert {r.to for r in rows if r.to != r.shard} == {24}
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 24 and max(sizes.values()) < 1.25 * min(sizes.values())
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}


@pytest.mark.parametrize("block_bytes", [4, 64, 1 << 20])
def test_token_files_are_counted_whole_across_blocks(spark, block_bytes):
    folder, draw, expected = tempfile.mkdtemp(), random.Random(3), {}
    for name, last in (("a", True), ("b", False), ("empty", True)):
        lengths = [] if name == "empty" else [draw.choice([0, 1, 5, 90]) for _ in range(30)] + [7]
        ids = [i for n in lengths for i in [1] * n + [9]]
        np.array(ids if last else ids[:-1], "<u2").tofile(os.path.join(folder, name))
        expected |= {(name, i): n for i, n in enumerate(lengths)}
    rows = token_files.document_lengths(token_files.token_files(spark, folder), 9, block_bytes=block_bytes).collect()
    assert {(os.path.basename(r.path), r.document): r.n_tokens for r in rows} == expected


def test_benchmark_search_equals_exact_containment(spark):
    items = [_prose(i, 20 + i) for i in range(12)] + [None, "", "one", _prose(1, 21)]
    part = " ".join(items[5].split()[:20])
    texts = ODD_TEXTS + [_prose(99, 3000) + " " + items[3].upper() + " " + _prose(98, 50), _prose(97, 9) + " " + part, items[1], items[1]]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contained_items(_docs(spark, texts), table).collect()}
    sets = [_runs(item) for item in items]
    expected = {(i, j) for i, t in enumerate(texts) for j, s in enumerate(sets) if s and 100 * len(s & _runs(t)) >= 75 * len(s)}
    assert got == expected and len(got) >= 6


def test_pages_give_their_article_and_nothing_else(spark):
    article = "<h1>T &amp; t</h1><p>First <b>one</b>,\n two<br>three<p>Second&nbsp;part &lt;p&gt;</p><div class='ad-box'>Buy</div><form>Name</form>"
    menu = "<header>Site</header><nav><a href=x>Home</a></nav><div id=cookie-notice>We use cookies</div><aside>More</aside>"
    page = f"<html><script>var t='<p>no</p>';</script><body>{menu}<article>{article}</article><div class='comments'><p>Nice!</p></div><footer>End</footer>"
    rows = [(1, "http://h.org/a", page), (2, "http://h.org/b", page[:-40]), (3, None, None), (4, "x", ""), (5, "http://h.org/c", "plain < text")]
    got = dict(html_extraction.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    main = "T & t\n\nFirst one, two three\n\nSecond part <p>"
    assert got == {1: main, 2: main, 3: "", 4: "", 5: "plain < text"}


def _article(source):
    page = html_extraction.parse(source)
    return html_extraction.article_text(page, html_extraction.main_path(page))


def test_names_like_noise_keep_headings_wrappers_and_words_of_the_article():
    text = _prose(1, 60)
    assert _article(f"<article><header class='entry-header'><h1>Title</h1></header><p>{text}</article>") == f"Title\n\n{text}"
    assert _article(f"<div class='post-header'><h1>Title</h1></div><p>{text}") == f"Title\n\n{text}"
    assert _article(f"<div class='header-fixed'><p>{text}</p></div>") == text
    assert _article(f"<div class='nav sidebar'><main><p>{text}</p></main></div><div class='site-header'>Site</div>") == text
    assert _article(f"<article><p>{text}</p><p class='share-price'>Up</p><div class='share-buttons'>Send</div></article>") == f"{text}\n\nUp"
    assert _article(f"<article><p>a<svg/>b</p><svg><text>no</text></svg><p>{text}</p></article>") == f"ab\n\n{text}"
    comments = f"<div class='comment-list'><article><p>{text}</p></article><article><p>{text}</p></article></div>"
    assert _article(f"<article><p>{text}</p></article>{comments}") == text


@pytest.mark.parametrize("source,n_chars", [("<div>a" * 100_000, 299_998), ("<b>a" * 50_000 + "</b></i>" * 50_000, 50_000), ("<p>a<i>" * 50_000, 149_998)])
def test_unclosed_tags_take_time_in_proportion(source, n_chars):
    started = time.process_time()
    assert sum(len(block) + 2 for _, block in html_extraction.parse(source).blocks) - 2 == n_chars
    assert time.process_time() - started < 20


def test_articles_stay_whole_around_a_long_part_and_on_hosts_with_two_templates(spark):
    long, short = _prose(1, 200), _prose(2, 30)
    body = f"<h1>Title</h1><p>Lead</p><div class=body><p>{long}</p></div>"
    sections = f"<section><p>{short}</p></section><section class=b><p>{long}</p></section>"
    teaser = f"<div class=teaser><p>Teaser</p></div><div class=story><p>{long}</p><p>{short}</p></div>"
    sources = [f"<body><article>{body}</article>", f"<body><div class=page>{body}</div>", f"<body><main>{sections}</main>", f"<body>{teaser}"]
    rows = [(i, f"http://h{i}.org/a", source) for i, source in enumerate(sources)]
    rows += [(i, "http://h3.org/b", f"<body><div class=teaser><p>{long}</p></div>") for i in range(4, 8)]
    got = dict(html_extraction.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    whole = f"Title\n\nLead\n\n{long}"
    assert [got[0], got[1], got[2]] == [whole, whole, f"{short}\n\n{long}"]
    assert got[3].endswith(f"{long}\n\n{short}")


def test_near_duplicate_groups_equal_a_search_of_all_pairs(spark):
    draw = random.Random(4)
    texts = list(ODD_TEXTS) + ["a b c", "A  b\nc", "a b"]
    for family in range(12):
        words = _prose(family, 80).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(draw.choice([0, 1, 2, 4])):
                copy[draw.randrange(len(copy))] = "new" + str(draw.random())
            texts.append(" ".join(copy))
    sets, roots = [_runs(t) for t in texts], list(range(len(texts)))
    for i, left in enumerate(sets):
        for j in range(i):
            if left and sets[j] and 100 * len(left & sets[j]) >= 75 * len(left | sets[j]):
                old, new = max(roots[i], roots[j]), min(roots[i], roots[j])
                roots = [new if r == old else r for r in roots]
    got = near_duplicates.grouped(_docs(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(roots))
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in enumerate(sets)}


def test_one_row_of_each_group_stays_with_repeated_and_null_ids(spark):
    same, other, third, alone = (_prose(i, 40) for i in range(4))
    rows = [(7, same), (7, same), (None, other), (None, other), (1, third), (2, third), (2, alone), (None, same), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(7, same), (None, other), (1, third), (2, alone), (9, None)])


def _folder(spark, tmp_path, docs, items, labels) -> str:
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_leaking_rows_go_and_rows_that_share_their_id_stay(spark, tmp_path):
    item, nameless, clean, other = (_prose(i, 30) for i in range(4))
    docs = [(None, f"a {item} b"), (1, f"a {nameless} b"), (1, clean), (None, other), (2, None), (3, "")]
    folder = _folder(spark, tmp_path, [], [(7, item), (None, nameless), (8, None)], [])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(docs, "doc_id long, text string"), folder).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, clean), (None, other), (2, None), (3, "")])


def test_the_pipeline_filters_and_encodes_small_and_empty_tables(spark, tmp_path, ranks):
    good = [_prose(i, 60) + "." for i in range(40)]
    bad = [" ".join(w.upper() + "!!" for w in _prose(100 + i, 60).split()) for i in range(40)]
    texts = good + bad + [good[0], good[1] + " more", f"{good[2]} {_prose(99, 30)} {_prose(98, 60)}", None, ""]
    docs = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)] + [(None, good[3], "en", "s", 9)]
    labels = [(i, int(i < 40), 0) for i in range(80)]
    tokens = corpus_pipeline.run(spark, _folder(spark, tmp_path / "small", docs, [(1, _prose(99, 30))], labels)).collect()
    assert sorted(r.doc_id for r in tokens) == list(range(40))
    known = tiktoken.Encoding("known", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in tokens} == {i: known.encode_ordinary(t) for i, t in enumerate(good)}
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path / "empty", [], [], [])).collect() == []


def test_similar_pairs_are_found_among_many_texts_just_below_the_threshold(spark):
    # Made-up texts: one long passage that all share, and an ending that only two texts share in part.
    passage, texts = _prose(1, 164), []
    for pair in range(1500):
        shared = " ".join(f"s{pair}x{i}" for i in range(10))
        texts += [" ".join([passage, shared, *(f"{side}{pair}x{i}" for i in range(26))]) for side in "ab"]
    sets = [_runs(t) for t in texts]
    assert 100 * len(sets[0] & sets[1]) >= 75 * len(sets[0] | sets[1]) and 100 * len(sets[0] & sets[2]) < 75 * len(sets[0] | sets[2])
    got = near_duplicates.grouped(_docs(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(len(texts))}


def test_votes_find_held_out_junk(spark):
    texts = [_prose(i, 60) if i % 3 else " ".join(w.upper() + "!!" for w in _prose(i, 60).split()) for i in range(300)] + ODD_TEXTS
    docs = _docs(spark, texts)
    labels = docs.filter("doc_id < 300").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    votes = quality_votes.fit(docs, labels.filter("doc_id % 5 > 0").unionByName(labels.limit(3)))
    scores = {r.doc_id: r.score for r in quality_votes.with_score(docs, votes).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= quality_votes.ACCEPT_FROM) == (i % 3 > 0) for i in range(0, 300, 5))
    unlabelled = quality_votes.with_score(docs, quality_votes.fit(docs, labels.limit(0)))
    assert {r.score for r in unlabelled.select("score").collect()} == {0.5}


def test_rule_counts_equal_brute_force_and_bad_lines_are_removed(spark):
    clean, menu = _prose(1, 40) + ".", "Home | News | Shop | Help | About | Login"
    texts = ODD_TEXTS + [clean, clean + "\n" + menu, "\n".join([menu + str(i) for i in range(9)] + [clean[:60]]), clean + "\n" + clean, "x y " * 40]
    rows = _docs(spark, texts).select("doc_id", quality_rules.judgement(F.col("text")).alias("j")).select("doc_id", "j.*").collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        words, lines = _words(text), [line for line in text.split("\n") if _words(line)]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        counts = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert counts == (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    first = len(ODD_TEXTS)
    verdicts = {row.doc_id - first: row.kept for row in rows}
    assert [verdicts[i] for i in range(5)] == [True, True, False, False, False]
    assert next(r for r in rows if r.doc_id == first + 1).clean_text == clean


def test_menus_and_notices_are_removed_and_prose_stays(spark):
    prose = _prose(1, 30) + ".\nA short line.\nHeading\n" + _prose(2, 30) + ", and/or so - " + _prose(3, 9) + "."
    names = ["Home", "Latest news", "Shop", "Über uns", "Help", "Log in"]
    rows = [mark.join(names) for mark in (" | ", " · ", " / ", "/", " → ", " > ", " - ", "   ", "\t")]
    notices = ["Alle Rechte vorbehalten.", "Tous droits réservés.", "Todos los derechos reservados.", "All rights reserved."]
    removed = ["\n".join(names), "\n\n".join(names), "\r\n".join(names), *rows, *notices]
    menu = "\n".join(f"Link {i}" for i in range(20_000))
    texts = [f"{prose}\n{part}" for part in removed] + [f"{part}\n{prose}" for part in removed] + [menu, prose]
    found = _docs(spark, texts).select("doc_id", quality_rules.judgement(F.col("text")).alias("j")).select("doc_id", "j.*").collect()
    got = {r.doc_id: (r.clean_text, r.kept) for r in found}
    assert got.pop(len(texts) - 2) == ("", False)
    assert set(got.values()) == {(prose, True)}


def test_articles_that_mention_a_notice_stay_whole(spark):
    mentions = ["the new privacy policy of the town", "code licensed under a free licence", "the terms of use changed"]
    articles = [f"{_prose(i, 80)} {mention} {_prose(i + 9, 80)}." for i, mention in enumerate(mentions)]
    notices = ["© 2024 Example Ltd. All rights reserved.", "Please enable JavaScript to view this page.", "By using this site you accept our Terms of Use and Privacy Policy."]
    texts = articles + [f"{article}\n{notice}" for article, notice in zip(articles, notices)]
    found = _docs(spark, texts).select("doc_id", quality_rules.judgement(F.col("text")).alias("j")).select("doc_id", "j.*").collect()
    assert {r.doc_id: (r.clean_text, r.kept) for r in found} == {i: (articles[i % 3], True) for i in range(6)}


def test_operators_take_empty_tables(spark, ranks):
    docs = _docs(spark, []).withColumn("is_training", F.lit(True))
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    empty = [
        byte_bpe.encode(docs, ranks),
        neural_lm.scored(docs, "is_training"),
        url_filter.judged(pages, "page_id"),
        decontamination.contained_items(docs, items),
        html_extraction.extracted(pages),
        near_duplicates.grouped(docs),
        quality_votes.with_score(docs, quality_votes.fit(docs, docs.withColumn("quality", F.lit(1)))),
    ]
    assert [df.count() for df in empty] == [0] * len(empty)


def test_bits_never_differ_more_than_the_sets_and_tell_unlike_ones_apart():
    draw = np.random.default_rng(3)
    for size in (1, 5, 60, 300, 5000):
        for other in (size, max(1, size * 4 // 5), 3 * size):
            runs = draw.integers(0, 1 << 63, size + other, np.uint64)
            for shared in (0, size // 2, size):
                left, right = np.unique(runs[:size]), np.unique(runs[size - shared : size - shared + other])
                differ = near_duplicates.differing_bits(near_duplicates.parity_bits(left), near_duplicates.parity_bits(right))
                assert differ <= len(np.setxor1d(left, right))
                if shared == 0 and size >= 60 and other <= size:
                    assert 175 * differ > 25 * (size + other)
