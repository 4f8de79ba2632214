"""Removal of repeated passages against a search of all strings; all texts are made up."""

from __future__ import annotations

import random

import pytest

from meterlytics.llm import repeated_passages

LENGTH = 24


def _prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ka", "lo", "mi", "ter", "un", "ze"], k=draw.randint(1, 4))) for _ in range(n))


def _expected(rows: list[tuple], keep_first: bool) -> list[tuple]:
    texts = sorted((k is None, k or 0, (t or "").encode()) for k, t in rows)
    places: dict = {}
    for doc, (*_, text) in enumerate(texts):
        for i in range(len(text) - LENGTH + 1):
            places.setdefault(text[i : i + LENGTH], []).append((doc, i))
    found = []
    for doc, (no_key, key, text) in enumerate(texts):
        covered = bytearray(len(text))
        for i in range(len(text) - LENGTH + 1):
            at = places[text[i : i + LENGTH]]
            if at[0] < (doc, i) if keep_first else len(at) > 1:
                covered[i : i + LENGTH] = b"\1" * LENGTH
        rest = bytes(b for b, gone in zip(text, covered) if not gone)
        found.append((None if no_key else key, rest, sum(covered), len([run for run in bytes(covered).split(b"\0") if run])))
    return found


def _corpus() -> list[tuple]:
    draw, passages = random.Random(8), [_prose(i, 12) for i in range(5)]
    texts = [" ".join([_prose(100 + i, 15), draw.choice(passages), _prose(200 + i, 9)]) for i in range(60)]
    family = _prose(7, 60).split()
    for i in range(40):
        texts.append(" ".join(family[: draw.randrange(60)] + [f"new{i}"] + family[draw.randrange(60) :]))
    odd = [None, "", "short", "ab" * 400, "x" * 500, "line of a menu\n" * 9, "é中😀" * 30, texts[0], texts[0], "\0" * 60]
    return list(enumerate(texts + odd)) + [(None, texts[3])]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("sorted_bytes", [500, 1 << 20])
def test_rests_equal_a_search_of_all_strings(spark, monkeypatch, keep_first, sorted_bytes):
    monkeypatch.setattr(repeated_passages, "SORTED_BYTES", sorted_bytes)
    rows = _corpus()
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "doc_id long, text string, start string, tag string")
    got = repeated_passages.without_repeats(docs, length=LENGTH, keep_first=keep_first).select("doc_id", "rest", "n_removed", "n_spans").collect()
    assert sorted((str(r[0]), bytes(r[1]), *r[2:]) for r in got) == sorted((str(r[0]), *r[1:]) for r in _expected(rows, keep_first))


def test_long_texts_are_searched_across_pieces(spark):
    text = _prose(1, 40_000)
    rows = [(1, text), (2, _prose(2, 9) + "1" + text[150_000:150_300] + "2" + _prose(3, 9))]
    got = {r.doc_id: r for r in repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_removed, got[2].n_removed, got[2].n_spans) == (0, 300, 1)
    assert bytes(got[1].rest).decode() == text


def test_an_empty_table_gives_no_rows(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
