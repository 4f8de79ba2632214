"""The filter audit against running the filters one after the other; all texts are made up."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from meterlytics.llm import filter_audit


def _replayed(rows: list[tuple[str, str, int, int]], names: str) -> dict:
    """Run the filters over rows (part, failures, good, toxic) in every order."""
    found = {}
    for part in {r[0] for r in rows}:
        mine, steps, total = [r for r in rows if r[0] == part], {}, dict.fromkeys(names, 0)
        for order in permutations(names):
            left = mine
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                total[name] += len(gone)
                redundant = sum(name in r[1] for r in mine) - len(gone)
                steps["".join(order), step] = (len(left), len(gone), redundant, sum(r[1] == name for r in mine), sum(r[2] for r in gone), sum(r[3] for r in gone))
        found |= {(part, *key): (*values, total[key[0][key[1] - 1]]) for key, values in steps.items()}
    return found


def test_every_order_equals_running_the_filters(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["de", "en", None]), draw.randrange(32), draw.randrange(2), draw.randrange(2)) for _ in range(300)] + [("one", 0, 1, 0)]
    table = spark.createDataFrame(rows, "lang string, failures int, good int, toxic int")
    got = filter_audit.audited(table, "lang", F.col("good") == 1, F.col("toxic") == 1).collect()
    named = [(lang or "", "".join(n for k, n in enumerate("ABCDE") if bits >> k & 1), good, toxic) for lang, bits, good, toxic in rows]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == _replayed(named, "ABCDE") and len(got) == 4 * 600
    assert filter_audit.audited(table.limit(0), "lang", F.lit(True), F.lit(True)).collect() == []


def test_texts_fail_by_words_capitals_symbols_and_earlier_copies(spark):
    good = " ".join(f"w{i}" for i in range(100))
    texts = [(1, good, 0), (2, good[:-4], 1), (3, good + " w1" * 26, 2), (4, good + "A" * 60, 4), (5, good + "|", 8), (9, good, 16), (9, good, 16)]
    texts += [(6, None, 1), (7, "", 17), (None, good, 0), (8, "é　É" + "\n" * 9, 1), (10, "Ab", 5)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in texts], "doc_id long, text string, failures string")
    got = filter_audit.with_failures(docs).select("doc_id", "failures").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, bits) for i, _, bits in texts), key=str)


def test_removal_step_is_the_first_failing_filter():
    failures, positions = np.array([[True, False, True], [False] * 3]), np.array([[2], [0], [1]])
    assert filter_audit.removal_steps(failures, positions).tolist() == [[1.0], [np.inf]]
