"""The Merkle manifest against a tree built in plain Python; all rows are made up."""

from __future__ import annotations

import hashlib

import pytest

from meterlytics.llm.merkle_manifest import verified

SCHEMA = "id long, part string, text string, seen string, tree string, hash string"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*fields) -> str:
    return _hash("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _climb(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of some hashes, and for each the siblings before and after it at every level."""
    siblings, members = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [hashes[i : i + 3] for i in range(0, len(hashes), 3)]
        for i, below in enumerate(members):
            run = runs[i // 3]
            for leaf in below:
                siblings[leaf].append(("".join(run[: i % 3]), "".join(run[i % 3 + 1 :])))
        hashes = [_hash("".join(run)) for run in runs]
        members = [sum(members[i : i + 3], []) for i in range(0, len(members), 3)]
    return hashes[0], siblings


def _expected(rows: list[tuple]) -> list[tuple]:
    if not rows:
        return []
    parts: dict = {}
    for key, part, text, seen, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(*r[:3]))):
        parts.setdefault(part, []).append((key, _leaf(key, part, text), _leaf(key, part, seen)))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = [_climb([leaf for _, leaf, _ in parts[name]]) for name in names]
    root, above = _climb([subroot for subroot, _ in trees])
    found = []
    for name, (subroot, siblings), top in zip(names, trees, above):
        for (key, leaf, folded), own in zip(parts[name], siblings):
            for before, after in own + top:
                folded = _hash(before + folded + after)
            found.append((key, leaf, subroot, root, _hash("".join(b + a for b, a in own + top)), folded, folded == root))
    return found


def _rows(sizes: dict) -> list[tuple]:
    rows = [(i, part, f"text {i}", f"text {i}", "x", "y") for part, size in sizes.items() for i in range(size)]
    return [(*r[:3], "changed", *r[4:]) if i % 7 == 2 else r for i, r in enumerate(rows)]


ODD = [(None, None, None, None, None, None), (None, "é", "", "", "x", "y"), (5, "é", "same", "same", "x", "y"), (5, "é", "same", "same", "x", "y")]


@pytest.mark.parametrize("rows", [[], _rows({"a": 1}), _rows({"only": 40}), _rows({"b": 1, "a": 3, "B": 4, "": 28, "c": 2}) + ODD], ids=["empty", "one row", "one part", "odd rows"])
def test_proofs_equal_a_tree_built_in_python(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    got = verified(table, ["id", "part", "text"], {"text": "seen"}, part="part", order="id").collect()
    order = lambda row: (str(row[0]), *row[1:])
    assert sorted(map(tuple, got), key=order) == sorted(_expected(rows), key=order)


def test_only_altered_rows_miss_the_root(spark):
    rows = _rows({"a": 30, "b": 5})
    got = verified(spark.createDataFrame(rows, SCHEMA), ["id", "part", "text"], {"text": "seen"}, part="part", order="id").collect()
    assert sum(not r.verified for r in got) == sum(r[2] != r[3] for r in rows) == 5
