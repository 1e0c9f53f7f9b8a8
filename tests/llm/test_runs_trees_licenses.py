"""Periodic runs, turn trees and licence notices against plain versions of what they find."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from zonecast.llm import turn_tree as trees
from zonecast.llm.licenses import NAMES, license_notices
from zonecast.llm.periodic import collapse, collapse_runs


def plain_runs(words: list[str]) -> list[dict]:
    """All runs, found by trying every period at every word."""
    found = []
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append({"start": start, "length": length, "period": period})
            start = end + 1
    return sorted(found, key=lambda r: (r["start"], r["period"]))


def test_runs_equal_all_periods_tried():
    draw = random.Random(5)
    texts = []
    for _ in range(600):
        words = [draw.choice("abcde"[: draw.randint(1, 5)]) for _ in range(draw.randint(0, 70))]
        if words:  # repeat one stretch to the end
            start = draw.randrange(len(words))
            period = 1 + (len(words) - start) // draw.randint(2, 9)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        texts.append(words)
    runs, kept = collapse([" ".join(t).encode() for t in texts])
    for words, found, left in zip(texts, runs, kept, strict=True):
        assert found == plain_runs(words)
        dropped = {i for r in found for i in range(r["start"] + r["period"], r["start"] + r["length"])}
        assert left.decode() == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_of_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (2, "x " * 5, 0), (2, "x\t\n" * 6, 0), (None, "a b " * 4000 + "é", 0), (3, "a b " * 6, 0)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id int, text string, runs int")).collect()
    assert sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found) == [
        (0, [(0, 8000, 2)], "a b é"), (1, [], ""), (2, [], ""), (2, [], "x x x x x"), (2, [(0, 6, 1)], "x"), (3, [(0, 6, 1)], "a b"),
    ]
    assert collapse_runs(spark.createDataFrame([], "doc_id int, text string")).collect() == []


def plain_tree(turns: dict[int, tuple]) -> Counter:
    """All starts of conversations, each compared with all others."""
    members = defaultdict(list)
    for conv_id, said in turns.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv_id)
    rows = Counter()
    for start, ids in members.items():
        below = [s for s in members if s[: len(start)] == start]
        leaf = lambda s: not any(len(o) == len(s) + 1 and o[: len(s)] == s for o in members)
        ends = ",".join(map(str, sorted(i for i in ids if turns[i] == start)))
        rows[
            min(ids), len(start), min(members[start[:-1]]) if start else None, len(ids), sum(len(s) == len(start) + 1 for s in below), sum(map(leaf, below)),
            sum((len(members[s]) - 1) * len(s[-1][1].encode()) for s in below if s), hashlib.sha256(ends.encode()).hexdigest(),
        ] += 1
    return rows


@pytest.mark.parametrize("tree_size", [2, 50_000])
def test_turn_tree_equals_all_starts_compared(spark, monkeypatch, tree_size):
    monkeypatch.setattr(trees, "TREE_SIZE", tree_size)
    draw = random.Random(3)
    # Made-up chats: many alike, some that end where others go on, two without turns, and one opening with 60 different replies.
    turns = {i: tuple((draw.choice(["user", ""]), draw.choice(["", "hm", "é"])) for _ in range(draw.randint(0, 4))) for i in range(40)}
    turns |= {100 + i: (("user", "hi"), ("assistant", f"reply {i}")) for i in range(60)} | {i: (("user", "hi"),) for i in (300, 20_300)}
    rows = [(i, n if n else None, role or None, text or None, "x") for i, said in turns.items() for n, (role, text) in enumerate(said)]
    found = trees.turn_tree(spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, key string"), spark.createDataFrame([(i,) for i in turns], "conv_id long"))
    assert Counter(map(tuple, found.collect())) == plain_tree(turns)


def test_turn_tree_of_nothing(spark):
    assert trees.turn_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []


def test_radix_tree_keeps_keys_in_order_in_every_layout():
    root = trees.Branch(b"", 0, 0)
    keys = [bytes([i, j]) for i in range(0, 256, 1) for j in (1, 200)]
    random.Random(1).shuffle(keys)
    for i, key in enumerate(keys):
        trees.insert(root, key, i, 1, key.hex())
    held = lambda b, path: ([path + b.label] if b.entry else []) + [k for c in b.ordered() for k in held(c, path + b.label)]
    assert held(root, b"") == sorted(keys) and root.members == len(keys)


#: Made-up texts that name licences or hold notices, whole, cut or reworded.
LICENSED = [
    "Released under the MIT License, not the mit-license. CC BY-NC 4.0! cc\nby",
    "GNU General Public License; gnu general\tpublic  LICENSE gnu general public licenses",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\")",
    "Redistribution and use in source and binary forms, with or without modification, are allowed provided that the following conditions are met:",
    "permission is granted to any person to copy this software, free of charge",
    "the of and copy license by", "apache license", "apachelicense", None, "", "Ünder mitÉ license",
]


def test_license_names_are_found_at_every_place(spark):
    rows = [(i % 9, t, 1) for i, t in enumerate(LICENSED)]
    expected = Counter()
    for doc_id, text, _ in rows:
        words = re.findall(r"[a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(i, n.label) for n in NAMES for i in range(len(words)) if words[i : i + len(n.text.split())] == n.text.split()]
        expected[doc_id, len(words), len(at), min(at)[0] if at else None, max(at)[0] if at else None, tuple(sorted({x for _, x in at}))] += 1
    found = license_notices(spark.createDataFrame(rows, "doc_id int, text string, row int")).collect()
    assert Counter((r.doc_id, r.n_words, r.places, r.first_word, r.last_word, tuple(r.name_labels)) for r in found) == expected
    assert all(0 <= r.score <= 1 and (r.score > 0) == bool(r.labels) for r in found)
    assert Counter(tuple(r.labels) for r in found) == Counter({(): 6, ("cc-by", "mit"): 1, ("gpl",): 1, ("mit",): 1, ("bsd",): 1, ("apache",): 1})
    assert license_notices(spark.createDataFrame([], "doc_id int, text string")).collect() == []
