"""The tree of openings against one that is built in a dictionary."""

import hashlib
import random

import numpy as np
import pytest

from cuadre.llm import prefix_trie as p

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _expected(rows, silent=()):
    convs = {c: [] for c in silent}
    for c, turn, role, text, _ in rows:
        convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in convs.items()}
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    children = {n: 0 for n in members}
    for n in members:
        if n:
            children[n[:-1]] += 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for n, own in members.items():
        for d in range(len(n) + 1):
            leaves[n[:d]] += not children[n]
            saved[n[:d]] += (len(own) - 1) * len(n[-1][1].encode()) if n else 0
    return sorted((min(own), len(n), min(members[n[:-1]]) if n else -1, len(own), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(str(c) for c in sorted(own) if convs[c] == n).encode()).hexdigest())
                  for n, own in members.items())


def _found(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


@pytest.mark.parametrize("band", [3, 4096])
def test_equals_a_dictionary(spark, monkeypatch, band):
    # Invented turns: few different ones, so that openings meet; some are NULL, repeated or long.
    monkeypatch.setattr(p, "BAND", band)
    monkeypatch.setattr(p, "SHARD_ROWS", 40)
    rng = random.Random(5)
    texts = ["hello", "", None, "ça va", "x" * 3000]
    rows = [(c, rng.choice([None, t, t]), rng.choice(["user", None]), rng.choice(texts), "clash")
            for c in range(3, 33) for t in range(rng.choice([1, 2, 5, 14]))]
    rows += [(40 + i, t, "user", "same", None) for i in range(9) for t in range(8)] + rows[:4]
    turns = spark.createDataFrame(rows, SCHEMA)
    silent = spark.createDataFrame([(1,), (3,), (90,)], "conv_id long")
    assert _found(p.prefix_trie(turns, silent)) == _expected(rows, (1, 3, 90))


def test_no_conversations(spark):
    turns = spark.createDataFrame([(None, 1, "user", "text without a conversation", None)], SCHEMA)
    assert p.prefix_trie(turns).collect() == [] == p.prefix_trie(turns.limit(0)).collect()


def test_slots_are_distinct_and_checked():
    rng = np.random.default_rng(1)
    a, b = np.arange(5000), rng.integers(-9, 9, 5000)
    slots = p.SlotTable(a, b)
    assert sorted(slots.find(a, b)) == list(range(5000))
    assert (slots.find(a, b + 100) == -1).all()
