"""The dataset manifest against a tree built row by row."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cuadre.llm import manifest as m


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves):
    """The top of some digests, and the siblings of each on the way up."""
    nodes, proofs = [(d, [i]) for i, d in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for a in range(0, len(nodes), 3):
            run = nodes[a:a + 3]
            for k, (_, own) in enumerate(run):
                for i in own:
                    proofs[i].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
            above.append((_sha("".join(d for d, _ in run)), [i for _, own in run for i in own]))
        nodes = above
    return nodes[0][0], proofs


def _expected(rows):
    groups = {}
    for group, key, digest in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, digest))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: _tree([d for *_, d in sorted(groups[g])]) for g in names}
    root, steps = _tree([tops[g][0] for g in names])
    return root, {(g, d): (tops[g][0], proof + steps[i]) for i, g in enumerate(names)
                  for (*_, d), proof in zip(sorted(groups[g]), tops[g][1])}


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_equals_a_tree_built_row_by_row(spark, monkeypatch, levels):
    monkeypatch.setattr(m, "LEVELS", levels)
    monkeypatch.setattr(m, "BLOCK", 3 ** levels)
    sizes = {None: 4, "": 1, "a": 31, "é": 2, "b.c": 10, "z": 9}
    rows = [(g, None if i == 3 else i * 7 % 31, _sha(f"{g} {i}")) for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "group string, `place` long, digest string")
    root, expected = _expected(rows)
    got = m.manifest(leaves, "group", "place").withColumn("again", m.root_from(F.col("digest"), F.col("steps"))).collect()
    assert len(got) == len(rows)
    for r in got:
        subroot, steps = expected[r.group, r.digest]
        assert (r.root, r.subroot, r.again) == (root, subroot, root)
        assert [tuple(s) for s in r.steps] == steps


def test_repeated_rows_and_none(spark):
    rows = [("s", 1, _sha("x"))] * 5
    schema = "source string, doc_id long, digest string"
    root, _ = _expected(rows)
    got = m.manifest(spark.createDataFrame(rows, schema), "source", "doc_id").collect()
    assert [r.root for r in got] == [root] * 5
    assert m.manifest(spark.createDataFrame([], schema), "source", "doc_id").collect() == []


def test_rows_that_differ_have_different_digests(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "abc"), ("", "abc"), ("-", "abc"), ("é", None)]
    got = spark.createDataFrame(rows, "x string, y string").select(
        m.row_digest([F.col("x"), F.col("y")]).alias("d")).collect()
    assert len({r.d for r in got}) == len(rows)
    assert got[5].d == _sha("2:é-")
