"""Near-duplicate groups against brute force over all pairs."""

import random
import re

import numpy as np

from cuadre.llm.near_duplicates import SAMPLE, _joined, _may_be_similar, keep_one_of_each, near_duplicate_groups


def brute_force(rows):
    def shingles(text):
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        return i if group[i] == i else root(group[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_groups_equal_brute_force(spark):
    r = random.Random(5)
    word = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = r.choices(word, k=r.randint(1, 150))
        for _ in range(r.randint(1, 8)):
            own = [w if r.random() > 0.02 else r.choice(word) for w in base]
            texts.append(r.choice([" ", "\n", "  "]).join(own))
    rows = list(enumerate(texts, 10))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got} == brute_force(rows)
    assert all(x.kept == (x.doc_id == x.component_id) for x in got)


def test_many_edits_of_one_text_equal_brute_force(spark):
    """Edits that lie on both sides of the wanted similarity to each other."""
    r = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(w if r.random() > 0.045 else f"x{r.random()}" for w in base)) for i in range(150)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got} == brute_force(rows)


def test_samples_of_similar_sets_pass():
    r = np.random.default_rng(2)
    for size in (70, 700, 1800, 2300, 30000):
        for similarity, expected in ((0.75, True), (0.6, False)):
            both = r.choice(2**32, 2 * size, replace=False).astype(np.uint32)
            common = int(np.ceil(2 * size * similarity / (1 + similarity)))
            x, y = both[:size], np.concatenate([both[:common], both[size:2 * size - common]])
            assert _may_be_similar(np.sort(x)[:SAMPLE], np.sort(y)[:SAMPLE]) == expected


def test_odd_rows(spark, documents):
    got = sorted(map(tuple, near_duplicate_groups(documents).collect()), key=str)
    assert len(got) == documents.count()
    group = {r[0]: r[2] for r in got}
    assert group == {1: 1, 2: 1, 3: 1 if group[3] == 1 else 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, None: None, 9: 9, 10: 10}
    assert {r[0]: r[1] for r in got}[5] == 0


def test_one_of_each_stays(spark, documents):
    kept = keep_one_of_each(spark, documents, "")
    assert kept.columns == documents.columns
    assert [r.doc_id for r in kept.collect()].count(8) == 0
    assert {1, 4, 5, 6, 7, 9, 10, None} <= {r.doc_id for r in kept.collect()}


def test_texts_under_one_id_are_kept_or_dropped_one_by_one(spark):
    text = {c: " ".join(f"{c}{i}" for i in range(60)) for c in "abc"}
    rows = [(1, text["a"]), (2, text["a"] + " end"), (2, text["b"]), (3, text["c"]), (3, text["c"] + " end"), (3, text["b"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in keep_one_of_each(spark, docs, "").collect()]
    assert len(kept) == 3 and {rows[0], rows[2]} < set(kept) and len({rows[3], rows[4]} & set(kept)) == 1


def test_empty_table(spark, documents):
    assert near_duplicate_groups(documents.limit(0)).count() == 0


def test_groups_take_in_new_links(spark):
    groups = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5), (7, 5)], "node long, component long")
    links = spark.createDataFrame([(2, 7), (8, 9)], "a long, b long")
    joined = _joined(groups, links)
    assert sorted(map(tuple, joined.collect())) == [(1, 1), (2, 1), (5, 1), (6, 1), (7, 1), (8, 8), (9, 8)]
    assert _joined(groups, links.limit(0)) is groups
