"""Store components found by repeated linking, on a hand-made graph."""

import random

import pytest

from cuadre.operators.components import connected_components
from cuadre.plans import pos_analytics
from tables import write_tables


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    # Made-up stores and sellers: 1-2 and 2-3 are linked by different
    # sellers, 4 is alone, 5-6 are linked, 99 is not a store.
    stores = [(i, f"S{i}", f"Store {i}", "HN", "store", "R", "HNL") for i in range(1, 7)]
    users = [
        (10, 1, "a", None, None, [2, 1], "HN"),
        (11, 1, "b", None, None, [3, 2, 2], "HN"),
        (12, 1, "c", None, None, [6, 5, 99], "HN"),
        (13, 1, "d", None, None, [], "HN"),
        (14, 1, "e", None, None, None, "HN"),
        (15, 1, "f", None, None, [99], "HN"),
    ]
    return write_tables(spark, str(tmp_path_factory.mktemp("graph")), {"pos_config": stores, "app_user": users})


def test_components(spark, root):
    got = {r.store_id: (r.component, r.size, r.sellers)
           for r in pos_analytics.seller_branch_components(spark, root).collect()}
    assert got == {1: (1, 3, 2), 2: (1, 3, 2), 3: (1, 3, 2), 4: (4, 1, 0), 5: (5, 2, 1), 6: (5, 2, 1)}


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 100).selectExpr("id as a", "id + 1 as b")
    links = links.union(spark.createDataFrame([(200, 201), (7, 7), (300, None)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 101)} | {200: 200, 201: 200}


def test_shuffled_chain_is_one_component(spark):
    order = random.Random(3).sample(range(1000), 150)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r.component for r in connected_components(links).collect()} == {min(order)}


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
