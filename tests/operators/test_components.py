import random
from itertools import pairwise

from tallyhouse.operators.components import label_groups
from tests import brute_force
from tests.support import make_df


def _assert_components_match(nodes, edges):
    labelled = label_groups(
        make_df("name string", zip(nodes)),
        "name",
        make_df("a string, b string", edges),
        "name",
    )
    assert {
        name: (label, size) for name, label, size in labelled.collect()
    } == brute_force.groups(nodes, edges)


def _make_graph():
    rng = random.Random(4)
    nodes = [f"n{number}" for number in rng.sample(range(6000), 6000)]
    chain = list(pairwise(nodes[:2000]))
    star = [(nodes[2000], node) for node in nodes[2000:4000]]
    sparse = [(rng.choice(nodes[4000:]), rng.choice(nodes[4000:])) for _ in range(900)]
    return nodes, chain + star + sparse + chain[:10]


def test_labels_chains_stars_and_isolated_nodes_with_many_partitions(scattered):
    _assert_components_match(*_make_graph())


def test_labels_chains_stars_and_isolated_nodes_with_few_partitions():
    _assert_components_match(*_make_graph())


def test_labels_graph_without_edges():
    _assert_components_match(["a", "b"], [])
