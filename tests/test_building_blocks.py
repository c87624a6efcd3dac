"""Tests that compare medians and connected components with brute-force results."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from staymart.operators.components import connected_components
from staymart.operators.medians import count_of, compute_group_medians
from tests.rows import make_df, values


def median_or_none(numbers):
    non_null = [number for number in numbers if number is not None]
    return statistics.median(non_null) if non_null else None


@pytest.mark.parametrize("open_ended", [False, True])
def test_medians_are_exact(spark, open_ended):
    rng = random.Random(3)

    def sample_value():
        near_one = 1 + rng.random() / 1e6
        gaussian = rng.gauss(0, 9)
        return rng.choice([None, 0.0, -0.0, 1.0, near_one, gaussian])

    rows = [
        (rng.choice([None, *[0] * 40, *range(80)]), sample_value(), sample_value())
        for _ in range(600)
    ]
    rows += [(100, None, None), (101, None, 2.0), (102, 1.0, None), (102, 2.0, None)]
    groups = defaultdict(list)
    for key, *numbers in rows:
        groups[key].append(numbers)

    medians_df = compute_group_medians(
        make_df(spark, rows, "key int, x double, y double").repartition(5),
        ["key"],
        {"x": col("x"), "y": col("y")},
        {"rows": count_of()},
        open_ended=open_ended,
    )
    assert {key: aggregates for key, *aggregates in medians_df.collect()} == {
        key: [*map(median_or_none, zip(*members)), len(members)]
        for key, members in groups.items()
    }


def test_weighted_median_over_all_rows(spark):
    df = make_df(
        spark, [(1.0, 3 * 10**12), (2.0, 10**12), (9.0, 4 * 10**12)], "x double, n long"
    )
    assert values(compute_group_medians(df, [], {"x": col("x")}, weight="n"), "x") == [
        5.5
    ]


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    nodes = random.Random(4).sample(range(-(2**61), 2**61), 150)
    chain = nodes[:80]
    star = nodes[80:140]
    ring = nodes[140:149]
    isolated = nodes[149]
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[0]) for node in star),
        (isolated, isolated),
    ]
    edges += [*zip(ring, ring[1:] + ring[:1])] * 2

    components_df = connected_components(make_df(spark, edges, "a long, b long"))
    labels = values(components_df, "node", "component")
    members = defaultdict(set)
    for node, component in labels:
        members[component].add(node)
    assert max(Counter(node for node, _ in labels).values()) == 1
    assert sorted(members.values(), key=len) == [set(ring), set(star), set(chain)]
    assert all(component in nodes for component, nodes in members.items())
