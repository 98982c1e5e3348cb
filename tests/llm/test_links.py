"""Tests that connected components do not depend on the number of partitions."""

import random
from collections import Counter
from unittest.mock import patch

import pytest

from shelfline.llm.support.frames import temporary_tables
from shelfline.llm.support.links import find_connected_components
from shelfline.operators.components import connected_components
from shelfline.runtime.local_rows import create_small_dataframe
from shelfline.sources.filesystem import exists
from tests.llm.support import smallest_linked
from tests.support import assert_same_rows, rows_of


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_finds_components_in_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    links = [(n, n + 1) for n in range(12)] + [(-1, leaf) for leaf in range(-40, -1)]
    links += [tuple(rng.sample(range(100, 200), 2)) for _ in range(40)]
    expected = smallest_linked({node for link in links for node in link}, links)
    component_sizes = Counter(expected.values())
    with temporary_tables() as materialize:
        actual = find_connected_components(
            create_small_dataframe(spark, [*links, (500, 500)], "a bigint, b bigint"),
            materialize,
            links_per_task,
        )
        assert_same_rows(
            rows_of(actual),
            [(node, root, component_sizes[root]) for node, root in expected.items()],
        )
    assert not any(exists(spark, path) for path in actual.inputFiles())


@pytest.mark.parametrize(
    ("links", "expected"),
    [([], []), ([(3, 2), (2, 1)], [(1, 1, 3), (2, 1, 3), (3, 1, 3)])],
)
def test_small_graphs_also_use_distributed_contraction(spark, links, expected):
    patcher = patch(
        "shelfline.llm.support.links.connected_components", wraps=connected_components
    )
    with patcher as contraction_spy, temporary_tables() as materialize:
        assert_same_rows(
            rows_of(
                find_connected_components(
                    create_small_dataframe(spark, links, "a bigint, b bigint"),
                    materialize,
                )
            ),
            expected,
        )
    contraction_spy.assert_called_once()
