"""Test that every query with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfline.registry import get_named_queries
from shelfline.sql_definitions import list_definition_names
from tests.support import CLUSTER_LIKE_SETTINGS, assert_matches_sql_definition

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_definition_names()]
ORDERED_QUERIES = {
    "best_categories",
    "best_deals",
    "discount_vs_rating",
    "hidden_gems",
    "popular_categories",
    "popular_products",
    "price_segments",
    "quality_categories",
    "rating_by_price_segment",
    "rating_distribution",
    "top_categories_by_reviews",
    "weak_categories",
}
SETTINGS_BY_DATASET = {
    "data_dir": {},
    "awkward_dir": CLUSTER_LIKE_SETTINGS,
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because each alone leaves most cores idle."""
    sessions = {dataset: spark.newSession() for dataset in SETTINGS_BY_DATASET}
    for dataset, session in sessions.items():
        for key, value in SETTINGS_BY_DATASET[dataset].items():
            session.conf.set(key, value)
    data_dirs = {
        dataset: request.getfixturevalue(dataset) for dataset in SETTINGS_BY_DATASET
    }

    def compare(name: str, catalog: str) -> None:
        result = QUERIES[name](sessions[catalog], data_dirs[catalog])
        assert_matches_sql_definition(
            result, name, data_dirs[catalog], ordered=name in ORDERED_QUERIES
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["catalog"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("catalog", SETTINGS_BY_DATASET)
def test_query_matches_sql_definition(comparisons, name, catalog):
    comparisons[name, catalog].result()
