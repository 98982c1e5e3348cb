"""Publish the merchandising report and the dashboard table."""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from shelfline.insights import categories, dashboard, platform, products
from shelfline.operators.selection import union_all
from shelfline.runtime.actions import map_concurrently
from shelfline.sources.tables import Warehouse, overwrite_parquet


class ReportSection(NamedTuple):
    """A report query and the label and value columns that summarize each row of its result."""

    answer: Callable[[Warehouse], DataFrame]
    label: str | None
    value: str


REPORT_SECTIONS = {
    "platform_overview": ReportSection(
        lambda w: platform.compute_overview(w.fact, w.categories),
        None,
        "total_products",
    ),
    "best_categories": ReportSection(
        lambda w: categories.get_best_rated(
            categories.build_scorecard(w.fact, w.categories)
        ),
        "category",
        "avg_rating",
    ),
    "best_deals": ReportSection(
        lambda w: products.best_deals(w.fact, w.products, w.categories),
        "product_name",
        "value_score",
    ),
    "popular_categories": ReportSection(
        lambda w: categories.get_top_paths_by_product_count(w.bridge, w.categories),
        "category_path",
        "total_products",
    ),
    "rating_distribution": ReportSection(
        lambda w: categories.rating_distribution(w.fact, w.categories),
        "cat_leaf",
        "product_count",
    ),
    "discount_vs_rating": ReportSection(
        lambda w: platform.discount_vs_rating(w.fact),
        "discount_range",
        "average_rating",
    ),
    "popular_products": ReportSection(
        lambda w: products.get_most_reviewed_products(w.fact, w.products),
        "product_name",
        "rating_count",
    ),
    "hidden_gems": ReportSection(
        lambda w: products.hidden_gems(w.fact, w.products, w.categories),
        "product_name",
        "value_index",
    ),
    "price_segments": ReportSection(
        lambda w: platform.price_segments(w.fact), "price_segment", "avg_rating"
    ),
    "quality_categories": ReportSection(
        lambda w: categories.get_highest_quality(w.fact, w.categories),
        "category",
        "pct_high_rated",
    ),
}


def publish_report(warehouse: Warehouse, output_dir: str) -> dict[str, DataFrame]:
    """Write one table per report section, overwriting previous output, and return the tables by name.

    Row order is not guaranteed on read, so each table gets a 1-based `position` column.
    """

    def publish_section(name: str) -> DataFrame:
        # Each result is a single row or a sorted top-N, so it has one partition and these IDs are consecutive.
        position = (monotonically_increasing_id() + 1).cast("int").alias("position")
        return overwrite_parquet(
            REPORT_SECTIONS[name].answer(warehouse).select(position, "*"),
            f"{output_dir}/{name}",
        )

    return dict(
        zip(
            REPORT_SECTIONS,
            map_concurrently(
                warehouse.fact.sparkSession, publish_section, REPORT_SECTIONS
            ),
        )
    )


def summarize_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the published tables into one DataFrame of section, position, label and value."""

    def summarize_section(name: str, section: ReportSection) -> DataFrame:
        label = col(section.label) if section.label else lit(None).cast("string")
        value = col(section.value).cast("double")
        return tables[name].select(
            lit(name).alias("section"),
            "position",
            label.alias("label"),
            value.alias("value"),
        )

    return union_all(
        summarize_section(name, section) for name, section in REPORT_SECTIONS.items()
    )


def render_markdown(tables: Mapping[str, DataFrame]) -> str:
    """Render the published tables as one Markdown document. Each has at most 20 rows, so it is safe to collect."""

    def format_row(cells: Iterable[object]) -> str:
        escaped_cells = (
            "" if cell is None else " ".join(str(cell).split()).replace("|", r"\|")
            for cell in cells
        )
        return f"| {' | '.join(escaped_cells)} |"

    lines = ["# Merchandising report"]
    for name, df in tables.items():
        heading = f"## {name.replace('_', ' ').capitalize()}"
        lines += [
            "",
            heading,
            "",
            format_row(df.columns),
            format_row("---" for _ in df.columns),
        ]
        lines += map(format_row, sorted(df.collect(), key=lambda row: row.position))
    return "\n".join(lines)


def refresh_dashboard(
    fact_df: DataFrame, categories_df: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the dashboard's `sliced_kpis` table and return the written table."""
    return overwrite_parquet(
        dashboard.sliced_kpis(fact_df, categories_df), f"{output_dir}/sliced_kpis"
    )
