"""Table definitions for the catalog: columns, types and constraints.

Parquet does not enforce constraints, so they are declared here and checked by `shelfline.quality`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

MAX_LEVELS = 7
MAX_ID_LENGTH = 50
MAX_LEVEL_LENGTH = 255

PRICE_TYPE = "decimal(10,2)"
PERCENT_TYPE = "decimal(5,2)"
RATING_TYPE = "decimal(5,2)"
UNROUNDED_RATING_TYPE = "decimal(38,20)"

LEVEL_COLUMNS = tuple(f"cat_l{level}" for level in range(1, MAX_LEVELS + 1))
MEASURES = (
    "discounted_price",
    "actual_price",
    "discount_percentage",
    "rating",
    "rating_count",
)
LISTING_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    *MEASURES,
    "img_link",
    "product_link",
)


@dataclass(frozen=True)
class Field:
    """A column definition. `max_length` is the maximum string length in code points."""

    name: str
    sql_type: str = "string"
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition with its unique keys (by constraint name) and foreign keys (column to parent table)."""

    name: str
    fields: tuple[Field, ...]
    keys: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    references: Mapping[str, Table] = field(default_factory=dict)
    partitioned_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def ddl(self) -> str:
        return self.ddl_of(self.columns)

    def ddl_of(self, columns: Iterable[str]) -> str:
        """Return the Spark DDL schema string for the given columns."""
        return ", ".join(f"{name} {self[name].sql_type}" for name in columns)

    def __getitem__(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


_PRODUCT_ID = Field("product_id", required=True, max_length=MAX_ID_LENGTH)
_CATEGORY_KEY = Field("category_key", "bigint", required=True)
_LEAF = Field("cat_leaf", max_length=MAX_LEVEL_LENGTH)

PRODUCTS = Table(
    "dim_product",
    (
        _PRODUCT_ID,
        Field("product_name", required=True),
        Field("img_link"),
        Field("product_link"),
        _LEAF,
    ),
    keys={"pk_product": ("product_id",)},
)
CATEGORIES = Table(
    "dim_category",
    (
        _CATEGORY_KEY,
        Field("category_path", required=True),
        _LEAF,
        Field("cat_depth", "int", required=True),
        *(Field(level, max_length=MAX_LEVEL_LENGTH) for level in LEVEL_COLUMNS),
    ),
    keys={"pk_category": ("category_key",), "uq_category_path": ("category_path",)},
)
BRIDGE = Table(
    "bridge_product_category",
    (_PRODUCT_ID, _CATEGORY_KEY),
    keys={"pk_bridge": ("product_id", "category_key")},
    references={"product_id": PRODUCTS, "category_key": CATEGORIES},
)
FACT = Table(
    "fact_product_snapshot",
    (
        _PRODUCT_ID,
        _CATEGORY_KEY,
        Field("discounted_price", PRICE_TYPE),
        Field("actual_price", PRICE_TYPE),
        Field("discount_percentage", PERCENT_TYPE),
        Field("rating", RATING_TYPE),
        Field("rating_count", "int"),
        Field("ingestion_date", "date", required=True),
    ),
    references=BRIDGE.references,
    partitioned_by=("ingestion_date",),
)
STAR_TABLES = (PRODUCTS, CATEGORIES, BRIDGE, FACT)

HISTORY = Table(
    "snapshot_history", (*FACT.fields, Field("loaded_at", "timestamp", required=True))
)
LISTINGS = Table(
    "raw_listings",
    (
        Field("src_order", "bigint", required=True),
        Field("scraped_at", "timestamp"),
        *(Field(name) for name in LISTING_COLUMNS),
    ),
)
DELIVERIES = Table(
    "listing_files",
    (
        Field("file_id", "bigint", required=True),
        Field("file_name", required=True),
        Field("delivered_at", "timestamp", required=True),
        Field("csv_text", required=True),
    ),
)


def _build_export_table(table: Table, name: str, **references: Table) -> Table:
    """Derive the definition of a star table's text export. Exported category keys are 32-bit integers."""
    fields = (
        replace(column, sql_type="int") if column is _CATEGORY_KEY else column
        for column in table.fields
    )
    return replace(table, name=name, fields=tuple(fields), references=references)


PRODUCT_EXPORT = _build_export_table(PRODUCTS, "export_product")
CATEGORY_EXPORT = _build_export_table(CATEGORIES, "export_category")
BRIDGE_EXPORT = _build_export_table(
    BRIDGE, "export_bridge", product_id=PRODUCT_EXPORT, category_key=CATEGORY_EXPORT
)
FACT_EXPORT = _build_export_table(
    FACT, "export_fact", product_id=PRODUCT_EXPORT, category_key=CATEGORY_EXPORT
)
EXPORTS = (PRODUCT_EXPORT, CATEGORY_EXPORT, BRIDGE_EXPORT, FACT_EXPORT)
