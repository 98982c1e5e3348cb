"""Read and write folders of Parquet tables, where each table is a file or directory named `<name>.parquet`."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfline import schema
from shelfline.runtime.actions import map_concurrently
from shelfline.runtime.local_rows import create_small_dataframe
from shelfline.schema import Table
from shelfline.sources.filesystem import exists

MAX_BYTES_PER_BATCH = 64 * 2**30
# By default a file stream ignores files over a week older than its newest, which can skip moved or copied files.
_UNLIMITED_MAX_FILE_AGE = "3650000d"

# DataFrames keyed by table definition.
Tables = Mapping[Table, DataFrame]


class Warehouse(NamedTuple):
    """The four tables of the star schema."""

    products: DataFrame
    categories: DataFrame
    bridge: DataFrame
    fact: DataFrame

    @property
    def tables(self) -> Tables:
        return dict(zip(schema.STAR_TABLES, self))

    def register_views(self) -> None:
        """Register each table as a temporary view for use in `spark.sql`."""
        for table, df in self.tables.items():
            df.createOrReplaceTempView(table.name)


@dataclass(frozen=True)
class DataFolder:
    """The catalog's tables in one folder. Schemas are explicit, so reads need no schema inference job."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        table_exists = exists(self.spark, self.path(table))
        return (
            self.read(table)
            if table_exists
            else create_small_dataframe(self.spark, [], table.ddl)
        )

    def stream(
        self, table: Table, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> DataFrame:
        """Read the table as a file stream, including both existing and newly added files."""
        reader = self.spark.readStream.schema(table.ddl)
        reader = reader.options(
            maxBytesPerTrigger=max_bytes_per_batch, maxFileAge=_UNLIMITED_MAX_FILE_AGE
        )
        # A file stream requires a directory or a glob. Braces make the path a glob, which also matches a single file.
        return reader.parquet(f"{self.folder}/{{{table.name}.parquet}}")

    def write(
        self, table: Table, df: DataFrame, compression: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `df`, selecting columns by name, and return the written table."""
        return overwrite_parquet(
            df.select(*table.columns),
            self.path(table),
            table.partitioned_by,
            compression,
        )

    def write_warehouse(self, warehouse: Warehouse) -> Warehouse:
        """Overwrite and return the four star schema tables. Versions accumulate, so zstd is used to save space."""
        return Warehouse(
            *map_concurrently(
                self.spark,
                lambda pair: self.write(*pair, "zstd"),
                warehouse.tables.items(),
            )
        )

    def export(self, table: Table) -> DataFrame:
        """Read a text export, with `line_no` and every table column as a string."""
        columns_ddl = ", ".join(f"{name} string" for name in table.columns)
        return self.spark.read.schema(f"line_no bigint, {columns_ddl}").parquet(
            self.path(table)
        )

    def exports(self, *tables: Table) -> Tables:
        """Read the given text exports, or all four by default."""
        return {table: self.export(table) for table in tables or schema.EXPORTS}

    @property
    def listings(self) -> DataFrame:
        return self.read(schema.LISTINGS)

    @property
    def deliveries(self) -> DataFrame:
        return self.read(schema.DELIVERIES)

    @property
    def products(self) -> DataFrame:
        return self.read(schema.PRODUCTS)

    @property
    def categories(self) -> DataFrame:
        return self.read(schema.CATEGORIES)

    @property
    def bridge(self) -> DataFrame:
        return self.read(schema.BRIDGE)

    @property
    def fact(self) -> DataFrame:
        return self.read(schema.FACT)

    @property
    def history(self) -> DataFrame:
        return self.read(schema.HISTORY)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(*map(self.read, schema.STAR_TABLES))


def overwrite_parquet(
    df: DataFrame,
    path: str,
    partitioned_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and return the written table."""
    df.write.mode("overwrite").partitionBy(list(partitioned_by)).parquet(
        path, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
