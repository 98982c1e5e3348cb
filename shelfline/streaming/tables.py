"""Parquet tables with exactly-once micro-batch writes.

Each micro-batch writes only its own version of a table (see `shelfline.sources.versions`) and reads only
earlier ones. A batch replayed after a restart therefore sees the same state as before, and writes only
the versions it had not yet published.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.types import StructType

from shelfline.operators.selection import first_per_group
from shelfline.runtime.local_rows import create_small_dataframe
from shelfline.runtime.scratch import checkpoint
from shelfline.sources.tables import overwrite_parquet
from shelfline.sources.versions import Versions

# Reduces rows from several batches to one row per key. The `version` column holds each row's batch ID.
MergeFunction = Callable[[DataFrame], DataFrame]

MAX_LOOKUP_PRODUCTS = 10_000


def keep_all(rows: DataFrame) -> DataFrame:
    """Return all rows unchanged (a no-op merge function)."""
    return rows


def keep_latest(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the latest version of each key."""
    return lambda rows: first_per_group(rows, keys, [desc("version")])


def aggregate_by_key(aggregate: str, *keys: str, **overrides: str) -> MergeFunction:
    """Return a merge function that applies a SQL aggregate, such as 'sum' or 'min', to each value column by key."""

    def merge(rows: DataFrame) -> DataFrame:
        value_columns = [
            name for name in rows.columns if name not in (*keys, "version")
        ]
        agg_exprs = (
            expr(f"{overrides.get(name, aggregate)}({name}) AS {name}")
            for name in value_columns
        )
        return rows.groupBy(*keys).agg(*agg_exprs)

    return merge


class AppendTable:
    """An append-only table with one version per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, ddl: str) -> None:
        self._spark = spark
        self._versions = Versions(spark, folder)
        self._ddl = self._stored_ddl = ddl

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch ID."""
        return self._typed(self._read_versions(range(self._finished_batches(before))))

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch unless an earlier attempt already published it, and return the stored version."""
        if self._versions.is_published(batch_id):
            # A stateful query commits its state only when its output is consumed.
            rows.write.format("noop").mode("overwrite").save()
        else:
            with self._versions.publish(batch_id) as folder:
                overwrite_parquet(
                    self._version_for(self._typed(rows), batch_id), folder
                )
        return self._typed(self._read_versions([batch_id]))

    def _version_for(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return rows

    def _typed(self, rows: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(self._ddl)
        return rows.selectExpr(
            *(
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in schema
            )
        )

    def _finished_batches(self, before: int | None) -> int:
        """Count completed batches. IDs start at 0 and complete in order, so a running batch needs no file listing."""
        return (
            max(self._versions.published(), default=-1) + 1
            if before is None
            else before
        )

    def _read_versions(self, versions: Sequence[int]) -> DataFrame:
        read_schema = f"{self._stored_ddl}, version bigint"
        if not versions:
            return create_small_dataframe(self._spark, [], read_schema)
        reader = self._spark.read.schema(read_schema).option(
            "basePath", self._versions.folder
        )
        return reader.parquet(*map(self._versions.path, versions))


class UpsertTable(AppendTable):
    """A merge-on-read table that each micro-batch upserts into.

    A batch writes only its own rows, and `merge` is applied at read time. Compaction is tiered: every
    `compact_every` batches, a version compacts those since the previous compaction; every `compact_every`
    compactions, those are compacted in turn; and so on. Read and write amplification therefore grow only
    logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ddl: str,
        merge: MergeFunction,
        compact_every: int = 20,
    ) -> None:
        super().__init__(spark, folder, ddl)
        self._merge = merge
        self._compact_every = compact_every

    def read(self, before: int | None = None) -> DataFrame:
        return self._read_where("true", before)

    def _read_where(self, condition: str, before: int | None) -> DataFrame:
        versions = self._versions_between(0, self._finished_batches(before) - 1)
        rows = self._read_versions(versions).filter(condition)
        return self._typed(self._merge(rows) if len(versions) > 1 else rows)

    def _version_for(self, rows: DataFrame, batch_id: int) -> DataFrame:
        versions_to_compact = self._versions_between(
            self._first_batch_in(batch_id), batch_id - 1
        )
        if not versions_to_compact:
            return rows
        batch_df = rows.withColumn("version", lit(batch_id))
        return self._typed(
            self._merge(
                self._read_versions(versions_to_compact)
                .select(*batch_df.columns)
                .unionByName(batch_df)
            )
        )

    def _versions_between(self, first_batch: int, last_batch: int) -> list[int]:
        versions = []
        while last_batch >= first_batch:
            versions.append(last_batch)
            last_batch = self._first_batch_in(last_batch) - 1
        return versions

    def _first_batch_in(self, version: int) -> int:
        if version == 0 or self._compact_every == 1:
            return 0
        num_batches = 1
        while version % (num_batches * self._compact_every) == 0:
            num_batches *= self._compact_every
        return 0 if version == num_batches > 1 else version - num_batches + 1


class ProductTable(UpsertTable):
    """An `UpsertTable` optimized for looking up the products in a micro-batch.

    Versions are sorted by a hash of `product_id`, so lookups can use Parquet statistics to skip unrelated files
    and pages. A batch with very many products would touch nearly all of them, so it falls back to a full scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ddl: str,
        merge: MergeFunction,
        compact_every: int = 20,
    ) -> None:
        super().__init__(spark, folder, f"{ddl}, batch_id bigint", merge, compact_every)
        self._stored_ddl += ", product_hash int"

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch and return only its own rows, as stored."""
        written_df = super().write(rows.withColumn("batch_id", lit(batch_id)), batch_id)
        return written_df.filter(col("batch_id") == batch_id)

    def read_for(self, products: DataFrame, before: int) -> DataFrame:
        """Read these products' rows from before the given batch. The result may also include other products."""
        if before == 0:
            return self.read(before)
        hashes = (
            products.select(F.hash("product_id"))
            .distinct()
            .limit(MAX_LOOKUP_PRODUCTS + 1)
            .collect()
        )
        if len(hashes) > MAX_LOOKUP_PRODUCTS:
            return self.read(before)
        return self._read_where(
            f"product_hash IN ({', '.join(str(row[0]) for row in hashes) or 'NULL'})",
            before,
        )

    def _version_for(self, rows: DataFrame, batch_id: int) -> DataFrame:
        is_compaction = self._first_batch_in(batch_id) < batch_id
        # Range partitioning samples its input, so checkpoint to avoid running a stateful query twice.
        version_df = super()._version_for(
            checkpoint(rows) if is_compaction else rows, batch_id
        )
        version_df = version_df.withColumn("product_hash", F.hash("product_id"))
        if is_compaction:
            version_df = version_df.repartitionByRange("product_hash")
        return version_df.sortWithinPartitions("product_hash")
