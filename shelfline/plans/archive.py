"""The deduplicated snapshot archive, with one row per product and date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    max_by,
    size,
    some,
    when,
    zeroifnull,
)

from shelfline.history.observations import SNAPSHOT_KEY, get_snapshot_dates
from shelfline.schema import FACT, MEASURES, Field, Table
from shelfline.sources.dated import DATE_COLUMN, replace_dates
from shelfline.sources.filesystem import list_markers, set_marker
from shelfline.sources.tables import DataFolder
from shelfline.sources.versions import Versions

_VALUE_COLUMNS = ("category_key", *MEASURES)
ARCHIVE = Table(
    "snapshot_archive",
    (
        *(FACT[name] for name in (*SNAPSHOT_KEY, *_VALUE_COLUMNS)),
        Field("source"),
        Field("superseded", "bigint"),
    ),
)
_HISTORY_MARKER = "history"


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Keep the latest load for each product and date, and count the distinct loads that it `superseded`.

    Rows within one load are exact duplicates, so loads are identified by `loaded_at`. This needs a single
    shuffle, and each collected set is bounded by the number of times the date was loaded.
    """
    return history.groupBy(*SNAPSHOT_KEY).agg(
        *(max_by(name, "loaded_at").alias(name) for name in _VALUE_COLUMNS),
        lit("archive").alias("source"),
        (size(collect_set("loaded_at")) - 1).cast("bigint").alias("superseded"),
    )


def merge_snapshot(existing: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert a snapshot into deduplicated archive rows. `superseded` counts only overwritten history rows."""
    incoming = snapshot.withColumns({"source": lit("current"), "incoming": lit(True)})
    candidates = existing.withColumn("incoming", lit(False)).unionByName(
        incoming, allowMissingColumns=True
    )
    overwrites_history = some("incoming") & some(col("source") == "archive")
    return candidates.groupBy(*SNAPSHOT_KEY).agg(
        *(max_by(name, "incoming").alias(name) for name in _VALUE_COLUMNS),
        when(some(col("source") == "current"), "current")
        .otherwise("archive")
        .alias("source"),
        (zeroifnull(F.max("superseded")) + overwrites_history.cast("int")).alias(
            "superseded"
        ),
    )


class SnapshotArchive:
    """A date-partitioned archive table in a folder. An upsert rewrites only the affected partitions.

    Merged partitions are fully staged before they overwrite the existing ones. If the job is interrupted
    during the overwrite, the next upsert first completes it from the staged data.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._tables = DataFolder(spark, folder)
        self._staged = Versions(spark, f"{folder}/staged")
        self._progress_dir = f"{folder}/_finished"

    def read(self) -> DataFrame:
        """Read the archive table, or return an empty DataFrame if it has not been written yet."""
        return self._tables.read_or_empty(ARCHIVE).select(*ARCHIVE.columns)

    def start_from(self, history: DataFrame) -> None:
        """Deduplicate the raw history and load it into the archive, unless a previous run already did."""
        if _HISTORY_MARKER not in list_markers(self._spark, self._progress_dir):
            self._apply(deduplicate_history(history), _HISTORY_MARKER)

    def upsert(self, snapshot: DataFrame) -> None:
        """Idempotently merge a snapshot into the archive. Snapshot rows overwrite matching archive rows."""
        self._apply_staged()
        affected_rows = self.read().filter(
            col(DATE_COLUMN).isin(get_snapshot_dates(snapshot))
        )
        with self._staged.publish() as staging_dir:
            DataFolder(self._spark, staging_dir).write(
                ARCHIVE, merge_snapshot(affected_rows, snapshot)
            )
        self._apply_staged()

    def _apply_staged(self) -> None:
        applied_markers = list_markers(self._spark, self._progress_dir)
        for version in self._staged.published():
            if str(version) not in applied_markers:
                self._apply(
                    DataFolder(self._spark, self._staged.path(version)).read(ARCHIVE),
                    str(version),
                )

    def _apply(self, rows: DataFrame, marker: str) -> None:
        replace_dates(rows, self._tables.path(ARCHIVE))
        set_marker(self._spark, self._progress_dir, marker)
