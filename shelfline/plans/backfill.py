"""Backfill one snapshot per scrape day from the feed, matching the output of daily runs."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from shelfline.functions.clock import utc_day, utc_midnight
from shelfline.functions.text import MISSING_MARKERS
from shelfline.listings.intake import take_in
from shelfline.listings.parsing import parse_listings
from shelfline.listings.rules import ACCEPTANCE_RULES
from shelfline.runtime.actions import run_concurrently
from shelfline.schema import FACT, LISTINGS, MEASURES, Field, Table
from shelfline.sources.dated import DATE_COLUMN, replace_or_clear_dates
from shelfline.sources.filesystem import list_markers, set_marker
from shelfline.sources.tables import DataFolder
from shelfline.warehouse.star import round_rating

DAILY_SNAPSHOTS = Table(
    "daily_snapshots",
    (
        FACT["product_id"],
        FACT[DATE_COLUMN],
        Field("src_order", "bigint"),
        Field("category_path"),
        *(FACT[measure] for measure in MEASURES),
    ),
)
_BACKFILL_RULES = ("scrape_time", *ACCEPTANCE_RULES)
_BEING_WRITTEN = "started"
_NO_LISTINGS = "emptied"

# A UTC scrape date. None represents listings with a null scrape time, which are always quarantined.
Day = date | None


def backfill_snapshots(
    listings: DataFrame,
    output_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    force: bool = False,
    days_per_step: int = 31,
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> list[Day]:
    """Write snapshots for a range of UTC days (all days by default) and return the days written.

    Each day overwrites only its own partition of the snapshot table and of `quarantine`, and a day that no longer
    has any listings is cleared. Progress is recorded after each batch of `days_per_step` days, with a checksum
    of each day's listings. Completed days with an unchanged checksum are skipped unless `force` is set, so a
    restart processes only the remaining days.
    """
    progress = _BackfillProgress(listings.sparkSession, f"{output_dir}/_finished")
    dated = listings.withColumn(DATE_COLUMN, utc_day(col("scraped_at")))

    def is_in_range(day: Day) -> bool:
        return (
            (first_day or day) <= day <= (last_day or day)
            if day
            else not (first_day or last_day)
        )

    target_states = {day: _NO_LISTINGS for day in progress.states if is_in_range(day)}
    target_states |= _compute_daily_checksums(
        _filter_by_scrape_date(dated, first_day, last_day), missing_markers
    )
    pending_days = [
        day
        for day, state in target_states.items()
        if force or state != progress.states.get(day)
    ]
    pending_days.sort(key=lambda day: (day is None, day))

    for start in range(0, len(pending_days), days_per_step):
        batch_days = pending_days[start : start + days_per_step]
        progress.record(dict.fromkeys(batch_days, _BEING_WRITTEN))
        _write_days(parse_listings(dated, missing_markers), output_dir, batch_days)
        progress.record({day: target_states[day] for day in batch_days})
    return pending_days


def read_daily_snapshots(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the snapshot table written by `backfill_snapshots`."""
    return (
        DataFolder(spark, output_dir)
        .read_or_empty(DAILY_SNAPSHOTS)
        .select(*DAILY_SNAPSHOTS.columns)
    )


class _BackfillProgress:
    """Tracks the latest state of each day using markers named `<day>_<step>_<state>`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        entries = sorted(
            (int(step), day, state)
            for day, step, state in (m.split("_") for m in list_markers(spark, folder))
        )
        self._step = entries[-1][0] if entries else 0
        self.states = {
            None if day == "undated" else date.fromisoformat(day): state
            for _, day, state in entries
        }

    def record(self, states: Mapping[Day, str]) -> None:
        self._step += 1
        for day, state in states.items():
            set_marker(
                self._spark, self._folder, f"{day or 'undated'}_{self._step}_{state}"
            )


def _compute_daily_checksums(
    dated: DataFrame, missing_markers: Sequence[str]
) -> dict[Day, str]:
    """Return a checksum per day, covering its listings and the missing-value markers used to parse them."""
    null_flags = (col(name).isNull() for name in LISTINGS.columns)
    row_hash = xxhash64(
        lit(repr(sorted(missing_markers))), *LISTINGS.columns, *null_flags
    )
    return dict(
        dated.groupBy(DATE_COLUMN)
        .agg(F.sum(row_hash.cast("decimal(28,0)")).cast("string"))
        .collect()
    )


def _filter_by_scrape_date(
    listings: DataFrame, first_day: Day, last_day: Day
) -> DataFrame:
    if first_day:
        listings = listings.filter(col("scraped_at") >= utc_midnight(first_day))
    if last_day and last_day < date.max:
        listings = listings.filter(
            col("scraped_at") < utc_midnight(last_day + timedelta(days=1))
        )
    return listings


def _write_days(dated: DataFrame, output_dir: str, days: Sequence[Day]) -> None:
    non_null_days = [day for day in days if day]
    # Filter on the raw timestamp so that predicate pushdown can skip other days' files.
    batch = _filter_by_scrape_date(
        dated, min(non_null_days, default=None), max(non_null_days, default=None)
    )
    batch = batch.filter(col(DATE_COLUMN).isin(non_null_days))
    if None in days:
        batch = batch.unionByName(dated.filter(col("scraped_at").isNull()))

    output = DataFolder(dated.sparkSession, output_dir)
    with take_in(batch, _BACKFILL_RULES, per=("product_id", DATE_COLUMN)) as intake:
        snapshots = round_rating(intake.best).select(*DAILY_SNAPSHOTS.columns)
        run_concurrently(
            output.spark,
            lambda: replace_or_clear_dates(
                snapshots, output.path(DAILY_SNAPSHOTS), non_null_days
            ),
            lambda: replace_or_clear_dates(
                intake.rejected, f"{output_dir}/quarantine", days
            ),
        )
