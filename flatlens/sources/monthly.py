"""An append-only listing table with monthly incremental loads, tracked in a ledger.

The table consists of an initial snapshot plus one partition of new rows per month. A partition is
visible only once it is committed to the ledger, so each month is applied atomically and existing
rows are never rewritten. Only ledger entries, one per month, are collected to the driver.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from flatlens.functions.utc import utc_month
from flatlens.operators.merging import dedup_by_url, find_new_offers
from flatlens.operators.staging import stage
from flatlens.schemas import TABLES
from flatlens.sources.output import Output

_LEDGER_SCHEMA = "month_start date, rows_in long, added long, duplicates long, total long, folder string"
_LISTING_SCHEMA = TABLES["listings"]


class MonthlyTable:
    """The initial snapshot, monthly additions and ledger stored in one output folder."""

    def __init__(self, output: Output):
        self._spark = output.spark
        self._start = output["starting_listings"]
        self._additions = output["monthly_additions"]
        self._ledger = output["ledger"]

    def is_started(self) -> bool:
        return any(self._start.newest_first())

    def start(self, listings_df: DataFrame) -> None:
        """Write the initial snapshot, keeping the first row for each URL."""
        with self._start.publish() as version:
            dedup_by_url(listings_df).write.parquet(version.path)

    def listings(self) -> DataFrame:
        """Return the initial snapshot plus the additions from all committed months."""
        entries = self._entries().filter(col("added") > 0).collect()
        folders = [
            self._start.current(),
            *(self._additions.folder / e.folder for e in entries),
        ]
        return self._spark.read.schema(_LISTING_SCHEMA).parquet(
            *(folder.path for folder in folders)
        )

    def ledger(self) -> DataFrame:
        return self._entries().drop("folder")

    def top_up(self, scraped_df: DataFrame) -> None:
        """Load the uncommitted months in ``scraped_df``, oldest first.

        A new offer is assigned to the first month it appears in, so one scan of the existing URLs
        finds the additions for all pending months. The months are then committed one at a time.
        """
        committed_months = [entry.month_start for entry in self._entries().collect()]
        month = col("month_start")
        pending_df = scraped_df.withColumn("month_start", utc_month("scraped_at"))
        pending_df = pending_df.filter(~month.isin(committed_months))
        input_counts = dict(
            pending_df.groupBy(month).agg(count_distinct("ingest_seq")).collect()
        )
        if not input_counts:
            return

        existing_df = self.listings()
        earliest_df = dedup_by_url(
            pending_df.select(*_LISTING_SCHEMA.names, month), [month, "ingest_seq"]
        )
        additions_df = find_new_offers(stage(earliest_df), existing_df)
        with self._additions.publish() as version:
            additions_df.write.partitionBy("month_start").parquet(version.path)
        written_df = self._spark.read.schema(additions_df.schema).parquet(version.path)
        added_counts = dict(written_df.groupBy(month).count().collect())

        total = existing_df.count()
        for month_start in sorted(input_counts):
            n_added = added_counts.get(month_start, 0)
            total += n_added
            entry = {
                "month_start": str(month_start),
                "rows_in": input_counts[month_start],
                "added": n_added,
                "duplicates": input_counts[month_start] - n_added,
                "total": total,
                "folder": f"{version.name}/month_start={month_start}",
            }
            with self._ledger.publish(str(month_start)) as ledger_version:
                ledger_version.write_text("entry.json", json.dumps(entry) + "\n")

    def _entries(self) -> DataFrame:
        entry_paths = [version.folder.path for version in self._ledger.newest_first()]
        return self._spark.read.schema(_LEDGER_SCHEMA).json(entry_paths)
