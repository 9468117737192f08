"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from lotwatch.operators.joins import null_safe_join
from lotwatch.sources.journal import Journal
from lotwatch.sources.keyed import KeyedTable
from lotwatch.sources.merged import MergeFunction, MergedTable
from lotwatch.sources.storage import materialize_table
from lotwatch.sources.tables import Tables


class StreamJob(ABC):
    """Base class for jobs that process files added since the last checkpoint and update stored tables.

    Writes are labelled with their micro-batch, so replaying a batch after a restart is idempotent.
    Jobs don't use watermarks: a scrape can arrive days late or be resent at any time, and must count exactly once.
    All state is therefore kept in the stored tables rather than in executor memory.
    """

    def __init__(self, tables: Tables, output: str):
        self.tables = tables
        self.output = output

    def journal(
        self, name: str, schema: str, partition_by: tuple[str, ...] = ()
    ) -> Journal:
        """Return an append-only table in the job's output folder."""
        return Journal(self.tables.spark, f"{self.output}/{name}", schema, partition_by)

    def keyed_table(
        self, name: str, schema: str, *keys: str, date_column: str
    ) -> KeyedTable:
        """Return a table in the job's output folder with one row per key. Each key belongs to a single date."""
        return KeyedTable(
            self.tables.spark, f"{self.output}/{name}", schema, keys, date_column
        )

    def merged_table(
        self, name: str, schema: str, *keys: str, merge: MergeFunction | None = None
    ) -> MergedTable:
        """Return a merge-on-read table in the job's output folder with one row per key."""
        return MergedTable(
            self.tables.spark, f"{self.output}/{name}", schema, keys, merge
        )

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return the input stream."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its stored tables."""

    def _take_in(self, batch_df: DataFrame, label: str) -> None:
        self.apply(batch_df, label)

    def _run(self) -> None:
        query = (
            self.arrivals()
            .writeStream.option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self._take_in(batch_df, f"stream-{batch_id}")
            )
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def catch_up(self) -> DataFrame:
        """Process all available input, then return the result."""
        self._run()
        return self.result()


class ScrapeStreamJob(StreamJob):
    """Base class for jobs whose rows require a scrape header. Early rows are buffered until their header arrives."""

    def __init__(self, tables: Tables, output: str):
        super().__init__(tables, output)
        schema = self.arrivals().schema
        self.waiting = self.journal("waiting", schema)
        self.released = self.journal("released", schema)

    def _take_in(self, batch_df: DataFrame, label: str) -> None:
        unmatched_ids_df = materialize_table(
            _get_distinct_scrape_ids(batch_df).join(
                self.tables["scrapes"], "scrape_id", "left_anti"
            )
        )
        # On replay, exclude the rows buffered by the first attempt, even if their headers have since arrived.
        if self.waiting.labelled(label) or not unmatched_ids_df.isEmpty():
            buffered_batch = self.waiting.append(
                null_safe_join(batch_df, unmatched_ids_df, ["scrape_id"], "left_semi"),
                label,
            )
            batch_df = null_safe_join(
                batch_df,
                _get_distinct_scrape_ids(self.waiting.read([buffered_batch])),
                ["scrape_id"],
                "left_anti",
            )
        self.apply(batch_df, label)

    def _release_label(self) -> str:
        """Return the current release's batch label, which is stable until the release's final write completes."""
        return f"late-{sum(batch.replaces for batch in self.waiting.batches())}"

    def _release(self) -> None:
        label = self._release_label()
        buffered_df = self.waiting.read()
        ready_df = null_safe_join(
            buffered_df, self.tables["scrapes"], ["scrape_id"], "left_semi"
        )
        if self.released.labelled(label) or not ready_df.isEmpty():
            ready_df = self.released.read([self.released.append(ready_df, label)])
            self.apply(ready_df, label)
            self.waiting.append(
                null_safe_join(
                    buffered_df,
                    _get_distinct_scrape_ids(ready_df),
                    ["scrape_id"],
                    "left_anti",
                ),
                label,
                replace=True,
            )

    def _run(self) -> None:
        if self.released.labelled(self._release_label()):
            self._release()
        super()._run()
        self._release()


def _get_distinct_scrape_ids(df: DataFrame) -> DataFrame:
    return df.select("scrape_id").distinct()
