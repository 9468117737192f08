"""A merge-on-read table with one row per key. Batches are appended without reading existing data.

Each batch is stored as a sorted run of partial states, and readers merge the runs in one aggregation. Size-tiered
compaction merges the newest runs once they outgrow the oldest among them. The run count and write amplification
therefore grow only logarithmically with table size, and small batches don't trigger a rewrite of a large old run.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.operators.groups import first_per_group
from lotwatch.operators.joins import null_safe_join, prefilter_by_keys
from lotwatch.sources.journal import Batch, Journal
from lotwatch.sources.storage import find, get_folder_size

MIN_RUNS_TO_MERGE = 8
# A run is compacted with the newer runs once their total size reaches this multiple of its size.
GROWTH = 3
# Label prefix of a compacted run, followed by the number of the oldest run it replaces.
MERGED_FROM_PREFIX = "merged-from-"

MergeFunction = Callable[[DataFrame], DataFrame]


def count_runs_to_keep(sizes: Sequence[int]) -> int:
    """Return how many of the oldest runs to exclude from compaction, given run sizes ordered oldest first."""
    candidates = range(len(sizes) - MIN_RUNS_TO_MERGE + 1)
    return next(
        (
            start
            for start in candidates
            if sum(sizes[start + 1 :]) >= GROWTH * sizes[start]
        ),
        len(sizes),
    )


class MergedTable:
    """A keyed merge-on-read table.

    ``merge`` reduces rows to one per key, and its result must not depend on how they were previously grouped. By
    default, the row from the latest batch is kept. Null is a valid key. Files are sorted by the ``cluster_by``
    columns, then by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: MergeFunction | None = None,
        *,
        cluster_by: Sequence[str] = (),
    ):
        if find(spark, path, "batch=*/*=*"):
            raise ValueError(
                f"{path} holds whole states in partitions, which can't be added up. Use a new folder."
            )
        self.keys = keys
        self.merge = merge or (
            lambda rows: first_per_group(rows, keys, [F.desc("batch")])
        )
        self.journal = Journal(spark, path, schema, sort_by=[*cluster_by, *keys])

    def applied(self) -> list[str]:
        """Return the labels of committed batches, oldest first, excluding compactions."""
        return [
            batch.label
            for batch in self.journal.batches()
            if not batch.label.startswith(MERGED_FROM_PREFIX)
        ]

    def runs(self) -> list[Batch]:
        """Return the runs that haven't been superseded by compaction, oldest first."""
        active_runs = []
        for batch in self.journal.batches():
            if batch.label.startswith(MERGED_FROM_PREFIX):
                active_runs = [
                    run
                    for run in active_runs
                    if run.number < int(batch.label.removeprefix(MERGED_FROM_PREFIX))
                ]
            active_runs.append(batch)
        return active_runs

    def _reduced(
        self,
        runs: Sequence[Batch],
        keys_of: DataFrame | None,
        scan_filter: Column | None,
    ) -> DataFrame:
        rows = self.journal.scan(runs)
        if scan_filter is not None:
            rows = rows.filter(scan_filter)
        if runs and keys_of is not None:
            join_keys = [key for key in self.keys if key in keys_of.columns]
            rows = null_safe_join(
                prefilter_by_keys(rows, keys_of, join_keys),
                keys_of.select(*join_keys),
                join_keys,
                "left_semi",
            )
        return (self.merge(rows) if len(runs) > 1 else rows).select(
            *self.journal.schema.names
        )

    def read(
        self, *, keys_of: DataFrame | None = None, scan_filter: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``keys_of`` on the key columns it contains.

        Runs are sorted by key, so the range of a leading ID column enables data skipping within their files.
        ``scan_filter`` is applied before the runs are merged, so it may expose stale rows.
        """
        return self._reduced(self.runs(), keys_of, scan_filter)

    def _compact(self) -> None:
        runs = self.runs()
        if runs_to_merge := runs[
            count_runs_to_keep(
                [get_folder_size(self.journal.spark, run.path) for run in runs]
            ) :
        ]:
            self.journal.append(
                self._reduced(runs_to_merge, None, None),
                f"{MERGED_FROM_PREFIX}{runs_to_merge[0].number}",
            )

    def add(self, rows: DataFrame, label: str) -> DataFrame:
        """Append a batch of rows with unique keys and return the stored batch. Idempotent per label."""
        if not (batch := self.journal.labelled(label)):
            self._compact()
            batch = self.journal.append(rows, label)
        return self.journal.read([batch])
