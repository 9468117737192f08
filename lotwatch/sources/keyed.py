"""A table with one row per key, for jobs that upsert into a few date partitions at a time."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwatch.operators.groups import first_per_group
from lotwatch.operators.joins import null_safe_join, prefilter_by_keys
from lotwatch.sources.journal import Batch, Journal
from lotwatch.sources.storage import materialize

MAX_LIVE_BATCHES = 32


class KeyedTable:
    """A merge-on-read table: upserts write only changed rows, and reads take the latest row per key.

    The table is partitioned by ``date_column``, which the key must determine; otherwise use a ``MergedTable``. An
    upsert reads only the affected partitions. Once any of them has ``MAX_LIVE_BATCHES`` live batches,
    they are all compacted, which bounds read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        date_column: str,
    ):
        self.keys = keys
        self.columns = StructType.fromDDL(schema).names
        self.partition = date_column
        self.journal = Journal(spark, path, schema, [date_column])

    def applied(self) -> list[str]:
        """Return the labels of the committed upserts, oldest first."""
        return [batch.label for batch in self.journal.batches()]

    def live_folders(self) -> dict[str, list[Batch]]:
        """Map each partition to its folders from the last compaction onward."""
        partitions = defaultdict(list)
        for partition, folder in self.journal.partitions():
            if folder.replaces:
                partitions[partition].clear()
            partitions[partition].append(folder)
        return partitions

    def _touched(
        self, partitions: dict[str, list[Batch]], rows: DataFrame
    ) -> dict[str, list[Batch]]:
        affected_names = {
            f"{self.partition}={value}"
            for (value,) in rows.select(self.partition).distinct().collect()
        }
        return {
            name: folders
            for name, folders in partitions.items()
            if name in affected_names
        }

    def _newest(
        self,
        partitions: dict[str, list[Batch]],
        where: Column | None,
        keys_of: DataFrame | None,
    ) -> DataFrame:
        rows = self.journal.scan(
            [folder for folders in partitions.values() for folder in folders]
        )
        if where is not None:
            rows = rows.filter(where)
        if keys_of is not None:
            rows = null_safe_join(
                prefilter_by_keys(rows, keys_of, self.keys),
                keys_of.select(*self.keys),
                self.keys,
                "left_semi",
            )
        if any(len(folders) > 1 for folders in partitions.values()):
            rows = first_per_group(rows, self.keys, [F.desc("batch")])
        return rows.select(*self.columns)

    def read(
        self, *, where: Column | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key. ``where`` may only reference columns that are immutable for a key."""
        partitions = self.live_folders()
        return self._newest(
            partitions if keys_of is None else self._touched(partitions, keys_of),
            where,
            keys_of,
        )

    def upsert(
        self,
        rows: DataFrame,
        label: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Upsert rows with unique keys, idempotently per label, and return the rows written under that label.

        Incoming rows replace existing rows with the same keys, unless ``merge`` is given: it receives the union
        of both and reduces it to one row per key.
        """
        rows = rows.select(*self.columns)
        partitions = {} if label in self.applied() else self.live_folders()
        if (merge and partitions) or _needs_compaction(partitions):
            rows = materialize(rows)
            partitions = self._touched(partitions, rows)
        if merge and partitions:
            rows = merge(rows.unionByName(self._newest(partitions, None, rows))).select(
                *self.columns
            )
        if _needs_compaction(partitions):
            rows = materialize(rows)
            unchanged_df = null_safe_join(
                self._newest(partitions, None, None),
                rows.select(*self.keys),
                self.keys,
                "left_anti",
            )
            rows = rows.unionByName(unchanged_df)
        batch = self.journal.append(rows, label, replace=_needs_compaction(partitions))
        return self.journal.read([batch]).select(*self.columns)


def _needs_compaction(partitions: dict[str, list[Batch]]) -> bool:
    return any(len(folders) >= MAX_LIVE_BATCHES for folders in partitions.values())
