"""Append-only Parquet tables with atomic batch commits, so that an interrupted job can safely be rerun.

Every write goes to a new folder ``batch=<number>_<kind>_<label>_<attempt>`` and is committed only once Spark has
written ``_SUCCESS`` there. Nothing is overwritten or deleted. A table has one writer at a time, unless it is a
``SharedJournal``, whose staged batches must also be claimed before they become visible.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwatch.operators.joins import null_safe_join, prefilter_by_keys
from lotwatch.sources.storage import find, generate_unique_name

CLAIMS_FOLDER = "claims"
STAGED_MODE = "bid"
# Smaller row groups improve data skipping in sorted files.
SORTED_ROW_GROUP_BYTES = 16 * 1024 * 1024
_SUCCESS_PATH_PATTERN = re.compile(
    rf"(.*/batch=([0-9]+)_(add|all|{STAGED_MODE})_([^/]*)_[0-9a-f]+)/_SUCCESS"
)


@dataclass(frozen=True)
class Batch:
    """One committed write. If ``replaces`` is set, readers ignore all earlier batches."""

    path: str
    number: int
    replaces: bool
    label: str

    @property
    def name(self) -> str:
        """This batch's value in a scan's ``batch`` partition column."""
        return self.path.rpartition("/batch=")[2]


def get_claimed_batch_numbers(spark: SparkSession, path: str) -> dict[str, int]:
    """Map staged batch names to the batch numbers they have claimed."""
    claims = (
        claim.rsplit("/", 2)
        for claim in find(spark, path, f"{CLAIMS_FOLDER}/*/batch=*")
    )
    return {name.removeprefix("batch="): int(number) for _, number, name in claims}


def list_committed_batches(spark: SparkSession, path: str) -> list[Batch]:
    """List the committed batches under a path, oldest first."""
    claimed_numbers = get_claimed_batch_numbers(spark, path)
    batches = []
    for match in filter(
        None,
        map(_SUCCESS_PATH_PATTERN.fullmatch, find(spark, path, "batch=*/_SUCCESS")),
    ):
        folder, number, kind, label = match.groups()
        if kind != STAGED_MODE or (
            number := claimed_numbers.get(folder.rpartition("/batch=")[2])
        ):
            batches.append(Batch(folder, int(number), kind == "all", label))
    return sorted(batches, key=lambda batch: batch.number)


def allocate_next_batch(
    spark: SparkSession, path: str, label: str = "", *, replaces: bool = False
) -> Batch:
    """Allocate the batch number and folder path for the next write."""
    number = (
        max((batch.number for batch in list_committed_batches(spark, path)), default=0)
        + 1
    )
    name = f"batch={number:09}_{'all' if replaces else 'add'}_{label}_{generate_unique_name()}"
    return Batch(f"{path}/{name}", number, replaces, label)


def committing_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker even on clusters that disable it."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


@dataclass(frozen=True)
class DateSpan:
    """The date range of an incoming batch, used to prune reads of a stored table."""

    column: str
    first: date | None
    last: date | None

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "DateSpan":
        """Compute the range of a date column."""
        return cls(column, *rows.agg(F.min(column), F.max(column)).first())

    def covers(self, days_before: int = 0, days_after: int = 0) -> Column:
        """Build a range predicate that Spark pushes down to the scan. An empty span matches nothing."""
        start_date = F.lit(self.first).cast("date")
        end_date = F.lit(self.last).cast("date")
        return F.col(self.column).between(
            F.date_sub(start_date, days_before), F.date_add(end_date, days_after)
        )


class Journal:
    """An append-only table with a fixed schema. Filters on the first ``sort_by`` column can skip row groups."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.sort_by = sort_by

    def batches(self) -> list[Batch]:
        """List all committed batches, oldest first."""
        return list_committed_batches(self.spark, self.path)

    def live_batches(self) -> list[Batch]:
        """List the committed batches that have not been superseded."""
        batches = self.batches()
        start = max(
            (index for index, batch in enumerate(batches) if batch.replaces), default=0
        )
        return batches[start:]

    def labelled(self, label: str) -> Batch | None:
        """Return the committed batch with this label, or None."""
        return next((batch for batch in self.batches() if batch.label == label), None)

    def partitions(
        self, batches: Sequence[Batch] | None = None
    ) -> list[tuple[str, Batch]]:
        """List (partition name, batch) pairs, oldest first. Each batch's ``path`` points to its partition folder."""
        depth = len(self.partition_by)
        batches_by_path = {
            batch.path: batch
            for batch in (self.batches() if batches is None else batches)
        }
        folders = find(
            self.spark,
            self.path,
            "/".join(f"{column}=*" for column in ("batch", *self.partition_by)),
        )
        return [
            (
                folder.removeprefix(f"{batch.path}/"),
                Batch(folder, batch.number, batch.replaces, batch.label),
            )
            for folder in folders
            if (batch := batches_by_path.get(folder.rsplit("/", depth)[0]))
        ]

    def scan(self, batches: Sequence[Batch]) -> DataFrame:
        """Read the given batches, with a ``batch`` column that sorts in write order."""
        schema = StructType(list(self.schema)).add("batch", "string")
        if not batches:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[batch.path for batch in batches]).select(*schema.names)

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read the current table, or only the given batches."""
        return self.scan(self.live_batches() if batches is None else batches).drop(
            "batch"
        )

    def append(
        self, rows: DataFrame, label: str = "", *, replace: bool = False
    ) -> Batch:
        """Append the rows as one batch. Labelled writes are idempotent."""
        if label and (existing_batch := self.labelled(label)):
            return existing_batch
        batch = allocate_next_batch(self.spark, self.path, label, replaces=replace)
        self._write(rows, batch)
        return batch

    def append_laid_out(self, rows: DataFrame, label: str) -> None:
        """Append pre-partitioned rows under a new label without a shuffle. Each task should hold few table partitions."""
        self._write(
            rows, allocate_next_batch(self.spark, self.path, label), laid_out=True
        )

    def _write(
        self,
        rows: DataFrame,
        batch: Batch,
        mode: str = "error",
        *,
        laid_out: bool = False,
    ) -> None:
        rows = rows.select(*self.schema.names)
        options = {}
        if self.partition_by:
            # Partitioned tables hold long histories, so use stronger compression.
            options["compression"] = "zstd"
        if self.partition_by and not laid_out:
            # Rebalance to write one file per small partition and split large partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
            options["parquet.block.size"] = SORTED_ROW_GROUP_BYTES
        committing_writer(rows).options(**options).partitionBy(
            list(self.partition_by)
        ).parquet(batch.path, mode)

    def _not_stored(
        self, rows: DataFrame, keys: Sequence[str], prune_by: str | None
    ) -> DataFrame:
        if not (batches := self.live_batches()):
            return rows
        existing_df = self.read(batches)
        if prune_by:
            existing_df = prefilter_by_keys(existing_df, rows, [prune_by])
        return null_safe_join(
            rows, existing_df.select(*keys).distinct(), keys, "left_anti"
        )

    def append_new(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        label: str = "",
        *,
        prune_by: str | None = None,
    ) -> Batch:
        """Append the rows whose keys are not already in the table.

        ``prune_by`` names a date or ID column that is functionally dependent on the keys. Only existing rows in its
        incoming range are read, so the cost scales with the batch rather than the full history.
        """
        return self.append(self._not_stored(rows, keys, prune_by), label)


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write a new snapshot of an output table and read it back."""
    table = Journal(rows.sparkSession, path, rows.schema)
    return table.read([table.append(rows, replace=True)])


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's unpartitioned output table, inferring the schema from the latest batch."""
    batches = list_committed_batches(spark, path)
    if not batches:
        raise FileNotFoundError(f"Nothing has been written to {path}.")
    schema = spark.read.parquet(batches[-1].path).schema
    return Journal(spark, path, schema).read()
