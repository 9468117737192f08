"""State store for the lookup job: a copy of the collected contacts plus those the job fetched, indexed by link."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.text import or_default
from lotwatch.sources.arrivals import FileListing, FileFingerprint
from lotwatch.sources.bucketed import BucketedTable
from lotwatch.sources.journal import Journal
from lotwatch.sources.schemas import SCHEMAS
from lotwatch.sources.storage import generate_unique_name

INDEX_SCHEMA = "link string, known string, given_seq bigint"


class _Copied(NamedTuple):
    """Checkpoint of the source table: the ``last`` seq copied, a row checksum and a file fingerprint."""

    last: int | None = None
    checksum: int = 0
    stamp: FileFingerprint = FileFingerprint()

    @classmethod
    def from_label(cls, label: str) -> "_Copied":
        last_seq, checksum, *fingerprint_fields = map(int, label.split(".")[:-1])
        return cls(last_seq, checksum, FileFingerprint(*fingerprint_fields))

    def new_label(self) -> str:
        return ".".join(
            map(
                str,
                [self.last or 0, self.checksum, *self.stamp, generate_unique_name()],
            )
        )


def _compute_watermark_stats(rows: DataFrame, watermark: int | None) -> Row:
    """Return the seq range, the first seq past the watermark, and checksums of the rows up to it and of all rows."""
    is_new = or_default(F.col("seq") > F.lit(watermark), True)
    row_hash = F.xxhash64("seq", "link", "contact")
    return rows.agg(
        F.min("seq").alias("first"),
        F.min(F.when(is_new, F.col("seq"))).alias("first_new"),
        F.max("seq").alias("last"),
        or_default(F.bit_xor(F.when(~is_new, row_hash)), 0).alias("old_checksum"),
        or_default(F.bit_xor(row_hash), 0).alias("checksum"),
    ).first()


def _get_latest_source_contacts(rows: DataFrame) -> DataFrame:
    aggregations = [
        F.max_by("known", "given_seq").alias("known"),
        F.max("given_seq").alias("given_seq"),
    ]
    return rows.groupBy("link").agg(*aggregations)


class ContactStore:
    """Stores a copy of the contacts in arrival order in ``collected``, with a bucketed index in ``by_link``.

    Source rows keep their original seq as ``given_seq``, which is null for fetched rows. Each run reads only new files.
    If existing files changed, one full scan compares checksums to detect changes to previously ingested rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.copy = Journal(
            spark, f"{folder}/collected", f"{SCHEMAS['collected']}, given_seq bigint"
        )
        self.index = BucketedTable(
            spark,
            f"{folder}/by_link",
            INDEX_SCHEMA,
            "link",
            _get_latest_source_contacts,
        )

    def _next_seq(self) -> int:
        max_seqs = (
            self.copy.read([batch]).agg(F.max("seq")).first()[0]
            for batch in reversed(self.copy.batches())
        )
        return next((seq for seq in max_seqs if seq is not None), 0) + 1

    def _append(
        self,
        rows: DataFrame,
        first_seq: int | None,
        checkpoint: _Copied,
        *,
        replace: bool = False,
    ) -> None:
        """Copy source rows from ``first_seq`` onward, or no rows if it is None."""
        seq = F.col("seq")
        seq_offset = max(self._next_seq() - (first_seq or 0), 0)
        rows = rows.filter(seq >= F.lit(first_seq)).withColumns(
            {"given_seq": seq, "seq": seq + seq_offset}
        )
        if replace:
            rows = rows.unionByName(self.copy.read().filter("given_seq IS NULL"))
        self.copy.append(rows, checkpoint.new_label(), replace=replace)

    def _copy_new_files(
        self, source_df: DataFrame, checkpoint: _Copied, fingerprint: FileFingerprint
    ) -> bool:
        """Append rows from new files. Return False without writing if any are at or below the watermark."""
        new_df = checkpoint.stamp.later_rows(source_df)
        stats = _compute_watermark_stats(new_df, checkpoint.last)
        if stats.first != stats.first_new:
            return False
        last_seq = checkpoint.last if stats.last is None else stats.last
        self._append(
            new_df,
            stats.first,
            _Copied(last_seq, checkpoint.checksum ^ stats.checksum, fingerprint),
        )
        return True

    def _copy_new_rows(self, source_df: DataFrame, files: FileListing | None) -> None:
        """Append source rows missing from the copy. Reload all source rows if previously copied ones changed."""
        labels = [batch.label for batch in self.copy.batches() if batch.label]
        checkpoint = _Copied.from_label(labels[-1]) if labels else _Copied()
        fingerprint, is_append_only = (
            files.since(checkpoint.stamp) if files else (FileFingerprint(), False)
        )
        if is_append_only and checkpoint.stamp != FileFingerprint():
            if fingerprint == checkpoint.stamp or self._copy_new_files(
                source_df, checkpoint, fingerprint
            ):
                return
        stats = _compute_watermark_stats(source_df, checkpoint.last)
        needs_reload = stats.old_checksum != checkpoint.checksum
        if (
            needs_reload
            or stats.first_new is not None
            or fingerprint != checkpoint.stamp
        ):
            first_seq = stats.first if needs_reload else stats.first_new
            self._append(
                source_df,
                first_seq,
                _Copied(stats.last, stats.checksum, fingerprint),
                replace=needs_reload,
            )

    def take_in(self, source_df: DataFrame, files: FileListing | None = None) -> None:
        """Sync the copy with the source table, then update the index.

        If ``files`` is given, ``source_df`` must be a plain scan of those files. Otherwise the whole table is read.
        """
        self._copy_new_rows(source_df, files)
        last_indexed = self.index.progress()
        if new_batches := [
            batch for batch in self.copy.live_batches() if batch.number > last_indexed
        ]:
            known_contact = F.when(
                F.col("given_seq").isNotNull(), F.col("contact")
            ).alias("known")
            rows = self.copy.read(new_batches).select(
                "link", known_contact, "given_seq"
            )
            self.index.add(
                rows,
                rows.count(),
                new_batches[-1].number,
                replace=new_batches[0].replaces,
            )

    def look_up(self, links_df: DataFrame) -> DataFrame:
        """Return the indexed links of a materialized table with their latest ``known`` contact, null if only fetched."""
        return self.index.look_up(links_df, links_df.count()).select("link", "known")

    def record(self, fetched_df: DataFrame) -> None:
        """Append fetched links with their ``contact``. The links must not be stored already."""
        seq_columns = {
            "seq": F.monotonically_increasing_id() + self._next_seq(),
            "given_seq": F.lit(None).cast("long"),
        }
        self.copy.append(fetched_df.withColumns(seq_columns))
