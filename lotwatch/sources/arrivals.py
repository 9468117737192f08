"""Detect new files in a growing table from their paths, sizes and modification times, without reading them."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.text import or_default


class FileFingerprint(NamedTuple):
    """Summary of a set of files: the latest modification time, in microseconds, and a hash of the listing."""

    newest: int = -1
    fingerprint: int = 0

    def later_rows(self, df: DataFrame) -> DataFrame:
        """Filter a file scan to files modified after this fingerprint. Spark prunes the others at planning time."""
        return df.filter(
            F.unix_micros("_metadata.file_modification_time") > self.newest
        )


class FileListing:
    """Snapshot of a table's files. Create it before opening the table, so no unread file is fingerprinted."""

    def __init__(self, spark: SparkSession, path: str):
        self.files = spark.read.format("binaryFile").load(path)

    def since(self, previous: FileFingerprint) -> tuple[FileFingerprint, bool]:
        """Return the current fingerprint and whether changes since ``previous``, if any, are append-only.

        They are not if a file was removed or rewritten, or moved in with an older modification time.
        """
        modified_at = F.unix_micros("modificationTime")
        file_hash = F.xxhash64("path", "length", "modificationTime")
        *fingerprint_fields, old_files_hash = self.files.agg(
            or_default(F.max(modified_at), FileFingerprint().newest),
            or_default(F.bit_xor(file_hash), 0),
            or_default(F.bit_xor(F.when(modified_at <= previous.newest, file_hash)), 0),
        ).first()
        return (
            FileFingerprint(*fingerprint_fields),
            old_files_hash == previous.fingerprint,
        )
