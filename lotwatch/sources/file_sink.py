"""A Spark sink that derives file names from the data, which Spark's built-in writers can't do.

Each task attempt writes to its own staging folder, with a manifest of the final file names. Spark passes ``commit``
one successful attempt per partition, and only those attempts' files are renamed into place. Failed, retried and
speculative tasks therefore leave no partial or duplicate files, and a failed job leaves no output.
"""

import sys
import uuid
from abc import abstractmethod
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain, groupby, islice, pairwise
from posixpath import dirname

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from lotwatch.session import limit_arrow_batches
from lotwatch.sources.locations import Location, registered
from lotwatch.sources.storage import generate_unique_name

RENAME_THREADS = 32
SECTIONS_PER_BATCH = 1_000
MANIFEST_FOLDER = "_listings"
MANIFEST_SCHEMA = pa.schema(
    {"name": pa.string(), "rows": pa.int64(), "bytes": pa.int64(), "draft": pa.int64()}
)

# A section's ``opens`` metadata, paired with consecutive chunks from that section.
SectionChunks = tuple[dict, pa.Array]

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def concat_chunks(chunks: pa.Array) -> pa.Buffer:
    """Concatenate the non-null chunks into one buffer."""
    chunks = chunks.drop_null()
    chunk_list = pa.ListArray.from_arrays([0, len(chunks)], chunks)
    return pc.binary_join(chunk_list, pa.scalar(b"", chunks.type))[0].as_buffer()


@dataclass
class TaskCommitMessage(WriterCommitMessage):
    """Identifies a successful task attempt by its staging folder. ``name`` is None if it had nothing to write."""

    name: str | None


class NamedFileWriter(DataSourceArrowWriter):
    """Writes rows of ``opens`` and ``chunk``, which must be sorted so that each file's chunks are contiguous.

    ``opens`` is a struct on the first row of each file section, and null on the others. Subclasses map sections to
    file names and encode each file from its chunks.
    """

    def __init__(self, options: Mapping[str, str]):
        self.location = Location.from_options(options)
        self.job = options["job"]

    @abstractmethod
    def file_name(self, section: dict) -> str:
        """Return the path of the section's file, relative to the output folder."""

    @abstractmethod
    def encode(
        self, section_chunks: Iterator[SectionChunks], stream: pa.NativeFile
    ) -> None:
        """Write one complete file to the stream."""

    def _drafts(self, root: str) -> str:
        return f"{root}/_drafts-{self.job}"

    def _runs(
        self, batches: Iterable[pa.RecordBatch], sections: deque[dict]
    ) -> Iterator[SectionChunks]:
        """Split batches at section boundaries, appending each section's metadata to ``sections``."""
        for batch in batches:
            starts = pc.indices_nonzero(batch["opens"].is_valid()).to_pylist()
            for start, end in pairwise(sorted({0, *starts, len(batch)})):
                if section := batch["opens"][start].as_py():
                    sections.append(
                        {**section, "name": self.file_name(section), "rows": 0}
                    )
                chunks = batch["chunk"][start:end]
                sections[-1]["rows"] += len(chunks) - chunks.null_count
                yield sections[-1], chunks

    def _drafted(
        self,
        batches: Iterable[pa.RecordBatch],
        file_system: FileSystem,
        staging_dir: str,
    ) -> Iterator[dict]:
        """Stage files one at a time, yielding and releasing each file's sections as soon as it is complete."""
        sections = deque()
        for file_index, (name, section_chunks) in enumerate(
            groupby(self._runs(batches, sections), lambda pair: pair[0]["name"])
        ):
            with file_system.open_output_stream(
                f"{staging_dir}/{file_index}"
            ) as stream:
                self.encode(section_chunks, stream)
                file_metadata = {"bytes": stream.tell(), "draft": file_index}
            while sections and sections[0]["name"] == name:
                yield sections.popleft() | file_metadata

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskCommitMessage:
        batches = filter(len, iterator)
        if (first_batch := next(batches, None)) is None:
            return TaskCommitMessage(None)
        file_system, root = self.location.open()
        attempt_id = uuid.uuid4().hex
        staging_dir = f"{self._drafts(root)}/{attempt_id}"
        file_system.create_dir(staging_dir)
        sections = self._drafted(
            chain([first_batch], batches), file_system, staging_dir
        )
        schema = pa.schema([*first_batch["opens"].type, *MANIFEST_SCHEMA])
        with pq.ParquetWriter(
            f"{staging_dir}/listing", schema, filesystem=file_system
        ) as manifest:
            while section_batch := list(islice(sections, SECTIONS_PER_BATCH)):
                manifest.write_table(pa.Table.from_pylist(section_batch, schema))
        return TaskCommitMessage(attempt_id)

    def commit(self, messages: list[TaskCommitMessage]) -> None:
        file_system, root = self.location.open()

        def commit_attempt(attempt_id: str) -> None:
            staging_dir = f"{self._drafts(root)}/{attempt_id}"
            with pq.ParquetFile(
                f"{staging_dir}/listing", filesystem=file_system
            ) as manifest:
                batches = manifest.iter_batches(
                    SECTIONS_PER_BATCH, columns=["draft", "name"]
                )
                for file, _ in groupby(
                    section for batch in batches for section in batch.to_pylist()
                ):
                    file_system.create_dir(dirname(f"{root}/{file['name']}"))
                    file_system.move(
                        f"{staging_dir}/{file['draft']}", f"{root}/{file['name']}"
                    )
            file_system.move(
                f"{staging_dir}/listing",
                f"{root}/{MANIFEST_FOLDER}/{self.job}/{attempt_id}.parquet",
            )

        file_system.create_dir(f"{root}/{MANIFEST_FOLDER}/{self.job}")
        with ThreadPoolExecutor(RENAME_THREADS) as pool:
            list(
                pool.map(
                    commit_attempt,
                    [message.name for message in messages if message.name],
                )
            )
        self.abort([])

    def abort(self, messages: list[TaskCommitMessage | None]) -> None:
        """Delete this job's staging folder, which no other job or reader uses."""
        file_system, root = self.location.open()
        with suppress(FileNotFoundError):
            file_system.delete_dir(self._drafts(root))


def write_named_files(
    rows: DataFrame, sink: type[DataSource], folder: str, **options: str
) -> DataFrame:
    """Write sorted chunks through a sink and return a manifest with one row per file section.

    Each row has the fields of ``opens``, the section's number of ``rows``, and its file's ``name`` and ``bytes``.
    """
    spark = rows.sparkSession
    job_id = generate_unique_name()
    limit_arrow_batches(spark)
    options |= Location.of(spark, folder).as_options()
    with registered(spark, sink) as format_name:
        rows.select("opens", "chunk").write.format(format_name).options(
            job=job_id, **options
        ).mode("append").save()
    schema = StructType(
        [
            *rows.schema["opens"].dataType,
            *StructType.fromDDL("name string, rows bigint, bytes bigint"),
        ]
    )
    return spark.read.schema(schema).parquet(f"{folder}/{MANIFEST_FOLDER}/{job_id}")
