"""Read files listed in a DataFrame. Spark's built-in sources would hold every file's name and status on the driver."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lotwatch.sources.locations import Location

ROWS_PER_BATCH = 2_000

RecordReader = Callable[[FileSystem, str], Iterable[dict]]


def read_listed_files(
    files_df: DataFrame,
    folder: str,
    read_records: RecordReader,
    schema: pa.Schema,
    bytes_per_task: int,
) -> DataFrame:
    """Expand ``files_df`` to one row per record. ``file`` is a path relative to ``folder`` and ``bytes`` is its size."""
    spark = files_df.sparkSession
    location = Location.of(spark, folder)

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = location.open()
        for batch in batches:
            indexed_names = enumerate(batch["file"].to_pylist())
            indexed_records = (
                (index, record)
                for index, name in indexed_names
                for record in read_records(file_system, f"{root}/{name}")
            )
            while chunk := list(islice(indexed_records, ROWS_PER_BATCH)):
                indices, records = zip(*chunk)
                columns = [
                    *batch.take(pa.array(indices)).columns,
                    *pa.array(records, pa.struct(schema)).flatten(),
                ]
                yield pa.RecordBatch.from_arrays(
                    columns, [*batch.schema.names, *schema.names]
                )

    n_tasks = max(
        (files_df.agg(F.sum("bytes")).first()[0] or 0) // bytes_per_task,
        spark.sparkContext.defaultParallelism,
    )
    output_schema = StructType([*files_df.schema, *from_arrow_schema(schema)])
    return files_df.repartition(n_tasks, "file").mapInArrow(read_batches, output_schema)
