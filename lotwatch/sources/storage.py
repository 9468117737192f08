"""Shared storage for intermediate results, so that they survive executor loss."""

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ID_ROWS_PER_FILE = 100_000


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and attempts."""
    return uuid.uuid4().hex[:16]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority, so that it resolves identically on every node."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{escaped_folder}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file written by this run to its final path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.rename(
        hadoop_path, _get_filesystem_and_path(spark, new_path)[1]
    ):
        raise OSError(f"{path} couldn't be renamed to {new_path}.")


def delete_uncommitted(spark: SparkSession, path: str) -> None:
    """Delete a file or folder written by this run that was never visible to readers."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.delete(hadoop_path, True):
        raise OSError(f"{path} couldn't be removed.")


def try_claim_folder(
    spark: SparkSession, folder: str, staging_folder: str, owner: str
) -> bool:
    """Try to create a folder exclusively, with an empty marker file named ``owner``. Return True on success.

    The folder is prepared at ``staging_folder`` and then renamed. Hadoop moves a folder *into* an existing target, so
    only the first run's marker ends up directly under ``folder``.
    """
    file_system, target = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(target.getParent())
    file_system.createNewFile(
        _get_filesystem_and_path(spark, f"{staging_folder}/{owner}")[1]
    )
    file_system.rename(_get_filesystem_and_path(spark, staging_folder)[1], target)
    if not file_system.exists(target):
        raise OSError(f"{folder} couldn't be created.")
    return file_system.exists(_get_filesystem_and_path(spark, f"{folder}/{owner}")[1])


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder that goes when Python exits.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if current_dir and (
        not configured_dir
        or current_dir.startswith(f"{qualify_path(spark, configured_dir)}/")
    ):
        return current_dir
    if not configured_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="lotwatch-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        configured_dir = temp_dir.name
    sc.setCheckpointDir(configured_dir)
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the requested output folder, defaulting to a new one on shared storage."""
    return output or f"{get_shared_folder(spark)}/output-{generate_unique_name()}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, so that several steps can read it without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet on shared storage, so that the planner has accurate size statistics.

    This lets it broadcast a small table without shuffling the other side first. Iterative self-joins need it too:
    a checkpoint propagates its size estimate, and each iteration would square that estimate.
    """
    spark = df.sparkSession
    path = f"{get_shared_folder(spark)}/table-{generate_unique_name()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def keeping_partitions() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that eagerly persists a DataFrame and, unlike a checkpoint, preserves its known partitioning.

    Results are cached on executor disks until the context exits. Partitions lost with an executor are recomputed.
    """
    with ExitStack() as stack:

        def persist(df: DataFrame) -> DataFrame:
            stack.callback(df.unpersist)
            df.persist(StorageLevel.DISK_ONLY).count()
            return df

        yield persist


def repartition_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Evenly repartition a narrow DataFrame based on its approximate row count, with at least one partition per core.

    Shuffles sized for the input would otherwise write a small table as one tiny file per task. Upstream stages keep
    their parallelism, and a table large enough for the configured shuffle partitions is returned unchanged.
    """
    spark = df.sparkSession
    n_files = max(n_rows // ID_ROWS_PER_FILE, spark.sparkContext.defaultParallelism)
    return (
        df.repartition(n_files)
        if 2 * n_files < int(spark.conf.get("spark.sql.shuffle.partitions"))
        else df
    )


def run_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> list:
    """Run independent writes concurrently, so that the cluster isn't idle while one of them commits."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    return [future.result() for future in futures]
