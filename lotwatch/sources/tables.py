"""Access to the input tables in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotwatch.sources.arrivals import FileListing
from lotwatch.sources.schemas import SCHEMAS
from lotwatch.sources.sheets import read_task_sheet
from lotwatch.sources.task_workbook import JOB_SHEETS, is_workbook, read_job_tasks

TASK_TABLES = ("compare_tasks", "category_tasks", "detail_tasks", "oil_tasks")


@dataclass(frozen=True)
class Tables:
    """Input tables stored at ``<folder>/<name>.parquet``, each either a single file or a folder of files.

    If ``task_sheet`` is set, that manually edited workbook or CSV file overrides the job's task table.
    """

    spark: SparkSession
    folder: str
    task_sheet: str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if self.task_sheet and name in TASK_TABLES:
            return read_task_sheet(self.spark, self.task_sheet, name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def files(self, name: str) -> FileListing:
        """Return a listing of the table's current files."""
        return FileListing(self.spark, f"{self.folder}/{name}.parquet")

    def tasks(self, job: str) -> DataFrame:
        """Return all tasks for a job, including inactive ones. For a workbook, only that job's sheet is read."""
        if self.task_sheet and is_workbook(self.spark, self.task_sheet):
            return read_job_tasks(self.spark, self.task_sheet, job)
        tasks = self[JOB_SHEETS[job][0]]
        return tasks.filter(tasks["job"] == job) if "job" in tasks.columns else tasks

    def stream(self, name: str, files_per_batch: int = 1_000) -> DataFrame:
        """Read the table as a file stream, in arrival order."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # A literal path would have to be a folder; a glob pattern also matches a single file.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")
