"""Reader for the manually edited task workbook: one sheet per job, with columns identified by display header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.operators.groups import has_hot_group, number_rows
from lotwatch.sources.schemas import SCHEMAS, column_names
from lotwatch.sources.sheets import SheetLayout, SheetError
from lotwatch.sources.storage import find, materialize_table
from lotwatch.sources.workbook_source import SUFFIXES
from lotwatch.sources.workbooks import read_workbooks
from lotwatch.vocabulary import (
    CATEGORY_JOB,
    DETAIL_JOB,
    OIL_JOB,
    REQUEST_JOB,
    SCHEDULED_JOB,
)

# Maps each job to its task table and sheet title.
JOB_SHEETS = {
    SCHEDULED_JOB: ("compare_tasks", "По марке (автоматом)"),
    REQUEST_JOB: ("compare_tasks", "По марке (по запросу)"),
    CATEGORY_JOB: ("category_tasks", "Количество доска"),
    DETAIL_JOB: ("detail_tasks", "Внутри объявлений"),
    OIL_JOB: ("oil_tasks", "oils"),
}

# Display headers of the task columns. The category job uses a different header for the URL.
TASK_HEADERS = {
    "active": "Активно",
    "client": "Наш клиент",
    "dealer_name": "Имя клиента на кар.тест",
    "mark": "Марка",
    "site": "Сайт",
    "url": "Ссылка",
    "region": "Регион",
    "emails": "Почты клиентов",
    "goods_type": "GoodsType",
    "type_of_vehicle": "TypeOfVehicle",
    "body_type": "BodyType",
    "name": "Название",
    "links": "Где взять ссылки на объявления",
}
CATEGORY_HEADERS = TASK_HEADERS | {"url": "Полная ссылка"}


def task_layout(job: str) -> SheetLayout:
    """Return the layout of a job's sheet, which has no ``task_id`` or ``job`` column."""
    table, title = JOB_SHEETS[job]
    headers = CATEGORY_HEADERS if job == CATEGORY_JOB else TASK_HEADERS
    columns = tuple(name for name in column_names(SCHEMAS[table]) if name in headers)
    return SheetLayout(
        job, columns, title=title, labels=tuple(headers[name] for name in columns)
    )


def is_workbook(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a workbook or a folder of numbered workbooks."""
    return path.lower().endswith(SUFFIXES) or any(
        find(spark, path, f"*{suffix}") for suffix in SUFFIXES
    )


def read_task_workbook(
    spark: SparkSession, path: str, jobs: Sequence[str]
) -> DataFrame:
    """Read the given jobs' tasks as ``job``, ``task_no`` and all task columns. Blank or inapplicable cells are null.

    Workbooks in a folder are ordered by the numbers in their names, and ``task_no`` continues across them. Blank rows
    are skipped. Raises ``SheetError`` eagerly if any workbook is corrupt or is missing a required sheet or column.
    """
    layouts = [task_layout(job) for job in jobs]
    records = read_workbooks(spark, path, layouts)
    job = F.coalesce(
        *[F.when(F.col("sheet") == layout.title, layout.name) for layout in layouts]
    ).alias("job")
    task_columns = [
        name if name in records.columns else F.lit(None).cast("string").alias(name)
        for name in TASK_HEADERS
    ]
    records = materialize_table(
        records.select("file", "row", "problem", job, *task_columns)
    )
    if error_row := records.filter("problem IS NOT NULL").first():
        raise SheetError(
            f"The workbook {'/'.join(filter(None, [path, error_row.file]))} {error_row.problem}."
        )

    tasks = records.dropna("all", subset=list(TASK_HEADERS))
    file_numbers = F.regexp_extract_all("file", F.lit("[0-9]{1,18}"), 0).cast(
        "array<bigint>"
    )
    numbered_tasks = number_rows(
        tasks,
        ["job"],
        [file_numbers, "file", "row"],
        "task_no",
        split=has_hot_group(tasks, ["job"]),
    )
    return numbered_tasks.select("job", "task_no", *TASK_HEADERS)


def read_job_tasks(spark: SparkSession, path: str, job: str) -> DataFrame:
    """Read one job's sheet with the columns of its task table, using the task number as ``task_id``."""
    tasks = read_task_workbook(spark, path, [job]).withColumnRenamed(
        "task_no", "task_id"
    )
    return tasks.select(*column_names(SCHEMAS[JOB_SHEETS[job][0]]))
