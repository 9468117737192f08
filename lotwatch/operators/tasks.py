"""Select the tasks to run and join them to their scrapes."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.tasks import is_active, site_source, parse_start_urls
from lotwatch.functions.text import or_default
from lotwatch.functions.urls import is_dealer_list, with_parameter
from lotwatch.operators.groups import first_per_group
from lotwatch.operators.joins import fan_out, null_safe_join
from lotwatch.vocabulary import SOURCE_A, SOURCE_B

SEARCH_KEY = ("job", "source", "url")
SCRAPE_SETTINGS = ("job", "source", "region", "mark", "url")


def get_active_tasks(compare_tasks: DataFrame, job: str | None = None) -> DataFrame:
    """Return the active comparison tasks with a ``source`` column, optionally filtered by job."""
    tasks = compare_tasks.filter(is_active()).withColumn("source", site_source("site"))
    return tasks.filter(F.col("job") == job) if job else tasks


def with_job_and_source(tasks: DataFrame, job: str, source: str) -> DataFrame:
    """Add constant ``job`` and ``source`` columns to a sheet's tasks."""
    return tasks.withColumns({"job": F.lit(job), "source": F.lit(source)})


def with_latest_scrape(tasks: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Add the latest ``scrape_id`` for each task's search, even if that scrape is empty, or null if none exists."""
    latest = first_per_group(
        scrapes, SEARCH_KEY, [F.desc("captured_at"), F.desc("scrape_id")]
    )
    return null_safe_join(
        tasks, latest.select(*SEARCH_KEY, "scrape_id"), SEARCH_KEY, "left"
    )


def with_every_scrape(tasks: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Join each task to every scrape of its search, adding ``scrape_id`` and ``captured_at``."""
    return fan_out(
        scrapes.select(*SEARCH_KEY, "scrape_id", "captured_at"), tasks, SEARCH_KEY
    )


def with_report_status(
    tasks: DataFrame, report_rows: DataFrame, join_key: str
) -> DataFrame:
    """Add ``status``: 'done' if the task has a match in ``report_rows``, otherwise 'no_scrape' or 'no_offers'."""
    completed = (
        report_rows.select(join_key).distinct().withColumn("status", F.lit("done"))
    )
    fallback = F.when(F.col("scrape_id").isNull(), "no_scrape").otherwise("no_offers")
    return null_safe_join(tasks, completed, [join_key], "left").withColumn(
        "status", F.coalesce("status", fallback)
    )


def get_plannable_tasks(compare_tasks: DataFrame) -> DataFrame:
    """Return the active comparison tasks with a non-null source and URL."""
    return get_active_tasks(compare_tasks).filter(
        "source IS NOT NULL AND url IS NOT NULL"
    )


def plan_scrapes(tasks: DataFrame) -> DataFrame:
    """Plan one scrape per group of plannable tasks with identical settings. Source B URLs prioritize local ads."""
    url = F.col("url")
    start_url = F.when(
        F.col("source") == SOURCE_B, with_parameter(url, "localPriority", "1")
    ).otherwise(url)
    return tasks.groupBy(*SCRAPE_SETTINGS).agg(
        start_url.alias("start_url"),
        F.count("*").alias("tasks"),
        F.countDistinct("client").alias("clients"),
        F.min("task_id").alias("first_task_id"),
    )


def _validate_sheet(
    tasks: DataFrame,
    sheet: str,
    source: Column,
    url_column: str,
    active: Column,
    supported: Column,
) -> DataFrame:
    status = (
        F.when(~active, "inactive")
        .when(source.isNull(), "unknown_site")
        .when(or_default(url_column, "") == "", "no_url")
        .when(~supported, "unsupported_link")
        .otherwise("ok")
    )
    return tasks.select(
        F.lit(sheet).alias("sheet"),
        "task_id",
        source.alias("source"),
        status.alias("status"),
    )


def validate_tasks(
    compare: DataFrame, category: DataFrame, detail: DataFrame, oil: DataFrame
) -> DataFrame:
    """Validate the tasks in all four sheets, setting ``status`` to 'ok' or the first failed check."""
    always_true = F.lit(True)
    links_supported = F.forall(parse_start_urls("links"), is_dealer_list)
    validated_sheets = [
        _validate_sheet(
            compare, "compare", site_source("site"), "url", is_active(), always_true
        ),
        _validate_sheet(
            category, "category", F.lit(SOURCE_B), "url", is_active(), always_true
        ),
        _validate_sheet(
            detail, "detail", F.lit(SOURCE_A), "links", is_active(), links_supported
        ),
        _validate_sheet(oil, "oil", F.lit(SOURCE_B), "url", always_true, always_true),
    ]
    return reduce(DataFrame.unionByName, validated_sheets)
