"""A date-partitioned table that supports overwriting a date range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.sources.journal import Journal
from lotwatch.sources.storage import generate_unique_name


class DatePartitionedTable:
    """Each batch is labelled with its date range. Reads take each date from the latest batch that covers it."""

    def __init__(self, spark: SparkSession, path: str, schema: str, date_column: str):
        self.journal = Journal(spark, path, schema, [date_column])
        self.day = F.col(date_column)

    def replace(
        self, df: DataFrame, start_date: date, end_date: date, *, laid_out: bool = False
    ) -> None:
        """Overwrite an inclusive date range. Dates with no rows in ``df`` become empty.

        Set ``laid_out`` to skip the shuffle when each input partition already holds only a few dates.
        """
        in_range_df = df.filter(
            self.day.between(start_date.isoformat(), end_date.isoformat())
        )
        append = self.journal.append_laid_out if laid_out else self.journal.append
        append(in_range_df, f"{start_date}.{end_date}.{generate_unique_name()}")

    def read(self) -> DataFrame:
        """Read the current rows. Overwritten partitions are pruned from the scan."""
        batches = self.journal.live_batches()
        df = self.journal.scan(batches)
        for batch in batches[1:]:
            start_date, end_date, _ = batch.label.split(".")
            df = df.filter(
                ~(
                    (F.col("batch") < batch.name)
                    & self.day.between(start_date, end_date)
                )
            )
        return df.drop("batch")
