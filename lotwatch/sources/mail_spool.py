"""A spool folder of ready-to-send messages, in which every report is attached exactly once."""

import re
from datetime import date, datetime, time, timezone
from email.utils import format_datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.dates import display_date
from lotwatch.functions.text import or_default
from lotwatch.operators.delivery import pack_attachments
from lotwatch.operators.groups import has_hot_group
from lotwatch.operators.joins import null_safe_join
from lotwatch.sources.file_sink import write_named_files
from lotwatch.sources.journal import Journal
from lotwatch.sources.locations import Location
from lotwatch.sources.mail_files import MessageSink, read_attachments
from lotwatch.sources.storage import materialize_table

PLAN_SCHEMA = """
    task_id bigint, emails string, recipients string, subject string, message_no bigint, file_name string,
    stored_as string"""
ADDRESS_PATTERN = re.compile(r"[\w.+-]+@[\w.-]+")
BODY_TEMPLATE = "Здравствуйте!\r\n\r\nВо вложении цены конкурентов на {date}.\r\nОтвечать на это письмо не нужно.\r\n"


class MailSpool:
    """A mail spool that commits file-to-message assignments to ``plan``, then writes the messages from that plan.

    Message file names are derived from the plan, so retrying an interrupted run rewrites the same files, even with a
    different size limit. ``index`` lists the completed messages, which are stored under ``messages``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sender: str,
        run_date: date,
        max_bytes: int,
    ):
        if not ADDRESS_PATTERN.fullmatch(sender):
            raise ValueError(
                f"The sender must be a plain mail address, not {sender!r}."
            )
        if max_bytes < 1:
            raise ValueError("The size limit of a message must be positive.")
        self.spark = spark
        self.sender = sender
        self.run_date = run_date
        self.max_bytes = max_bytes
        self.folder = f"{path}/messages"
        self.plan = Journal(spark, f"{path}/plan", PLAN_SCHEMA)
        self.index = Journal(
            spark,
            f"{path}/index",
            "emails string, message_no bigint, path string, bytes bigint",
        )

    def add(self, files: DataFrame, attachments_folder: str, job: str) -> None:
        """Attach the files whose task isn't assigned to a message yet, continuing each recipient list's numbering.

        ``files`` has ``bytes`` and all plan columns except ``message_no``. ``stored_as`` is a path relative to
        ``attachments_folder``.
        """
        planned = self.plan.read()
        new_files = materialize_table(files.join(planned, "task_id", "left_anti"))
        packed = pack_attachments(
            new_files, self.max_bytes, split=has_hot_group(new_files, ["emails"])
        )
        packed = null_safe_join(
            packed,
            planned.groupBy("emails").agg(F.max("message_no").alias("last")),
            ["emails"],
            "left",
        )
        self.plan.append(
            packed.withColumn("message_no", F.col("message_no") + or_default("last", 0))
        )
        written_labels = {batch.label for batch in self.index.batches()}
        for batch in self.plan.batches():
            if str(batch.number) not in written_labels:
                self.index.append(
                    self._write(self.plan.read([batch]), attachments_folder, job),
                    str(batch.number),
                )

    def _write(
        self, planned: DataFrame, attachments_folder: str, job: str
    ) -> DataFrame:
        bundle_id = F.substring(
            F.sha2(F.concat(F.lit(f"{self.run_date} {job} "), "emails"), 256), 1, 32
        ).alias("bundle")
        sections = (
            planned.repartition("emails", "message_no")
            .sortWithinPartitions("emails", "message_no", "task_id", "file_name")
            .select(
                F.struct(*planned.columns, bundle_id).alias("opens"),
                F.lit(None).cast("binary").alias("chunk"),
            )
        )
        options = {
            "sender": self.sender,
            "date": format_datetime(
                datetime.combine(self.run_date, time(), timezone.utc)
            ),
            "body": BODY_TEMPLATE.format(date=display_date(self.run_date)),
            **Location.of(self.spark, attachments_folder).as_options("attachments"),
        }
        written_files = write_named_files(sections, MessageSink, self.folder, **options)
        path = F.concat(F.lit(f"{self.folder}/"), "name").alias("path")
        return written_files.select("emails", "message_no", path, "bytes").distinct()

    def attachments(self) -> DataFrame:
        """Read the spooled messages and return one row per attachment."""
        return read_attachments(self.spark, self.folder)
