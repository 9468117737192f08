"""Tests for the named-file sink's task failure handling and configuration. All credentials are fake."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from lotwatch.sources.file_sink import write_named_files
from lotwatch.sources.locations import Location
from lotwatch.sources.sheet_files import SheetSink, SheetWriter
from tests.support import collect_sorted_values


def make_six_file_chunks(spark):
    section_expr = (
        "struct('sheet' AS sheet, id AS task_id, '' AS report_name, 1 AS part) AS opens"
    )
    return spark.range(6, numPartitions=2).selectExpr(
        section_expr, "binary(string(id)) AS chunk"
    )


def make_failing_sink():
    """Return a sink that fails partway through the last of six files on its first ``failures`` task attempts."""

    class FailingWriter(SheetWriter):
        def __init__(self, options):
            SheetWriter.__init__(self, options)
            self.failures = int(options["failures"])

        def encode(self, runs, stream):
            runs = list(runs)
            if (
                runs[0][0]["task_id"] == 5
                and TaskContext.get().attemptNumber() < self.failures
            ):
                stream.write(b"half")
                raise ConnectionError("the executor is gone")
            SheetWriter.encode(self, runs, stream)

    class FailingSink(SheetSink):
        def writer(self, schema, overwrite):
            return FailingWriter(self.options)

    return FailingSink


def read_file_contents(output_dir):
    return sorted(
        path.read_text()
        for path in output_dir.rglob("*")
        if path.is_file() and path.suffix != ".parquet"
    )


def test_task_retry_writes_each_file_once_and_leaves_no_temp_files(spark, tmp_path):
    manifest_df = write_named_files(
        make_six_file_chunks(spark), make_failing_sink(), str(tmp_path), failures="1"
    )
    assert collect_sorted_values(manifest_df, "task_id", "rows", "bytes") == [
        (n, 1, 1) for n in range(6)
    ]
    assert read_file_contents(tmp_path) == list("012345")


def test_failed_job_cleans_up_its_output_and_preserves_existing_files(spark, tmp_path):
    (tmp_path / "earlier.csv").write_text("kept")
    with pytest.raises(Exception, match="the executor is gone"):
        write_named_files(
            make_six_file_chunks(spark).coalesce(1),
            make_failing_sink(),
            str(tmp_path),
            failures="99",
        )
    assert read_file_contents(tmp_path) == ["kept"]


def test_output_path_resolves_through_session_viewfs_mount(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.office.link./reports", tmp_path.as_uri())
    assert (
        write_named_files(
            make_six_file_chunks(session),
            SheetSink,
            "viewfs://office/reports/new/folder",
        ).count()
        == 6
    )
    assert read_file_contents(tmp_path / "new" / "folder") == list("012345")


def test_tasks_receive_only_target_filesystem_settings(spark):
    session = spark.newSession()
    settings = {
        "fs.s3a.access.key": "general",
        "fs.s3a.secret.key": "made-up",
        "fs.s3a.bucket.reports.access.key": "own",
        "fs.s3a.bucket.other.session.token": "foreign",
        "fs.s3a.endpoint.region": "north-1",
        "dfs.nameservices": "cluster",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    s3_location = Location.from_options(
        Location.of(session, "s3a://reports/today").as_options()
    )
    assert s3_location.options == {
        "access_key": "own",
        "secret_key": "made-up",
        "region": "north-1",
        "scheme": "https",
    }
    assert "made-up" not in repr(s3_location)
    assert all(
        "secret" in name
        for name, value in s3_location.as_options().items()
        if "made-up" in value
    )
    hdfs_options = Location.of(session, "hdfs://cluster/today").options
    assert (hdfs_options["dfs.nameservices"], "made-up" in hdfs_options.values()) == (
        "cluster",
        False,
    )


def test_task_writes_manifest_incrementally(tmp_path):
    sections = [
        dict(sheet="sheet", task_id=n, report_name="", part=1) for n in range(2_500)
    ]
    batch = pa.record_batch(
        {"opens": sections, "chunk": [str(n).encode() for n in range(2_500)]}
    )
    writer = SheetWriter({"job": "1", **Location(f"file:{tmp_path}").as_options()})
    writer.commit([writer.write(iter([batch]))])
    manifest = pq.ParquetFile(next(tmp_path.rglob("*.parquet")))
    assert manifest.num_row_groups == 3
    assert manifest.read()["bytes"].to_pylist() == [len(str(n)) for n in range(2_500)]
    assert read_file_contents(tmp_path) == sorted(map(str, range(2_500)))
