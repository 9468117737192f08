"""Arrow file system access for Python tasks, using the endpoints and credentials in the session's Hadoop config."""

import json
import re
import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource

# Maps Hadoop S3 settings to Arrow option names.
S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
HDFS_PREFIXES = ("dfs.", "hadoop.security.", "hadoop.rpc.")
# Concurrent jobs could race to register the same data source, and Spark rejects the second registration.
_REGISTRATION_LOCK = Lock()

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _split_hadoop_path(path: str) -> tuple[str, str, str]:
    """Split a qualified Hadoop path into scheme, authority and path."""
    return re.fullmatch(r"([^:/]+):(?://([^/]*))?(.*)", path, re.DOTALL).groups("")


def to_arrow_uri(hadoop_path: str) -> str:
    """Convert a qualified Hadoop path to the URI that Arrow's file systems expect."""
    scheme, authority, path = _split_hadoop_path(hadoop_path)
    return f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"


def _get_s3_options(hadoop_conf, bucket: str) -> dict[str, str]:
    def get_setting(name: str) -> str:
        """Return the per-bucket value or the global one, using Hadoop's credential provider if configured."""
        candidates = (
            hadoop_conf.getPassword(f"{prefix}.{name}")
            for prefix in (f"fs.s3a.bucket.{bucket}", "fs.s3a")
        )
        return next(
            ("".join(characters) for characters in candidates if characters), ""
        )

    options = {
        option: value
        for name, option in S3_OPTIONS.items()
        if (value := get_setting(name))
    }
    if "access_key" in options:
        options.pop("role_arn", None)
    return options | {
        "scheme": (
            "http" if get_setting("connection.ssl.enabled") == "false" else "https"
        )
    }


def _get_filesystem_options(hadoop_conf, scheme: str, authority: str) -> dict:
    if scheme in ("s3", "s3a"):
        return _get_s3_options(hadoop_conf, authority)
    if scheme == "hdfs":
        settings = {
            prefix: dict(hadoop_conf.getPropsWithPrefix(prefix))
            for prefix in HDFS_PREFIXES
        }
        return {
            prefix + name: value
            for prefix, values in settings.items()
            for name, value in values.items()
        }
    return {}


def _resolve_mount_path(hadoop_conf, path) -> str:
    """Resolve a ViewFS path through the mount table. The path does not have to exist yet."""
    file_system = path.getFileSystem(hadoop_conf)
    if file_system.exists(path):
        return file_system.resolvePath(path).toString().rstrip("/")
    return f"{_resolve_mount_path(hadoop_conf, path.getParent())}/{path.getName()}"


@dataclass(frozen=True)
class Location:
    """A qualified path and its file system options. Stores other than S3 and HDFS use Arrow's defaults."""

    path: str
    options: dict = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Location":
        """Resolve a path as Spark's built-in readers and writers would in this session."""
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        if not hadoop_path.toUri().getAuthority():
            hadoop_path = hadoop_path.getFileSystem(hadoop_conf).makeQualified(
                hadoop_path
            )
        path = (
            _resolve_mount_path(hadoop_conf, hadoop_path)
            if hadoop_path.toUri().getScheme() == "viewfs"
            else hadoop_path.toString()
        )
        return cls(
            path, _get_filesystem_options(hadoop_conf, *_split_hadoop_path(path)[:2])
        )

    def as_options(self, name: str = "folder") -> dict[str, str]:
        """Serialize to data source options. Spark redacts options with "secret" in their name from plans and logs."""
        return {name: self.path, f"{name}_secrets": json.dumps(self.options)}

    @classmethod
    def from_options(
        cls, options: Mapping[str, str], name: str = "folder"
    ) -> "Location":
        """Deserialize a location from the output of ``as_options``."""
        return cls(options[name], json.loads(options[f"{name}_secrets"]))

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and the path within it."""
        scheme, authority, path = _split_hadoop_path(self.path)
        if scheme in ("s3", "s3a"):
            return fs.S3FileSystem(**self.options), authority + path
        if scheme == "hdfs":
            return (
                fs.HadoopFileSystem(f"hdfs://{authority}", 0, extra_conf=self.options),
                path,
            )
        return fs.FileSystem.from_uri(to_arrow_uri(self.path))


@contextmanager
def registered(spark: SparkSession, source: type[DataSource]) -> Iterator[str]:
    """Register a Python data source and yield its format name.

    Also sets the thread's active session, because that is where Spark looks the source up.
    """
    session_class = spark._jvm.org.apache.spark.sql.classic.SparkSession
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        with _REGISTRATION_LOCK:
            if (
                not spark._jsparkSession.sessionState()
                .dataSourceManager()
                .dataSourceExists(source.name())
            ):
                spark.dataSource.register(source)
        yield source.name()
    finally:
        if previous_session.isDefined():
            session_class.setActiveSession(previous_session.get())
