"""Path and directory utilities for the cluster's shared file system."""

import logging
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from cohortwise.errors import ConfigurationError, InvalidInputError, MissingInputError

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
RETENTION_SETTING = "spark.cohortwise.retainedVersions"
SUCCESS_MARKER = "_SUCCESS"
RUN_MARKER = "_RUN-"

# Name prefixes of write output: part files, markers, their checksums, and staging directories.
_WRITTEN_FILE = re.compile(
    rf"\.?(part-|{SUCCESS_MARKER}|{RUN_MARKER}|_temporary|spark-staging)"
)
# Partition and auxiliary table directories, which contain the same kinds of files.
_WRITTEN_FOLDER = re.compile(r"\w+=|_")


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def join_path(base: str, *parts: str) -> str:
    """Join path components onto a directory or URI."""
    return posixpath.join(base, *parts)


def is_parquet(path: str) -> bool:
    """Return whether a path has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists or matches anything as a glob pattern."""
    fs, jpath = hadoop_path(spark, path)
    return fs.exists(jpath) or bool(fs.globStatus(jpath))


def require_input(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``MissingInputError``, naming the input, if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{description} not found: {path}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, jpath = hadoop_path(spark, directory)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if a path contains anything but table output, so a typo cannot delete unrelated data."""
    fs, jpath = hadoop_path(spark, path)
    for status in fs.listStatus(jpath) if fs.exists(jpath) else ():
        name = status.getPath().getName()
        if _WRITTEN_FILE.match(name):
            continue
        if not (_WRITTEN_FOLDER.match(name) and status.isDirectory()):
            raise InvalidInputError(f"will not replace {path}, which holds {name}")
        require_replaceable(spark, join_path(path, name))


def require_no_input_overlap(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Raise if the output directory is, or contains, one of the input paths."""

    def qualify_path(path: str) -> str:
        fs, jpath = hadoop_path(spark, path)
        return fs.makeQualified(jpath).toString().rstrip("/") + "/"

    output_prefix = qualify_path(output)
    for path in inputs:
        if qualify_path(path).startswith(output_prefix):
            raise InvalidInputError(
                f"will not replace {output}, since {path} is an input"
            )


def input_paths(df: DataFrame) -> list[str]:
    """Return a DataFrame's source paths. Unlike ``inputFiles``, this is fast and ignores caching."""

    def to_list(seq: JavaObject) -> list[JavaObject]:
        return [seq.apply(i) for i in range(seq.size())]

    def has_class_name(obj: JavaObject, name: str) -> bool:
        return obj.getClass().getSimpleName() == name

    leaves = to_list(df._jdf.queryExecution().analyzed().collectLeaves())
    relations = [
        leaf.relation() for leaf in leaves if has_class_name(leaf, "LogicalRelation")
    ]
    file_indexes = [
        rel.location() for rel in relations if has_class_name(rel, "HadoopFsRelation")
    ]
    return [
        root.toString() for index in file_indexes for root in to_list(index.rootPaths())
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, jpath = hadoop_path(spark, path)
    fs.mkdirs(jpath)


def touch(spark: SparkSession, path: str) -> None:
    """Write an empty marker file."""
    fs, jpath = hadoop_path(spark, path)
    fs.create(jpath).close()


def mark_run(spark: SparkSession, path: str, run_id: str) -> None:
    """Write a run id marker for a committed table. Overwriting the table removes the marker."""
    touch(spark, join_path(path, RUN_MARKER + run_id))


def require_same_run(spark: SparkSession, *paths: str) -> str:
    """Return the run id shared by all tables, or raise if an interrupted run left them mixed."""
    for path in paths:
        require_input(spark, path, "output of an earlier stage")
    markers = [
        name for name in list_names(spark, paths[0]) if name.startswith(RUN_MARKER)
    ]
    if not markers or not all(
        exists(spark, join_path(path, markers[0])) for path in paths
    ):
        raise InvalidInputError(f"not all from one finished run: {', '.join(paths)}")
    return markers[0].removeprefix(RUN_MARKER)


def retained_versions(spark: SparkSession) -> int:
    """Return the number of superseded table versions that a writer retains for slow readers."""
    setting = spark.conf.get(RETENTION_SETTING, "1")
    if not setting.isdecimal() or int(setting) < 1:
        raise ConfigurationError(
            f"{RETENTION_SETTING} must be at least 1, not {setting}"
        )
    return int(setting)


class OwnedFolders:
    """Tracks the directories a writer created in this run, so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: set[str] = set()

    def add(self, path: str) -> None:
        """Track a newly written directory."""
        self._folders.add(path)

    def remove_all_but(self, retained_paths: Iterable[str]) -> None:
        """Delete all tracked directories except ``retained_paths``."""
        for path in self._folders - set(retained_paths):
            fs, jpath = hadoop_path(self._spark, path)
            fs.delete(jpath, True)
            self._folders.remove(path)


def modified_at(spark: SparkSession, path: str) -> int | None:
    """Return a file's modification time in epoch milliseconds, or ``None`` if it does not exist."""
    fs, jpath = hadoop_path(spark, path)
    return fs.getFileStatus(jpath).getModificationTime() if fs.exists(jpath) else None


def finished_at(spark: SparkSession, directory: str) -> int | None:
    """Return the timestamp of a directory's success marker, or ``None`` if it is uncommitted."""
    return modified_at(spark, join_path(directory, SUCCESS_MARKER))


def shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may go without one: there, every task sees the same temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortwise-"))
    return sc.getCheckpointDir()


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique directory path under the shared root."""
    path = join_path(shared_root(spark), f"{prefix}-{uuid.uuid4().hex}")
    log.debug("Using %s", path)
    return path


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared directory for intermediate data that is deleted on application exit."""
    path = unique_folder_path(spark, prefix)
    make_folder(spark, path)
    fs, jpath = hadoop_path(spark, path)
    fs.deleteOnExit(jpath)
    return path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it is computed only once.

    Unlike caching, this survives executor loss, allows column pruning downstream, and gives the
    planner accurate size statistics.
    """
    spark = df.sparkSession
    path = join_path(create_scratch_folder(spark, prefix), "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
