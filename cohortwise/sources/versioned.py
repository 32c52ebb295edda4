"""A keyed, versioned Parquet table that supports reads during updates.

Each update is written to a new version directory and is committed once Spark writes its success
marker. An interrupted write leaves the previous state readable, and repeating an update with the
same version is a no-op. This makes merges and streaming batches idempotent.

A writer retains ``spark.cohortwise.retainedVersions`` superseded snapshots, one by default, and
deletes older directories that it wrote itself. It never deletes directories from earlier runs;
``expired`` lists those for the table's owner to clean up.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwise.errors import InvalidInputError
from cohortwise.storage import (
    OwnedFolders,
    join_path,
    finished_at,
    list_names,
    retained_versions,
)

SNAPSHOT = "snapshot"
CHANGES = "changes"

# Upserts write only deltas until this many are pending; the next compacts them into a snapshot.
MAX_PENDING_CHANGES = 20

# Existing tables may contain "changes-since-N" directories, which are read as regular deltas.
_FOLDER_NAME = re.compile(rf"(\d+)-({SNAPSHOT}|{CHANGES}(?:-since-\d+)?)")
_VERSION = "_version"


class _Update(NamedTuple):
    version: int
    kind: str

    @property
    def name(self) -> str:
        return f"{self.version:010d}-{self.kind}"


class VersionedTable:
    """A table with one row per key, supporting a single writer and concurrent readers."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self._spark = spark
        self._path = path
        self._stored_schema = f"{schema}, {_VERSION} bigint"
        self._schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self._own = OwnedFolders(spark)

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(update.version for update in self._newest_first())

    def latest_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next((update.version for update in self._newest_first()), None)

    def next_version(self) -> int:
        """Return the version that follows the latest committed one."""
        return (self.latest_version() or 0) + 1

    def expired(self) -> list[str]:
        """List the directories that are safe to delete because no retained version needs them."""
        retained = self._retained()
        return [
            self._folder(update)
            for update in self._newest_first()
            if update not in retained
        ]

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state of the table, or its state ``before`` a version.

        If ``keys`` is given, only matching rows are returned. An unwritten table reads as empty.
        """
        live_updates = self._live_updates(before)
        rows = self._scan(live_updates)
        if keys is not None:
            rows = rows.join(keys.select(self.keys), self.keys, "left_semi")
        return (self._latest(rows) if len(live_updates) > 1 else rows).select(
            self._schema.names
        )

    def replace(self, rows: DataFrame, version: int) -> bool:
        """Overwrite the table with ``rows``. Return ``False`` without writing if the version exists."""
        if self._is_applied(version):
            return False
        self._write(rows, _Update(version, SNAPSHOT))
        return True

    def upsert(self, rows: DataFrame, version: int) -> bool:
        """Upsert ``rows`` by key. Return ``False`` without writing if the version exists."""
        if self._is_applied(version):
            return False
        live_updates = self._live_updates()
        if len(live_updates) <= MAX_PENDING_CHANGES:
            self._write(rows, _Update(version, CHANGES))
        else:
            merged = self._latest(
                self._stamped(rows, version).unionByName(self._scan(live_updates))
            )
            self._write(merged, _Update(version, SNAPSHOT))
        return True

    def _listed(self) -> list[_Update]:
        matches = map(_FOLDER_NAME.fullmatch, list_names(self._spark, self._path))
        return sorted((_Update(int(m[1]), m[2]) for m in matches if m), reverse=True)

    def _is_finished(self, update: _Update) -> bool:
        return finished_at(self._spark, self._folder(update)) is not None

    def _newest_first(self) -> Iterator[_Update]:
        """Iterate over committed updates, newest first, checking lazily so callers can stop early."""
        return filter(self._is_finished, self._listed())

    def _live_updates(
        self, before: int | None = None, snapshots: int = 1
    ) -> list[_Update]:
        """Return the latest updates, back to and including the given number of snapshots."""
        live_updates = []
        for update in self._newest_first():
            if before is None or update.version < before:
                live_updates.append(update)
                snapshots -= update.kind == SNAPSHOT
                if not snapshots:
                    break
        return live_updates

    def _retained(self) -> list[_Update]:
        """Return the current and retained superseded snapshots, along with their deltas."""
        return self._live_updates(snapshots=1 + retained_versions(self._spark))

    def _is_applied(self, version: int) -> bool:
        latest = self.latest_version()
        if latest is None or latest < version:
            return False
        if version == latest or version in self.versions():
            return True
        raise InvalidInputError(
            f"cannot apply {version} after the later update {latest}"
        )

    def _folder(self, update: _Update) -> str:
        return join_path(self._path, update.name)

    def _scan(self, updates: list[_Update]) -> DataFrame:
        return self._spark.read.schema(self._stored_schema).parquet(
            *map(self._folder, updates)
        )

    def _stamped(self, rows: DataFrame, version: int) -> DataFrame:
        return rows.to(self._schema).withColumn(_VERSION, F.lit(version).cast("bigint"))

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_cols = [name for name in self._schema.names if name not in self.keys]
        return rows.groupBy(self.keys).agg(
            *[F.max_by(c, _VERSION).alias(c) for c in value_cols]
        )

    def _write(self, rows: DataFrame, update: _Update) -> None:
        writer = self._stamped(rows, update.version).write
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(self._folder(update), mode="overwrite")
        self._own.add(self._folder(update))
        if update.kind == SNAPSHOT:
            self._own.remove_all_but(map(self._folder, self._retained()))
