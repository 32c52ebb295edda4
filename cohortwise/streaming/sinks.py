"""Micro-batch handlers that key their writes by batch ID to make retries idempotent."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.frames import cached
from cohortwise.sources.files import write_parquet
from cohortwise.sources.numbered import numbered_path
from cohortwise.sources.versioned import VersionedTable
from cohortwise.storage import join_path, finished_at, hadoop_path, list_names

BATCH = "batch"


def append_batches_to(table_path: str) -> Callable[[DataFrame, int], None]:
    """Return a handler that writes each batch to the ``batch=N`` partition of a Parquet table."""
    return lambda df, batch_id: write_parquet(
        df, numbered_path(table_path, BATCH, batch_id)
    )


def publish_batch(df: DataFrame, staging_dir: str, target_dir: str) -> None:
    """Publish a batch exactly once to a directory read by a downstream query.

    Rows are written to ``staging_dir``, which must be unique to the batch, then moved one file at a
    time. A retry skips a completed write and only moves the remaining files.
    """
    spark = df.sparkSession
    if not finished_at(spark, staging_dir):
        write_parquet(df, staging_dir)
    fs, target_path = hadoop_path(spark, target_dir)
    for name in list_names(spark, staging_dir):
        _, source_path = hadoop_path(spark, join_path(staging_dir, name))
        if name.startswith("part-") and not fs.rename(source_path, target_path):
            raise OSError(f"could not move {name} from {staging_dir} to {target_dir}")


@contextmanager
def computed(batch_rows: DataFrame) -> Iterator[None]:
    """Materialize and cache a stateful batch so its state advances even if no rows are used."""
    with cached(batch_rows):
        batch_rows.count()
        yield


def upsert_into(table: VersionedTable) -> Callable[[DataFrame, int], None]:
    """Return a handler that upserts the output of a streaming aggregation in update mode."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if not table.upsert(updates, batch_id):
            # The batch is already committed, but must still run to update the aggregation state.
            updates.write.format("noop").mode("append").save()

    return upsert_batch


def add_to_totals(
    table: VersionedTable,
    increments: DataFrame,
    batch_id: int,
    derive_columns: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> None:
    """Add a batch's counts to the stored totals and upsert the affected keys.

    Counts are added to the table snapshot from before the batch, so retries are idempotent.
    ``derive_columns`` computes the remaining columns, such as rates, from the new totals.
    """
    count_columns = [name for name in increments.columns if name not in table.keys]
    with cached(increments):
        previous_totals = table.read(before=batch_id, keys=increments).select(
            increments.columns
        )
        combined = increments.unionByName(previous_totals)
        totals = combined.groupBy(table.keys).agg(
            *[F.sum(name).alias(name) for name in count_columns]
        )
        table.upsert(derive_columns(totals), batch_id)
