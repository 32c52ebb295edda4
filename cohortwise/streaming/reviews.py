"""Streaming job that repairs prices in review files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.jobs.price_repair import write_repaired
from cohortwise.operators import json_lines
from cohortwise.operators.frames import cached
from cohortwise.sources.lines import with_file_name
from cohortwise.sources.numbered import numbered_path
from cohortwise.sources.versioned import VersionedTable
from cohortwise.storage import join_path, is_parquet, require_input
from cohortwise.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, StreamJob
from cohortwise.streaming.sinks import BATCH, add_to_totals

REPAIRED = "repaired"
REPAIR_COUNTS = "repair_counts"


def repair_counts_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of per-file repair counts maintained by ``start_price_repair``."""
    schema = f"file_name string, {json_lines.REPAIR_COUNTS_SCHEMA}"
    return VersionedTable(
        spark, join_path(output, REPAIR_COUNTS), schema, ["file_name"]
    )


def start_price_repair(
    spark: SparkSession,
    lines: str,
    output: str,
    field: str = "price",
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamJob:
    """Start a stream that repairs incoming JSON Lines files and tracks repair counts per file.

    Each batch writes ``repaired/batch=N`` with ``kind=records`` and ``kind=problems`` partitions.
    An input directory named ``*.parquet`` is read as an archive of lines, in which one source file
    may span several batches.
    """
    job = StreamJob(spark, output, pace)
    if is_parquet(lines):
        raw_lines = job.follow(lines, "review_lines")
    else:
        require_input(spark, lines, "folder of review files")
        raw_lines = with_file_name(pace.reader(spark).text(lines))

    def repair_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(json_lines.repair_prices(batch_df, field)) as repaired:
            write_repaired(
                repaired, numbered_path(join_path(output, REPAIRED), BATCH, batch_id)
            )
            counts = repaired.groupBy("file_name").agg(*json_lines.repair_counts())
            add_to_totals(repair_counts_table(spark, output), counts, batch_id)

    job.for_each_batch(raw_lines, REPAIRED, repair_batch)
    return job
