"""Jobs that rewrite raw JSON Lines reviews with numeric prices."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators import json_lines
from cohortwise.operators.sizing import repartition_small_table
from cohortwise.sources.files import partition_paths, write_partitioned
from cohortwise.sources.lines import read_lines
from cohortwise.sources.reviews import KIND, NUMBERED, PROBLEMS, RECORDS
from cohortwise.storage import require_input

log = logging.getLogger(__name__)


class RepairCounts(NamedTuple):
    """Metrics for a repair run. Errors are malformed lines plus unparseable prices."""

    total_lines: int = 0
    written_lines: int = 0
    cleaned_count: int = 0
    error_count: int = 0


def write_repaired(
    repaired_df: DataFrame, output: str, keep_ids: bool = False
) -> RepairCounts:
    """Write the output of ``repair_prices`` using the layout described in ``repair_reviews``."""
    detail_columns = [
        name for name in repaired_df.columns if name not in ("price", "record")
    ]
    text_by_kind = {
        RECORDS: F.col("record"),
        PROBLEMS: F.when(
            json_lines.has_repair_failure(), F.to_json(F.struct(*detail_columns))
        ),
    }
    if keep_ids:
        json_prefix = F.format_string('{"line_id":%d,"record":', "line_id")
        text_by_kind[NUMBERED] = F.concat(json_prefix, "record", F.lit("}"))
    text_map = F.map_from_arrays(
        F.lit(list(text_by_kind)), F.array(*text_by_kind.values())
    )
    observation = Observation()
    observed_df = repaired_df.observe(
        observation, *json_lines.repair_counts(), json_lines.oversized_line_aggregate()
    )
    output_df = observed_df.select(F.explode(text_map).alias(KIND, "text")).dropna()
    write_partitioned(output_df, output, KIND, "text")
    metrics = observation.get
    json_lines.warn_oversized_lines(metrics.pop(json_lines.TOO_LARGE, 0))
    counts = RepairCounts(**metrics)
    log.info("Of %d lines wrote %d, with %d prices cleaned and %d errors", *counts)
    return counts


def repair_reviews(
    spark: SparkSession,
    lines: str,
    output: str,
    field: str = "price",
    keep_ids: bool = False,
) -> RepairCounts:
    """Rewrite JSON Lines with a numeric ``field`` in a single pass, preserving all other fields.

    Repaired lines are written to ``output/kind=records``. Lines that are malformed or too large to
    parse are excluded, and are listed in ``output/kind=problems`` along with records whose value
    could not be cleaned. If ``keep_ids`` is set, each record is also written with its line ID to
    ``output/kind=numbered``.
    """
    raw_df = repartition_small_table(
        read_lines(spark, lines, "JSON Lines input"), "line_id"
    )
    return write_repaired(json_lines.repair_prices(raw_df, field), output, keep_ids)


def read_repaired_reviews(spark: SparkSession, output: str) -> DataFrame:
    """Read the records written by ``repair_reviews`` with ``keep_ids`` as typed reviews."""
    require_input(spark, output, "repaired reviews")
    schema = f"line_id bigint, record struct<{json_lines.REVIEW_MEMBERS_SCHEMA}>"
    numbered_df = spark.read.json(
        partition_paths(spark, output, KIND, NUMBERED), schema
    )
    return json_lines.cast_review_members(numbered_df.select("line_id", "record.*"))
