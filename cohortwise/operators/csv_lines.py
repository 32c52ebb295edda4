"""Validate and parse raw CSV files, represented as ``(line_id, file_name, line)`` rows.

Spark's CSV reader applies one header to a whole directory and cannot report why a line is invalid.
Column order varies between files in the landing directory, so each line is joined to its own
file's header, the line with the lowest ``line_id``. Lines are split on every comma because these
feeds never quote fields. No step requires a whole file in one partition, regardless of its size.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.planning import evaluate_once
from cohortwise.operators.joins import skew_aware_join
from cohortwise.operators.sizing import materialize_for_join

OK = "ok"
MISSING_COLUMN = "missing_column"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


@dataclass(frozen=True)
class Field:
    """A required column with its type and an optional regex that non-empty values must fully match."""

    name: str
    type: str
    pattern: str | None = None

    def accepts(self, raw_value: Column) -> Column:
        """Check whether a raw value is empty or well-formed."""
        return (
            raw_value.rlike(rf"\A(?:{self.pattern})?\z")
            if self.pattern
            else F.lit(True)
        )

    def value(self, raw_value: Column) -> Column:
        """Cast a validated raw value to the field's type, converting empty strings to null."""
        return F.when(raw_value != "", raw_value.try_cast(self.type))


@dataclass(frozen=True)
class Feed:
    """A CSV feed, defined by a file name ``prefix`` and its required fields."""

    prefix: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The names of the required columns."""
        return [field.name for field in self.fields]

    def owns_file(self) -> Column:
        """Check whether a row's ``file_name`` starts with this feed's prefix."""
        return F.col("file_name").startswith(self.prefix)

    def missing_columns(self) -> Column:
        """Return the required columns missing from a row's ``header``, separated by commas."""
        missing = [
            F.when(~F.array_contains(_split_fields("header"), name), name)
            for name in self.columns
        ]
        return F.concat_ws(",", *missing)


# Up to 18 digits always fit in a bigint.
_DISPLAY_ID = Field("display_id", "bigint", "[0-9]{1,18}")
_AD_ID = Field("ad_id", "bigint", "[0-9]{1,18}")
_CLICKED = Field("clicked", "int", "[01]")

CLICK_FEED = Feed("clicks", (_DISPLAY_ID, _AD_ID, _CLICKED))
DISPLAY_FEED = Feed("events", (_DISPLAY_ID, Field("uuid", "string")))
LOG_FEEDS = (CLICK_FEED, DISPLAY_FEED)

# The per-ad report does not need display_id, so it accepts files and lines that CLICK_FEED rejects.
AD_REPORT_FEED = Feed("clicks", (_AD_ID, _CLICKED))

# Numeric types from narrowest to widest, each with a regex for the values it can represent.
_NUMERIC_TYPES = {
    "bigint": r"\A-?[0-9]{1,18}\z",
    "double": r"\A-?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)\z",
}


def _split_fields(line_col: str) -> Column:
    return F.split(line_col, ",")


def file_headers(lines: DataFrame) -> DataFrame:
    """Return the first line of each file as ``(file_name, header_id, header)``."""
    header_ids = lines.groupBy("file_name").agg(F.min("line_id").alias("header_id"))
    return materialize_for_join(_with_header(header_ids, lines), "csv-headers")


def _with_header(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Join the header text on ``header_id``. Aggregating the text instead would sort all lines."""
    header_candidates = lines.select(
        F.col("line_id").alias("header_id"), F.col("line").alias("header")
    )
    joined = header_candidates.join(
        materialize_for_join(files, "csv-files"), "header_id"
    )
    return joined.select(*files.columns, "header")


def _extract_data_lines(
    lines: DataFrame, headers: DataFrame, *header_cols: Column
) -> DataFrame:
    """Split non-header lines into ``fields``, adding the header's ``width`` and ``header_cols``."""
    header_width = F.size(_split_fields("header")).alias("width")
    return (
        skew_aware_join(
            lines,
            headers.select("file_name", "header_id", header_width, *header_cols),
            "file_name",
        )
        .filter(F.col("line_id") != F.col("header_id"))
        .withColumn("fields", evaluate_once(_split_fields("line")))
    )


def parse_feed(lines: DataFrame, headers: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's data lines, returning a ``status`` for each and typed values for valid ones.

    The status reports the first failed check: a column missing from the header, a field count that
    differs from the header's, or a malformed value. Only invalid lines keep their text in ``line``.
    """
    positions = [
        F.array_position(_split_fields("header"), name).cast("int")
        for name in feed.columns
    ]
    data_lines = _extract_data_lines(
        lines.filter(feed.owns_file()), headers, F.array(*positions).alias("at")
    )
    raw_values = {
        field: F.get("fields", F.col("at")[i] - 1)
        for i, field in enumerate(feed.fields)
    }
    status = (
        F.when(F.array_contains("at", 0), MISSING_COLUMN)
        .when(F.size("fields") != F.col("width"), FIELD_COUNT)
        .when(
            reduce(
                and_,
                [field.accepts(raw_value) for field, raw_value in raw_values.items()],
            ),
            OK,
        )
        .otherwise(BAD_VALUE)
    )
    is_valid = F.col("status") == OK
    return data_lines.withColumn("status", status).select(
        "line_id",
        "file_name",
        "status",
        *[
            F.when(is_valid, field.value(raw_value)).alias(field.name)
            for field, raw_value in raw_values.items()
        ],
        F.when(~is_valid, F.col("line")).alias("line"),
    )


def aggregate_valid_lines(
    parsed: DataFrame, key: str, *aggregations: Column
) -> DataFrame:
    """Aggregate valid lines by ``key``, keeping each invalid line as a separate row.

    This produces both a report and its rejected lines in a single pass over the files.
    """
    is_invalid = F.col("status") != OK
    source_cols = [
        F.when(is_invalid, F.col(name)).alias(name) for name in ("line_id", "file_name")
    ]
    return parsed.groupBy(*source_cols, "status", "line", key).agg(*aggregations)


def unusable_files(parsed: DataFrame, headers: DataFrame, feed: Feed) -> DataFrame:
    """Return all lines, including headers, from a feed's files that are missing a required column."""
    invalid_headers = headers.filter(feed.owns_file() & (feed.missing_columns() != ""))
    invalid_lines = parsed.filter(F.col("status") == MISSING_COLUMN)
    return invalid_lines.select("line_id", "file_name", "line").union(
        invalid_headers.select("header_id", "file_name", "header")
    )


def get_first_valid_rows(lines: DataFrame, feed: Feed, n: int) -> DataFrame:
    """Return a feed's first ``n`` valid lines by ``line_id`` as typed rows.

    A plain top-n would parse every line and send ``n`` rows from each task to a single task. This
    gets the same result by expanding the ``line_id`` range until it contains ``n`` valid lines or
    covers the whole feed.
    """

    def parse_valid_rows(candidate_lines: DataFrame) -> DataFrame:
        valid_df = parse_feed(
            candidate_lines, file_headers(candidate_lines), feed
        ).filter(F.col("status") == OK)
        return valid_df.select("line_id", *feed.columns)

    feed_lines = lines.filter(feed.owns_file())
    min_id, max_id = feed_lines.agg(F.min("line_id"), F.max("line_id")).first()
    range_size = 2 * max(n, 1)
    while min_id is not None and min_id + range_size < max_id:
        valid_rows = parse_valid_rows(
            feed_lines.filter(F.col("line_id") <= min_id + range_size)
        )
        if valid_rows.count() >= n:
            return valid_rows.orderBy("line_id").limit(n)
        range_size *= 4
    return parse_valid_rows(feed_lines).orderBy("line_id").limit(n)


def check_files(lines: DataFrame) -> DataFrame:
    """Report each file's feed, missing required columns, line counts and whether it is usable.

    Lines are grouped by field count, so one pass both finds the header and counts the lines with
    the same number of fields.
    """
    counts_by_width = lines.groupBy("file_name", F.size(_split_fields("line"))).agg(
        F.count("*").alias("lines"), F.min("line_id").alias("first_id")
    )
    file_stats = counts_by_width.groupBy("file_name").agg(
        F.min("first_id").alias("header_id"),
        (F.sum("lines") - 1).alias("data_lines"),
        (F.sum("lines") - F.min_by("lines", "first_id")).alias("ragged_lines"),
    )
    matched_feed = F.coalesce(
        *[F.when(feed.owns_file(), feed.prefix) for feed in LOG_FEEDS]
    )
    missing_by_feed = [
        F.when(feed.owns_file(), feed.missing_columns()) for feed in LOG_FEEDS
    ]
    missing = F.coalesce(*missing_by_feed, F.lit(""))
    return _with_header(file_stats, lines).select(
        "file_name",
        F.coalesce(matched_feed, F.lit("other")).alias("feed"),
        missing.alias("missing_columns"),
        "data_lines",
        "ragged_lines",
        (matched_feed.isNotNull() & (missing == "")).alias("usable"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count non-empty values and infer the narrowest compatible type for each column of each file.

    Lines with the wrong field count are ignored. Columns with no values default to ``string``.
    """
    headers = file_headers(lines)
    values = (
        _extract_data_lines(lines, headers)
        .filter(F.size("fields") == F.col("width"))
        .select("header_id", F.posexplode("fields").alias("index", "value"))
        .filter(F.col("value") != "")
    )
    types = [*_NUMERIC_TYPES, "string"]
    type_matches = [
        F.when(F.col("value").rlike(pattern), i)
        for i, pattern in enumerate(_NUMERIC_TYPES.values())
    ]
    string_type_index = F.lit(types.index("string"))
    column_stats = values.groupBy("header_id", "index").agg(
        F.count("*").alias("filled"),
        F.max(F.coalesce(*type_matches, string_type_index)).alias("widest"),
    )
    columns = headers.select(
        "*", F.posexplode(_split_fields("header")).alias("index", "column_name")
    )
    return columns.join(column_stats, ["header_id", "index"], "left").select(
        "file_name",
        (F.col("index") + 1).alias("column_position"),
        "column_name",
        F.coalesce("filled", F.lit(0)).alias("filled_values"),
        F.get(F.lit(types), F.coalesce("widest", string_type_index)).alias(
            "inferred_type"
        ),
    )
