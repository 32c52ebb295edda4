"""Parse, repair and cast raw JSON Lines, given as a DataFrame with a ``line`` column.

Lines are parsed as variants, which requires neither a fixed schema nor a schema inference pass.
Only the summary aggregations shuffle, and they shuffle only partial counts.

Spark's parser has size limits, listed in ``functions.json_text``. Lines that exceed them cannot be
parsed and are reported as ``too_large`` rather than as malformed.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortwise.functions import json_text, variants
from cohortwise.functions.numbers import (
    lenient_decimal,
    non_negative_or_null,
    strict_count,
    strict_decimal,
)
from cohortwise.functions.planning import evaluate_once
from cohortwise.storage import materialize

log = logging.getLogger(__name__)

ABSENT = "absent"
NUMBER = "number"
CLEANED = "cleaned"
ERROR = "error"
DROPPED = "dropped"
TOO_LARGE = "too_large"

REPAIR_COUNTS_SCHEMA = (
    "total_lines bigint, written_lines bigint, cleaned_count bigint, error_count bigint"
)

# Read members directly from the wrapper array to avoid copying the whole object.
OBJECT_PATH = "$[0]"


def parse_objects(lines: DataFrame) -> DataFrame:
    """Add a ``document`` variant column with the parsed line at ``OBJECT_PATH``.

    The column is null unless the line is exactly one JSON object. For duplicate keys, the last
    value is kept. Spark only supports this through a session setting read at execution time, so
    ``spark.sql.variant.allowDuplicateKeys`` is left enabled for the rest of the session.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser stops after the first value and would accept concatenated records. To detect
    # them, wrap the line in an array and check that the second element is the line's hash.
    line_hash = F.xxhash64("line").cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "line", F.lit(","), line_hash, F.lit("]"))
    )
    is_single_value = (
        F.to_json(F.try_variant_get("sealed", "$[1]", "variant")) == line_hash
    )
    is_object = F.col("line").startswith("{") | F.col("line").rlike(r"\A\s+\{")
    document = F.when(is_single_value & is_object, F.col("sealed"))
    parsed_df = lines.withColumn("sealed", evaluate_once(wrapped))
    return parsed_df.select(*lines.columns, evaluate_once(document).alias("document"))


def _get_member(name: str) -> Column:
    return variants.member(F.col("document"), name, OBJECT_PATH)


def _parse_failure_reason() -> Column:
    """Return the reason a line failed to parse, or null if it has a ``document``."""
    reason = F.when(
        json_text.exceeds_parser_limits(F.col("line")), TOO_LARGE
    ).otherwise(DROPPED)
    return F.when(F.col("document").isNull(), reason)


def warn_oversized_lines(count: int) -> None:
    """Log a warning with the number of oversized lines skipped, if any."""
    if count:
        log.warning(
            "Left out %d line(s) beyond the size limits of the JSON parser", count
        )


def count_oversized_lines(lines: DataFrame) -> int:
    """Count the ``too_large`` lines, parsing only those that may exceed the parser limits."""
    candidates_df = lines.filter(json_text.exceeds_parser_limits(F.col("line")))
    return parse_objects(candidates_df).filter(F.col("document").isNull()).count()


def _parse_price(value: Column, kind: Column, field: str) -> Column:
    # Variants sort object keys, which would reorder the digits inside a nested price.
    price_json = F.from_json("line", StructType([StructField(field, StringType())]))[
        field
    ]
    nested_text = json_text.extract_scalar_text(price_json)
    return (
        F.when(kind == "number", variants.as_double(value))
        .when(kind == "boolean", variants.as_boolean(value).cast("double"))
        .when(kind == "string", lenient_decimal(value.try_cast("string")))
        .when(kind.isin("array", "object"), lenient_decimal(nested_text))
    )


def _build_repaired_record(edited_line: Column, field: str) -> Column:
    """Return the line with its price repaired if needed, appending it if replacement failed."""
    has_number = variants.as_double(
        variants.member(F.try_parse_json(edited_line), field)
    ).isNotNull()
    record = (
        F.when(edited_line.isNull(), F.col("line"))
        .when(has_number, edited_line)
        .otherwise(json_text.append_member(edited_line, field, F.col("price")))
    )
    # Raw line breaks are safe to strip: valid JSON only allows them as whitespace between tokens.
    return F.replace(F.replace(record, F.lit("\n")), F.lit("\r"))


def repair_prices(lines: DataFrame, field: str = "price") -> DataFrame:
    """Add each line's ``outcome``, its numeric ``price`` and its repaired ``record``.

    ``number``    the value is a number, or a boolean converted to 1 or 0
    ``cleaned``   ``lenient_decimal`` extracted a number from a string, array or object
    ``error``     the value is null or contains no digits, and is left unchanged
    ``absent``    the field is missing from the object
    ``dropped``   the line is not a single JSON object; ``record`` is null
    ``too_large`` the line exceeds the parser limits; ``record`` is null

    Record text is preserved apart from the price. ``line`` is retained only for failed rows.
    """
    value = F.col("value")
    kind = F.col("kind")
    price = F.col("price")
    outcome = (
        F.when(F.col("document").isNull(), _parse_failure_reason())
        .when(kind.isNull(), ABSENT)
        .when(price.isNull(), ERROR)
        .when(kind.isin("number", "boolean"), NUMBER)
        .otherwise(CLEANED)
    )
    needs_edit = price.isNotNull() & (kind != "number")
    edited_line = F.when(
        needs_edit, json_text.replace_member(F.col("line"), field, price)
    )
    record = F.when(
        F.col("document").isNotNull(), _build_repaired_record(F.col("edited"), field)
    )
    return (
        parse_objects(lines)
        .withColumn("value", _get_member(field))
        .withColumn("kind", variants.json_kind(value))
        .withColumn("price", evaluate_once(_parse_price(value, kind, field)))
        .withColumn("edited", edited_line)
        .select(
            *lines.columns, outcome.alias("outcome"), "price", record.alias("record")
        )
        .withColumn("line", F.when(has_repair_failure(), F.col("line")))
    )


def has_repair_failure() -> Column:
    """Return whether a ``repair_prices`` row has no record or an unrepairable price."""
    return F.col("outcome").isin(ERROR, DROPPED, TOO_LARGE)


def has_record() -> Column:
    """Return whether a ``repair_prices`` row has a record to write."""
    return ~F.col("outcome").isin(DROPPED, TOO_LARGE)


def oversized_line_aggregate() -> Column:
    """Count oversized ``repair_prices`` rows, which are neither written nor counted as errors."""
    return F.count_if(F.col("outcome") == TOO_LARGE).alias(TOO_LARGE)


def repair_counts() -> list[Column]:
    """Return the ``REPAIR_COUNTS_SCHEMA`` aggregates for the output of ``repair_prices``.

    Dropped lines count as errors.
    """
    return [
        F.count("*").alias("total_lines"),
        F.count_if(has_record()).alias("written_lines"),
        F.count_if(F.col("outcome") == CLEANED).alias("cleaned_count"),
        F.count_if(F.col("outcome").isin(ERROR, DROPPED)).alias("error_count"),
    ]


def _parse_non_negative_number(value: Column) -> Column:
    number = variants.as_double(value)
    text = variants.as_string(value)
    return F.coalesce(non_negative_or_null(number), strict_decimal(text))


def _count(value: Column) -> Column:
    number = variants.as_bigint(value).try_cast("int")
    text = variants.as_string(value)
    return F.coalesce(F.when(number >= 0, number), strict_count(text))


# Maps each output column to its source JSON member and parser function.
_REVIEW_MEMBERS = {
    "user_id": ("user_id", variants.as_string),
    "parent_asin": ("parent_asin", variants.as_string),
    "text": ("text", variants.as_string),
    "title": ("title", variants.as_string),
    "rating": ("rating", variants.as_double),
    "verified_purchase": ("verified_purchase", variants.as_boolean),
    "helpful_vote": ("helpful_vote", variants.as_bigint),
    "price": ("price", _parse_non_negative_number),
    "rating_number": ("rating_number", _count),
    "average_rating": ("average_rating", _parse_non_negative_number),
    "main_category": ("main_category", variants.as_string),
    "timestamp_ms": ("timestamp", variants.as_bigint),
}

# Read schema containing only the members above.
REVIEW_MEMBERS_SCHEMA = ", ".join(
    f"`{source}` variant" for source, _ in _REVIEW_MEMBERS.values()
)


def cast_review_members(df: DataFrame) -> DataFrame:
    """Cast ``REVIEW_MEMBERS_SCHEMA`` columns, keeping ``line_id``. Type mismatches become null."""
    for name, (source, parser) in _REVIEW_MEMBERS.items():
        df = df.withColumn(name, evaluate_once(parser(F.col(source))))
    return df.select("line_id", *_REVIEW_MEMBERS)


def _with_review_members(parsed_df: DataFrame, *extra_members: str) -> DataFrame:
    names = [*extra_members, *(source for source, _ in _REVIEW_MEMBERS.values())]
    return parsed_df.withColumns({name: _get_member(name) for name in names})


def parse_reviews(lines: DataFrame, repair: bool = False) -> DataFrame:
    """Return one typed review for each ``line_id`` whose line is a JSON object.

    With ``repair``, this is equivalent to parsing the records from ``repair_prices``, but avoids
    a second parsing pass.
    """
    members_df = _with_review_members(
        parse_objects(lines).filter(F.col("document").isNotNull())
    )
    if repair:
        price = _parse_price(
            F.col("price"), variants.json_kind(F.col("price")), "price"
        )
        members_df = members_df.withColumn("price", price.cast("variant"))
    return cast_review_members(members_df)


def parse_reviews_with_errors(lines: DataFrame) -> DataFrame:
    """Parse reviews like ``parse_reviews``, also reading ``review_id`` from each record.

    Unparseable lines are retained, with the failure reason in ``problem``.
    """
    document = F.col("document")
    return _with_review_members(parse_objects(lines), "review_id").select(
        "line_id",
        variants.as_bigint(F.col("review_id")).alias("review_id"),
        *[
            parser(F.col(source)).alias(name)
            for name, (source, parser) in _REVIEW_MEMBERS.items()
        ],
        _parse_failure_reason().alias("problem"),
        F.when(document.isNull(), F.col("line")).alias("line"),
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """For each top-level field, count the objects in which it has each JSON type or is absent.

    ``inferred_kind`` is the field's only non-null type, or ``string`` if its types are mixed.
    """
    objects_df = parse_objects(lines).filter(F.col("document").isNotNull())
    members = F.posexplode_outer(
        F.variant_get("document", OBJECT_PATH, "map<string,variant>")
    )
    kinds_df = objects_df.select(
        members.alias("position", "field_name", "value")
    ).select(
        "field_name",
        variants.json_kind(F.col("value")).alias("kind"),
        (F.coalesce("position", F.lit(0)) == 0).alias("opens_object"),
    )
    counts_df = kinds_df.groupBy("field_name").agg(
        *[
            F.count_if(F.col("kind") == kind).alias(f"{kind}_count")
            for kind in variants.JSON_KINDS
        ],
        F.count("*").alias("present"),
        F.count_if("opens_object").alias("objects"),
    )
    counts_df = materialize(counts_df, "json-fields")
    total_objects = counts_df.agg(F.sum("objects")).scalar()
    non_null_count = F.col("present") - F.col("null_count")
    single_kind_cases = [
        F.when((F.col(f"{kind}_count") == non_null_count) & (non_null_count > 0), kind)
        for kind in variants.JSON_KINDS
        if kind != "null"
    ]
    return counts_df.filter(F.col("field_name").isNotNull()).select(
        "field_name",
        *[f"{kind}_count" for kind in variants.JSON_KINDS],
        (total_objects - F.col("present")).alias("absent_count"),
        F.coalesce(*single_kind_cases, F.lit("string")).alias("inferred_kind"),
    )
